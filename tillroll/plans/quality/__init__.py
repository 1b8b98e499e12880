"""Data quality checks for payment constraints that the application assumes but does not enforce."""
