"""Transaction history, latest state and reconciliation with other systems."""
