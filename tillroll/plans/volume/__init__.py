"""Payment volume over time and the distribution of payment amounts."""
