"""Reports on declined payments and subsequent user behaviour."""
