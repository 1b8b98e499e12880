"""Totals and per-minute counts over the archive, and the impact of late data on them."""
