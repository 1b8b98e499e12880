"""Unifying, routing and exporting payments in batch."""
