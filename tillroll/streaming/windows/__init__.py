"""Streaming aggregations by payment method and time window."""
