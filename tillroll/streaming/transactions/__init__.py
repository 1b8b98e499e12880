"""Streaming jobs that track transactions across duplicate records and status updates."""
