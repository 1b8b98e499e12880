"""Batch and streaming analytics for card and wallet payments on Spark."""

__version__ = "0.1.0"
