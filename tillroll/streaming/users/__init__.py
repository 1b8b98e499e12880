"""Streaming payment metrics and alerts per user."""
