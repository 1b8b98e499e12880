"""Readers and writers for input tables, topics, sinks and maintained tables."""
