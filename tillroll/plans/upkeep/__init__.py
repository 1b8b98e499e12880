"""Repair, retention and compaction of the application's outputs."""
