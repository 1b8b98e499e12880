"""Ledgers and statements accurate to the cent, and audit samples."""
