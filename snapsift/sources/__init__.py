"""Readers for raw line tables and JSON Lines files."""
