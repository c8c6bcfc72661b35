"""Readers and writers for tables, files and topic messages."""
