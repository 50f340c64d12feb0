"""Declared schemas and readers for the six raw extracts."""
