"""Versioned table storage with atomic, all-or-nothing commits per layer."""
