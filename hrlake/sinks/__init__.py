"""Versioned table storage with all-or-nothing publication."""
