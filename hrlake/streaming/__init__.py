"""Structured Streaming jobs that keep bronze, silver, reports and history current."""
