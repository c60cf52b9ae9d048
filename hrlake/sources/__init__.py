"""Readers for the raw tables and the synthetic employee generator."""
