"""Readers for raw extracts and stage tables."""
