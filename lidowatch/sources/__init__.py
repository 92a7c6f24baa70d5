"""Readers for tables, raw API responses, published documents and manually maintained files."""
