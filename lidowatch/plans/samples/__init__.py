"""Entering, importing, exporting and auditing water samples."""
