"""Intermediate job steps exposed as standalone tables, for tracing the lineage of published values."""
