"""Sinks that write results so that an interrupted job never corrupts existing output."""
