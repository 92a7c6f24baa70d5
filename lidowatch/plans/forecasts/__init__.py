"""Reports on the forecast archive."""
