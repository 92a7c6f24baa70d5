"""Reports on the gauge feed."""
