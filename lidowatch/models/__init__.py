"""Models that are fitted to the monitoring data, and the reports that apply them."""
