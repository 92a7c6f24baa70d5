"""Jobs and reports that load, repair and summarize the daily history table."""
