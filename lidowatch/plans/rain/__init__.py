"""Reports on daily and hourly rainfall."""
