"""Reports on bacteria counts and cyanobacteria blooms."""
