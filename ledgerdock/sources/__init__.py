"""Reading and writing feed files and input tables."""
