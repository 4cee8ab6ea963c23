"""Column expressions for coordinates, shapes and names."""
