"""Column expressions: exact money arithmetic, day numbers, distances and strict parsing."""
