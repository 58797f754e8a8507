"""Column expressions: wall-clock arithmetic, power values and report text."""
