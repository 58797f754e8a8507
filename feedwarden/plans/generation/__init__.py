"""Data products built from validated readings: a clean power series and peer stations."""
