"""Diagnostics for source discrepancies: clock skew, scale errors, offsets and change points."""
