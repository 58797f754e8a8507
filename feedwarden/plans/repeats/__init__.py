"""The repeated-value check: detect feeds that are stuck at a constant power value."""
