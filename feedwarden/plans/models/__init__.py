"""Spark ML models trained on the readings, for cases that fixed rules cannot handle."""
