"""Ingest raw readings into the tables used by the checks and by analysts."""
