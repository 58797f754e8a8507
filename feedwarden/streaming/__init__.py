"""Structured Streaming jobs that run the checks on readings arriving in an inbox folder."""
