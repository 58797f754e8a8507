"""Data-quality checks for substation power telemetry, as Spark jobs."""

__version__ = "0.1.0"
