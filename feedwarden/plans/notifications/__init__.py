"""Build summary files, chart data and outbox messages from a check's findings."""
