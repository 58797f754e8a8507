"""Source check: detect discrepancies between SCADA and meter readings at solar stations."""
