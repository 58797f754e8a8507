"""The silence check: detect stations that stopped reporting, assign severity and route alerts."""
