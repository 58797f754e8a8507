"""Audits of data quality and of the detection coverage of the three checks."""
