"""Maintenance of the manually edited recipient list for station silence alerts."""
