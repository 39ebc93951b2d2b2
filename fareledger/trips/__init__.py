"""Audits, cleaning and analyses of taxi trip records."""
