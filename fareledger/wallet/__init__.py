"""Audits, cleaning and fraud analyses of the mobile-money transaction log."""
