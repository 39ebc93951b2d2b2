"""Spark jobs that audit, clean and analyse taxi trips and mobile-money transactions."""

__version__ = "0.1.0"
