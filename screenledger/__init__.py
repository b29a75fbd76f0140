"""Outage case analytics for a fleet of waiting-room screens, built on PySpark."""

__version__ = "0.1.0"
