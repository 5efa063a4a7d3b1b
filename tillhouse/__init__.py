"""Tillhouse builds, serves and governs a layered sales warehouse on Apache Spark."""

__version__ = "0.1.0"
