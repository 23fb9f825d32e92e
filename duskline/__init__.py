"""Duskline: streetlight telemetry on Apache Spark, from raw device logs to fleet reports."""

__version__ = "0.1.0"
