"""Lap-timing analytics for motor racing on Apache Spark."""

__version__ = "0.1.0"
