"""Customer analytics for grocery loyalty data, on Apache Spark."""

__version__ = "0.1.0"
