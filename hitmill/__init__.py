"""Web access log reporting, analytics and streaming on Apache Spark."""

__version__ = "0.1.0"
