"""Prepare, validate and publish a national address register with Apache Spark."""

__version__ = "0.1.0"
