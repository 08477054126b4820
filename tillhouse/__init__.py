"""Tillhouse: a retail star-schema warehouse built and queried with Apache Spark."""

__version__ = "0.1.0"
