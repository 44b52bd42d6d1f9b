"""Spark jobs that build a data lake, a warehouse and reports from a video platform's API responses."""

__version__ = "0.1.0"
