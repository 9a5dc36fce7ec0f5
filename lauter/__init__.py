"""Batch and streaming ELT with data-quality checks for a brewery directory, on PySpark."""

__version__ = "0.1.0"
