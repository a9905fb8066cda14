"""Starloom builds a star schema from a publisher's orders, customers and articles with PySpark."""

__version__ = "0.1.0"
