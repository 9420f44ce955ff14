"""Spark jobs that turn energy and data-centre bills into a queryable invoice store."""

__version__ = "0.1.0"
