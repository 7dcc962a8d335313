"""Reusable relational patterns built from Spark DataFrame operations."""

__all__ = [
]
