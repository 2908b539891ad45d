"""Semantic layer: define metrics once and query them by name, at any time grain and by any applicable dimension."""

from tillbook.metrics.definitions import UnknownName
from tillbook.metrics.query import query_metrics

__all__ = ["UnknownName", "query_metrics"]
