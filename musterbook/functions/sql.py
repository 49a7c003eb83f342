"""Helpers for writing Spark SQL expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for methods such as ``agg`` and ``groupBy``."""
    return [expr(expression) for expression in expressions]


def text_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def date_literal(value: date) -> str:
    """Format ``value`` as a SQL date literal."""
    return f"DATE '{value.isoformat()}'"
