"""Helpers for referencing columns whose names may contain spaces, dots or quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    return F.col(quoted(column)) if isinstance(column, str) else column
