"""Column expressions for categorical values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.names import as_column

MISSING_CATEGORY = "nan"


def category(column: Column | str) -> Column:
    """Cast the column to string, replacing nulls with ``MISSING_CATEGORY``."""
    return F.coalesce(as_column(column).cast("string"), F.lit(MISSING_CATEGORY))


def level_rank(column: Column | str, levels: Sequence[str]) -> Column:
    """Return the value's zero-based index in ``levels``, or null if it is not listed."""
    position = F.array_position(F.lit(list(levels)), as_column(column))
    return (F.nullifzero(position) - 1).cast("int")
