"""Numeric expressions with explicit handling of null, NaN and infinity."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.names import as_column


def is_finite(column: Column | str) -> Column:
    """Return false for NaN and infinities, using a range check for Parquet predicate pushdown."""
    value = as_column(column)
    return (value > -math.inf) & (value < math.inf)


def finite(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(column), as_column(column))


def round_half_even(column: Column | str, decimals: int) -> Column:
    """Round the scaled double to match NumPy. Spark's ``bround`` rounds its decimal representation."""
    scale = 10.0**decimals
    return F.rint(as_column(column) * scale) / scale


def at_least_zero(column: Column | str) -> Column:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    value = as_column(column)
    return F.when(value < 0, 0.0).otherwise(value)


def clamp(column: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null value to ``[low, high]`` to guard against rounding errors."""
    return F.least(F.greatest(as_column(column), F.lit(low)), F.lit(high))


def bin_index(value_sql: str, edges: Sequence[float]) -> Column:
    """Count the ascending bin ``edges`` at or below a SQL value, using binary search.

    Dividing by the bin width would assign some values that lie exactly on an edge to the wrong bin.
    """

    def bisect(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        lower_sql = bisect(low, mid)
        upper_sql = bisect(mid + 1, high)
        return f"if({value_sql} < double('{float(edges[mid])!r}'), {lower_sql}, {upper_sql})"

    return F.expr(bisect(0, len(edges)))
