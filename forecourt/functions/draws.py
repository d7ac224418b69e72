"""Deterministic hash-based sampling and fold assignment.

For a given seed and purpose, a row's hash depends only on its key, so it is stable across task
retries, repartitioning and appends to the table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.names import as_column

DEFAULT_SEED = 42


def draw(key: Column | str, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the key to 32 uniform hex digits, salted with ``purpose`` to keep samples independent."""
    return F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), as_column(key).cast("string")))


def sampling_threshold(fraction: float, digits: int = 8) -> str:
    """Return the string threshold below which the given fraction of hashes sorts."""
    return "g" if fraction >= 1 else f"{int(fraction * 16**digits):0{digits}x}"


def assign_fold(key: Column | str, n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    key_hash = F.conv(F.substring(draw(key, "fold", seed), 1, 8), 16, 10).cast("bigint")
    return (key_hash % n_folds).cast("int")
