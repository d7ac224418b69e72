"""Deterministic hash-based splits, samples and folds that avoid shuffling the table."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.draws import (
    DEFAULT_SEED,
    draw,
    sampling_threshold,
    assign_fold,
)
from forecourt.functions.names import quoted
from forecourt.kernels.arrays import to_matrix
from forecourt.runtime import materialize

TRAIN, TEST = "train", "test"
TEST_SHARE = 0.2
N_FOLDS = 5
MAX_ROWS_AT_CUT = 10_000


def _with_split(rows: DataFrame, is_test: Column) -> DataFrame:
    return rows.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def train_test_split(
    rows: DataFrame, key: str, test_share: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``, holding out about ``test_share``. Assignments are stable as the table grows."""
    return _with_split(rows, draw(key, "split", seed) < sampling_threshold(test_share))


def exact_train_test_split(
    rows: DataFrame, key: str, test_share: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``, holding out exactly ``test_share`` of the unique keys, rounded up.

    The cutoff (the last test row in hash order) is found by counting rows per hash prefix and
    repeatedly narrowing to the prefix that contains it, which avoids a global sort.
    """
    sort_key = F.struct(draw(key, "split", seed).alias("draw"), F.col(key).alias("key"))
    candidates = rows.select(sort_key.alias("place")).select("place.*")
    cutoff_rank = None
    for prefix_length in range(3, 33, 3):
        prefix_counts = (
            candidates.groupBy(F.substring("draw", 1, prefix_length)).count().collect()
        )
        if cutoff_rank is None:
            cutoff_rank = math.ceil(
                sum(n for _, n in prefix_counts) * Fraction(str(test_share))
            )
        if cutoff_rank == 0:
            return _with_split(rows, F.lit(False))
        for prefix, n in sorted(prefix_counts):
            if cutoff_rank <= n:
                break
            cutoff_rank -= n
        candidates = candidates.filter(F.col("draw").startswith(prefix))
        if n <= MAX_ROWS_AT_CUT:
            break
    cutoff_row = candidates.orderBy("draw", "key").offset(cutoff_rank - 1).first()
    cutoff_key = F.lit(cutoff_row.key).cast(rows.schema[key].dataType)
    cutoff = F.struct(F.lit(cutoff_row.draw).alias("draw"), cutoff_key.alias("key"))
    return _with_split(rows, sort_key <= cutoff)


def take_lowest_hashes(
    rows: DataFrame, key: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the ``n`` rows with the lowest key hashes, ordering duplicate keys by row hash."""
    row_hash = F.xxhash64(*map(quoted, rows.columns))
    return rows.orderBy(draw(key, "sample", seed), key, row_hash).limit(n)


def sample_n(
    rows: DataFrame,
    key: str,
    n: int,
    seed: int = DEFAULT_SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Sample the ``n`` rows with the lowest key hashes, or all rows if there are fewer.

    Smaller samples are subsets of larger ones. Hashes that are almost certainly too high are
    filtered out first, so the final top-n processes only slightly more than ``n`` rows regardless
    of the number of scan tasks. Pass ``n_rows`` to skip counting the table.
    """
    key_hash = draw(key, "sample", seed)
    n_rows = rows.count() if n_rows is None else n_rows
    fraction = (n + 8 * math.sqrt(n) + 64) / max(n_rows, 1)
    while True:
        sample = materialize(
            take_lowest_hashes(
                rows.filter(key_hash < sampling_threshold(fraction, 15)), key, n, seed
            )
        )
        if fraction >= 1 or sample.count() == n:
            return sample
        fraction *= 8


def kfold_assign(
    rows: DataFrame, key: str, n_folds: int = N_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``fold``. Folds are roughly equal in size and independent of the split."""
    return rows.withColumn("fold", assign_fold(key, n_folds, seed))


def sample_features(
    rows: DataFrame, n_rows: int, sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample about ``sample_size`` of ``n_rows`` rows and return their distinct ``features``.

    The result is capped at ``2 * sample_size`` rows and only guides how the full dataset is
    partitioned or represented. Rows are sampled by hashing their other columns, such as a key, so
    features are never computed for unsampled rows.
    """
    row_hash = F.xxhash64(
        F.lit(seed), *map(quoted, rows.drop("features").columns or rows.columns)
    )
    sample = rows.filter(F.pmod(row_hash, F.lit(n_rows)) < sample_size)
    return sample.select("features").distinct().limit(2 * sample_size)


def sample_vectors(
    rows: DataFrame, n_rows: int, sample_size: int, seed: int = DEFAULT_SEED
) -> np.ndarray:
    """Collect ``sample_features`` as a matrix.

    A table of a few heavily duplicated rows can yield an empty sample. In that case, fall back to
    at most ``sample_size`` distinct feature vectors.
    """
    sample = sample_features(rows, n_rows, sample_size, seed).toArrow()
    if not sample.num_rows:
        sample = rows.select("features").distinct().limit(sample_size).toArrow()
    return to_matrix(sample["features"])
