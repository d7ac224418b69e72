from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.operators import sampling
from forecourt.operators.lookup import Lookup
from forecourt.operators.ordering import (
    value_distribution,
    exact_quantiles,
    add_row_numbers,
    add_summary_positions,
)
from tests.comparing import physical_plan, collect_sorted_tuples


def sort_by_seeded_hash(keys, purpose: str) -> list[int]:
    return sorted(
        keys, key=lambda key: hashlib.md5(f"42:{purpose}:{key}".encode()).hexdigest()
    )


def test_small_lookup_is_broadcast(spark, frame):
    lookup = Lookup.of(frame([(1, "a")], "id bigint, name string"), ["id"])
    joined_df = lookup.join(spark.range(3), "left")
    assert "BroadcastHashJoin" in physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == [(0, None), (1, "a"), (2, None)]


def test_large_lookup_spreads_skewed_key_across_partitions(
    spark, frame, no_broadcasts, many_partitions
):
    df = spark.range(0, 1600, numPartitions=16).selectExpr("if(id = 0, 2, 1) AS key")
    joined_df = Lookup.of(frame([(1, "a")], "key int, name string"), ["key"]).join(
        df, "left"
    )
    assert "Broadcast" not in physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df.groupBy("key", "name").count()) == [
        (1, "a", 1599),
        (2, None, 1),
    ]
    assert (
        max(n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect())
        <= 600
    )


@pytest.mark.parametrize("lookups", ["many_partitions", "no_broadcasts"])
def test_row_numbers_are_consecutive_across_partitions(
    spark, many_partitions, lookups, request
):
    request.getfixturevalue(lookups)
    df = spark.range(600).selectExpr(
        "id", "if(id % 10 = 0, 'rare', 'hot') AS g", "id % 3 AS tie"
    )
    numbered = add_row_numbers(df, ["tie", "id"], ["g"])
    numbered = collect_sorted_tuples(numbered, "g", "tie", "id", "position", "total")
    expected = [
        (position, size) for size in (540, 60) for position in range(1, size + 1)
    ]
    assert [row[3:] for row in numbered] == expected


def test_quantiles_match_numpy_on_skewed_data(frame, many_partitions):
    rng = np.random.default_rng(0)
    groups = {
        "hot": [*rng.normal(size=400), *[0.3] * 300],
        "one": [7.0],
        "two": [1.0, 2.0],
    }
    rows = [(group, x) for group, values in groups.items() for x in values]
    rows += [
        ("one", math.nan),
        ("two", None),
        ("two", math.inf),
        (None, 1.0),
        ("none", None),
    ]
    probabilities = {"least": 0.0, "low": 0.1, "median": 0.5, "high": 0.93, "most": 1.0}
    distribution = value_distribution(frame(rows, "g string, x double"), "x", ["g"])
    quantiles_df = exact_quantiles(distribution, ["g"], probabilities)
    assert {group: values for group, *values in quantiles_df.collect()} == {
        group: pytest.approx(np.quantile(values, list(probabilities.values())))
        for group, values in groups.items()
    }


def test_split_assignment_is_stable_as_table_grows(spark):
    small_df = sampling.train_test_split(spark.range(500), "id")
    large_df = sampling.train_test_split(spark.range(5000).repartition(7), "id")
    assert "Exchange" not in physical_plan(small_df)
    assert collect_sorted_tuples(small_df) == collect_sorted_tuples(large_df)[:500]
    assert large_df.filter("split = 'test'").count() == pytest.approx(1000, rel=0.1)


@pytest.mark.parametrize(
    "n, n_test", [(0, 0), (1, 1), (11, 3), (15, 3), (27_468, 5_494)]
)
def test_exact_split_holds_out_lowest_hashes(spark, monkeypatch, n, n_test):
    monkeypatch.setattr(sampling, "MAX_ROWS_AT_CUT", 2)
    test_df = sampling.exact_train_test_split(spark.range(n), "id").filter(
        "split = 'test'"
    )
    assert {row.id for row in test_df.collect()} == set(
        sort_by_seeded_hash(range(n), "split")[:n_test]
    )


@pytest.mark.parametrize("n", [0, 20, 3000])
def test_sample_n_selects_lowest_hashes(spark, n):
    sample_df = sampling.sample_n(spark.range(2000), "id", n)
    assert sorted(row.id for row in sample_df.collect()) == sorted(
        sort_by_seeded_hash(range(2000), "sample")[:n]
    )


def test_sample_n_returns_n_rows_with_duplicate_keys(spark):
    df = spark.range(50_000).selectExpr("1 AS key", "id")
    assert sampling.sample_n(df, "key", 5).count() == 5


def test_folds_are_balanced_within_training_split(spark):
    train_df = sampling.train_test_split(spark.range(10_000), "id").filter(
        "split = 'train'"
    )
    fold_sizes = dict(
        sampling.kfold_assign(train_df, "id").groupBy("fold").count().collect()
    )
    assert fold_sizes == {fold: pytest.approx(1600, rel=0.1) for fold in range(5)}


@pytest.mark.parametrize("size", ["many_partitions", "no_broadcasts"])
def test_summary_positions_with_and_without_broadcast(frame, size, request):
    request.getfixturevalue(size)
    summary_df = frame([("a", 1.0), ("b", None), ("c", 3.0)], "name string, x double")
    numbered_df = add_summary_positions(summary_df, [F.desc_nulls_last("x")])
    assert collect_sorted_tuples(numbered_df) == [
        ("a", 2, 1),
        ("b", 3, None),
        ("c", 1, 3),
    ]
