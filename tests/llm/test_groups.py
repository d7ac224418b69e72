"""Tests for salted aggregations, distributed prefix sums and connected components."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from forecourt.llm.components import connected_components
from forecourt.llm.groups import (
    N_SALT_BUCKETS,
    SaltedGroups,
    with_exclusive_prefix_sums,
)
from forecourt.llm.in_row import running_maxima, running_sums
from tests.comparing import collect_sorted_tuples


def test_salted_aggregation_spreads_skewed_key_across_partitions(
    spark, many_partitions
):
    df = spark.range(3_000).withColumn("key", F.expr("if(id % 3 = 0, -1, id)"))
    groups = SaltedGroups(df, ["key"], "id")
    counts_df = groups.with_aggregates(F.count("*").alias("n"))
    rows = counts_df.withColumn("task", F.spark_partition_id()).collect()
    assert collect_sorted_tuples(counts_df, "id", "n") == [
        (n, 1 if n % 3 else 1_000) for n in range(3_000)
    ]
    assert max(Counter(row.task for row in rows if row.key == -1).values()) < 300
    n_salted_keys = groups.summary().selectExpr("sum(bit_count(_salts))").first()[0]
    assert n_salted_keys == 2_000 + N_SALT_BUCKETS


def test_prefix_sums_accumulate_across_partitions(frame, many_partitions):
    rng = random.Random(1)
    names = ["hot", "hot", "hot", "rare", None]
    rows = [(rng.choice(names), n, rng.randrange(9)) for n in range(500)]
    df = frame(rows, "name string, place int, amount int")
    expected, running_totals = {}, Counter()
    for name, position, amount in rows:
        expected[position] = running_totals[name]
        running_totals[name] += amount
    result_df = with_exclusive_prefix_sums(
        df, {"before": "amount"}, ["place"], ["name"]
    )
    assert dict(collect_sorted_tuples(result_df, "place", "before")) == expected


def test_running_sums_and_maxima_over_arrays(frame):
    arrays = [
        [(7 * n) % 11 for n in range(length)] for length in (0, 1, 2, 3, 4, 7, 8, 9, 33)
    ]
    df = frame([(numbers,) for numbers in arrays], "numbers array<int>")
    result_df = df.selectExpr(
        "numbers", running_sums("numbers"), running_maxima("numbers")
    )
    for numbers, sums, maxima in result_df.collect():
        assert (sums, maxima) == (
            list(accumulate(numbers)),
            list(accumulate(numbers, max)),
        )


def test_connected_components_handles_chain_star_and_degenerate_edges(frame):
    chain = random.Random(2).sample(range(60), 60)
    star = [(500, leaf) for leaf in range(100, 400)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        *star[:5],
        (700, 700),
        (None, 3),
        (801, 800),
    ]
    actual = dict(
        collect_sorted_tuples(
            connected_components(frame(edges, "node bigint, other bigint"))
        )
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )
    assert actual == expected | {801: 800}
