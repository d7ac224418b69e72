from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries
from forecourt.llm.mixing import SourceMixture
from tests.comparing import physical_plan, collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, random_words

SOURCES = ["hot"] * 12 + ["Zed", "a", "a", "é", "🙂", "\uffee", None]


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^ \t-\r]+", text or ""))


def reference_source_targets(
    sizes: dict, weights: dict, total_budget: float, max_epochs: int = 3
) -> dict:
    capped: dict = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (total_budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        over_cap = {
            name
            for name in uncapped
            if uncapped[name] * scale > max_epochs * sizes[name]
        }
        if not over_cap:
            return capped | {name: weight * scale for name, weight in uncapped.items()}
        capped |= {name: max_epochs * sizes[name] for name in over_cap}


def assert_budgets_are_met(
    plan: list, weights: dict | None = None, share: float = 1.0
) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    truncated_counts = Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        truncated_counts[row.source] += row.taken % max(row.size, 1) > 0
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = weights or {
        name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted_sources)
    }
    weights = {name: weights.get(name, 0) for name in sizes}
    targets = reference_source_targets(sizes, weights, share * sizes.total())
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert sampled_sizes[row.source] == math.floor(row.target + 0.5)
        assert 0 <= row.taken <= 3 * row.size and truncated_counts[row.source] <= 1


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    regular_rows = [
        (n, " ".join(random_words(rng, rng.randrange(60))), rng.choice(SOURCES))
        for n in range(400)
    ]
    edge_case_rows = [(None, text, "odd") for text in EDGE_CASE_TEXTS[:-1]]
    return [
        *regular_rows,
        *[regular_rows[0]] * 30,
        *edge_case_rows,
        (900, None, "blank"),
    ]


def test_source_mix_query_meets_every_budget(spark, data_dir, sample_texts):
    plan = queries.source_mix(spark, data_dir).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: count_words(text) for doc_id, text in sample_texts.items()
    }
    assert_budgets_are_met(plan)


def test_epoch_capped_plan_is_independent_of_partitioning(
    corpus, rows, many_partitions
):
    plan_df = queries.SOURCE_MIX.plan(corpus(rows))
    plan = plan_df.collect()
    assert len(plan) == len(rows) and any(
        row.target == 3 * row.source_size > 0 for row in plan
    )
    assert_budgets_are_met(plan)
    assert collect_sorted_tuples(
        queries.SOURCE_MIX.plan(corpus(rows[::-1]).repartition(5))
    ) == collect_sorted_tuples(plan_df)


def test_applies_named_weights_and_truncates_texts_to_budget(corpus, rows):
    weights = {"hot": 1, None: 0.2, "absent": 9}
    mixture = SourceMixture(weights, share=0.25)
    docs_df = corpus(rows)
    plan = mixture.plan(docs_df).collect()
    assert_budgets_are_met(plan, weights, share=0.25)
    mixed_rows = mixture.apply(docs_df, cut_texts=True).collect()
    assert sum(count_words(row.text) for row in mixed_rows) == sum(
        row.taken for row in plan
    )
    assert all(rows[row.doc_id][1].startswith(row.text) for row in mixed_rows)


def test_whole_documents_are_repeated_as_planned(corpus, rows):
    docs_df = corpus([*rows, (901, EDGE_CASE_TEXTS[-1], "long")])
    expected = Counter()
    for row in queries.SOURCE_MIX.plan(docs_df).filter("size > 0").collect():
        expected[row.doc_id] += math.floor(row.taken / row.size + 0.5)
    mixed_df = queries.SOURCE_MIX.apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_tuples(mixed_df, "doc_id"))
        == expected
    )


def test_hot_key_replication_is_distributed_across_tasks(corpus, monkeypatch):
    monkeypatch.setattr("forecourt.llm.mixing.PORTION_SIZE", 40)
    docs_df = corpus([(1, "one two three four", "hot")] * 1_001)
    mixed_df = SourceMixture([1], share=1.5).apply(docs_df, cut_texts=True)
    mixed_rows = mixed_df.select("text", F.spark_partition_id().alias("task")).collect()
    assert Counter(row.text for row in mixed_rows) == {
        "one two three four": 1_501,
        "one two": 1,
    }
    assert max(Counter(row.task for row in mixed_rows).values()) < len(mixed_rows) / 4


def test_unskewed_input_is_scanned_and_joined_once(spark, data_dir):
    mixed_df = queries.SOURCE_MIX.apply(queries.documents(spark, data_dir))
    assert mixed_df.collect()
    executed_plan = physical_plan(mixed_df).split("== Initial Plan ==")[0]
    assert (
        executed_plan.count("Scan parquet") == executed_plan.count("SortMergeJoin") == 1
    )
    assert not re.search("Python|Arrow", executed_plan)


def test_custom_size_column_with_budget_above_epoch_cap(frame):
    rows = [(1, "", "a", 10), (2, "", "a", None), (3, "", "b", -4), (4, "", "b", 30)]
    docs_df = frame(rows, "doc_id bigint, text string, source string, n_tokens int")
    plan_df = SourceMixture([1], share=5, max_epochs=2, size="n_tokens").plan(docs_df)
    assert collect_sorted_tuples(plan_df, "doc_id", "taken") == [
        (1, 20),
        (2, 0),
        (3, 0),
        (4, 60),
    ]


def test_handles_empty_input_and_rejects_negative_weights(corpus):
    assert queries.SOURCE_MIX.apply(corpus([])).count() == 0
    with pytest.raises(ValueError, match="negative"):
        SourceMixture([1, -1])
