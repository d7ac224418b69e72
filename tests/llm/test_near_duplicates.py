from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.minhash import MinHashConfig, MinHashSketcher
from forecourt.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.comparing import assert_matches_sql, collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, random_words

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_deduplicate(texts: list[str | None]) -> list[tuple]:
    shingle_sets, components = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            to_merge = components[a], components[b]
            components = [
                min(to_merge) if component in to_merge else component
                for component in components
            ]
    return [
        (i, len(shingle_sets[i]), component, i == component)
        for i, component in enumerate(components)
    ]


@pytest.fixture(scope="module")
def hard_texts() -> list[str | None]:
    """Return large clusters near the Jaccard threshold, transitive matches, and shared boilerplate."""
    rng, texts = random.Random(9), []
    for cluster_size in (150, 60):
        original = random_words(rng, 120)
        for _ in range(cluster_size):
            variant = list(original)
            for i in rng.sample(range(120), rng.randint(0, 5)):
                variant[i] = rng.choice(["x", "y", *random_words(rng, 2)])
            texts.append(variant)
    words = random_words(rng, 400)
    boilerplate = random_words(rng, 60)
    texts += [words[i : i + 74] for i in range(0, 300, 10)]
    texts += [boilerplate + random_words(rng, rng.randint(5, 40)) for _ in range(100)]
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        "One",
        "ONE  two",
        "one\ntwo",
        "two one",
        "É",
        "é",
    ]


@pytest.mark.parametrize("block_shingles", [400_000, 12_000])
def test_components_match_brute_force(corpus, hard_texts, block_shingles):
    result_df = find_near_duplicates(corpus(hard_texts), block_shingles=block_shingles)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == brute_force_deduplicate(
        hard_texts
    )


def test_near_duplicate_query_matches_reference_sql(spark, data_dir):
    result_df = queries.near_duplicate_groups(spark, data_dir)
    assert_matches_sql(result_df, queries.NEAR_DUPLICATE_GROUPS_SQL, data_dir)


def test_deduplication_keeps_one_row_per_component(corpus):
    words = random_words(random.Random(10), 104)
    at_threshold = " ".join(words[:79])
    below_threshold = " ".join(words[26:])
    rows = [(4, " ".join(words), "s")] * 3 + [
        (None, at_threshold, None),
        (6, below_threshold, "s"),
    ]
    docs_df = corpus([*rows, (7, None, "s"), (8, None, "s"), (None, "unique", "s")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (4,),
        (6,),
        (7,),
        (8,),
    ]


def test_empty_input_returns_no_rows(corpus):
    assert find_near_duplicates(corpus([])).collect() == []


def test_minhash_collisions_are_binomial_and_meet_threshold():
    rng = random.Random(11)
    sketcher = MinHashSketcher(MinHashConfig())
    collisions = []
    for _ in range(2_000):
        words = random_words(rng, 44)
        full_signature, prefix_signature = (
            sketcher(" ".join(part))[2] for part in (words, words[:34])
        )
        collisions.append((full_signature == prefix_signature).sum())
    assert np.mean(collisions) == pytest.approx(64 * 0.75, rel=0.01)
    assert np.var(collisions) == pytest.approx(64 * 0.75 * 0.25, rel=0.15)
    assert min(collisions) >= MinHashConfig().min_collisions()


def test_rejects_config_that_cannot_meet_false_negative_bound():
    with pytest.raises(ValueError, match="chance of a miss"):
        MinHashConfig(percent=10, n_coordinates=16)
