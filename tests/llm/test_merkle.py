from __future__ import annotations

import random
import re

from forecourt.llm.merkle import compare_versions, edits, likeness, merkle_tree
from tests.comparing import physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, random_words, sha256

rng = random.Random(8)
LINES = [
    f"{' '.join(random_words(rng, 8))}. {' '.join(random_words(rng, 5))}!"
    for _ in range(100)
]


def reference_merkle_root(text: str) -> str:
    sections, paragraphs = [], []
    for line in text.split("\n"):
        paragraphs.append(sha256(f"paragraph:{line}"))
        if not line.strip(".") or paragraphs[-1][0] in "01":
            sections, paragraphs = [*sections, paragraphs], []
    hashes = (
        sha256(f"section:{''.join(section)}")
        for section in [*sections, paragraphs]
        if section
    )
    return sha256(f"document:{''.join(hashes)}")


def test_root_hashes_match_reference_and_are_unique_per_text(corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\n\nb",
        "b\na",
        "a\nb\n",
        "a. b",
        "a.  b",
        "\n".join(LINES),
        "one",
    ]
    roots_df = corpus(texts).repartition(2).select("text", merkle_tree("text").root)
    roots = roots_df.collect()
    assert len(roots) == len(texts)
    assert all(root == reference_merkle_root(text or "") for text, root in roots)
    assert len({root for _, root in roots}) == len({text or "" for text in texts})
    assert not re.search("Python|Arrow", physical_plan(roots_df))


def test_tree_diff_finds_added_and_removed_paragraphs(frame):
    edited = [
        "A new opening.",
        *LINES[:40],
        LINES[40] + " More.",
        *LINES[41:70],
        *LINES[71:],
    ]
    versions_df = frame(
        [("\n".join(LINES), "\n".join(edited))], "old string, new string"
    )
    trees_df = versions_df.select(
        merkle_tree("old").alias("old"), merkle_tree("new").alias("new")
    )
    old, new, diff, similarity = trees_df.select(
        "*", edits("old", "new"), likeness("old", "new")
    ).first()
    assert (diff.removed, diff.added) == ([40, 70], [0, 41])
    assert 0.95 < similarity < 1
    shared_hashes = {node.hash for node in old.sections} & {
        node.hash for node in new.sections
    }
    assert len(shared_hashes) >= len(old.sections) - 4 > 3


def test_compare_versions_returns_fingerprints_similarity_and_edits(frame):
    long_text = "\n".join(map(str, range(20_000)))
    pairs = [
        (None, ""),
        ("a. b.", "a. b."),
        ("a\nb", "b\na"),
        ("a", None),
        (long_text, long_text + "!"),
    ]
    df = frame(
        [(*pair, 1, 2) for pair in pairs], "text string, _own string, later int, at int"
    )
    rows = compare_versions(df, {"later": "_own"}).collect()
    assert [row.fingerprint == row.later.fingerprint for row in rows] == [True] * 2 + [
        False
    ] * 3
    assert [row.later.likeness for row in rows] == [1, 1, 2 / 3, 0, 19_999 / 20_001]
    assert [tuple(row.later.edits) for row in rows] == [
        *[([], [])] * 3,
        ([0], [0]),
        ([19_999], [19_999]),
    ]
    assert compare_versions(df.limit(0), {"later": "_own"}).collect() == []
