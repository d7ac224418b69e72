from __future__ import annotations

import re

from forecourt.llm import queries
from forecourt.llm.digest_index import DigestIndex
from tests.comparing import assert_matches_sql, physical_plan, collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, sha256

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_exact_duplicates_query_matches_reference_sql(spark, data_dir):
    result_df = queries.exact_duplicates(spark, data_dir)
    assert_matches_sql(result_df, queries.EXACT_DUPLICATES_SQL, data_dir)


def test_normalises_only_ascii_whitespace(spark, corpus, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a \t\x0b\x0c b",
        "a\nb",
        " a b",
        "a\u00a0b",
        "A b",
    ]
    result_df = DigestIndex(spark, str(tmp_path)).add(corpus(texts), "first")
    expected = [sha256(re.sub(r"[ \t-\r]+", " ", text or "")) for text in texts]
    assert collect_sorted_tuples(result_df, "doc_id", "text_sha256", "keep_id") == [
        (doc_id, digest, expected.index(digest))
        for doc_id, digest in enumerate(expected)
    ]


def test_handles_null_ids_and_duplicate_rows(spark, corpus, tmp_path):
    rows = [(5, "a b", "s"), (5, "a b", "t"), (5, "a  b", "s")]
    rows += [(None, "a b", None), (None, "c", "s")]
    docs_df = corpus(rows)
    index = DigestIndex(spark, str(tmp_path))
    assert collect_sorted_tuples(index.add(docs_df, "first"), *RESULT_COLUMNS) == [
        (None, None, 1, True),
        (None, 5, 4, False),
        *[(5, 5, 4, True)] * 3,
    ]
    deduplicated_df = index.deduplicate(docs_df, "first")
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(None,), (5,)]


def test_deduplicates_later_batches_against_persisted_index(spark, corpus, tmp_path):
    index_dir = str(tmp_path / "an index")
    index = DigestIndex(spark, index_dir, n_buckets=3)
    assert index.add(corpus([]), "empty").count() == 0
    index.add(corpus([(10, "old", "s"), (11, "older", "s")]), "january")
    spark.sql(f"DROP TABLE {index.table}")

    reopened = DigestIndex(spark, index_dir, n_buckets=99)
    february_df = corpus(
        [(1, "old", "s"), (11, "older", "s"), (3, "new", "s"), (2, "new", "s")]
    )
    expected = [
        (1, 10, 1, False),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (11, 11, 1, False),
    ]
    for _ in ("first run", "rerun"):
        assert (
            collect_sorted_tuples(
                reopened.add(february_df, "february"), *RESULT_COLUMNS
            )
            == expected
        )
    assert reopened.n_buckets == 3
    assert collect_sorted_tuples(reopened.entries(), "keep_id") == [(2,), (10,), (11,)]


def test_join_does_not_shuffle_bucketed_index(spark, corpus, tmp_path):
    index = DigestIndex(spark, str(tmp_path), n_buckets=3)
    plan = physical_plan(index.add(corpus(["a", "b"]), "first"))
    plan_tree = plan[: plan.index("\n\n")].splitlines()
    scan_idx = next(i for i, line in enumerate(plan_tree) if index.table in line)
    assert "Bucketed: true" in plan and "Exchange" not in "".join(
        plan_tree[scan_idx - 2 : scan_idx]
    )
    assert not re.search("Python|Arrow|Broadcast", plan)
