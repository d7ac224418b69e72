from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries
from forecourt.llm.quality import (
    QualityFilter,
    TextClassifier,
    parse_site,
    with_site_priors,
)
from forecourt.queries.tables import table
from tests.comparing import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS

SITES_SCHEMA = "name string, host string, path string, chance double"
LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def classifier(spark, larger_data_dir) -> TextClassifier:
    labels_df = table(spark, larger_data_dir, "labels").filter("doc_id % 3 != 0")
    return TextClassifier.fit(queries.documents(spark, larger_data_dir), labels_df)


def test_predicts_held_out_labels(spark, larger_data_dir, classifier):
    docs_df = queries.documents(spark, larger_data_dir)
    labels_df = table(spark, larger_data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    scored_df = QualityFilter(classifier, "source", "lang").score(docs_df)
    held_out_df = scored_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    keep_rate_by_label = dict(
        held_out_df.groupBy("label").agg(F.expr("avg(int(kept))")).collect()
    )
    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.1


def test_sparse_site_priors_shrink_toward_parent_prior(frame):
    rng, rows = random.Random(3), []
    for host in range(30):
        host_rate = rng.betavariate(3, 3)
        for path in range(4):
            path_rate = min(max(rng.gauss(host_rate, 0.1), 0), 1)
            rows += [
                ("", f"h{host}", f"p{path}", float(rng.random() < path_rate))
                for _ in range(30)
            ]
    rows += [("large", "bad", "main", 0.0)] * 200 + [("small", "tiny", "main", 0.0)] * 3
    rows += [("new path", "bad", "new", 1.0), ("alone", None, None, 1.0)]
    priors = {
        row.name: row for row in with_site_priors(frame(rows, SITES_SCHEMA)).collect()
    }
    global_mean = sum(row[-1] for row in rows) / len(rows)

    assert (
        priors["alone"].host_prior
        == pytest.approx(global_mean)
        == priors["alone"].path_prior
    )
    assert (
        priors["large"].path_prior
        < 0.02
        < 0.15
        < priors["small"].path_prior
        < global_mean
    )
    assert priors["new path"].path_prior == pytest.approx(priors["new path"].host_prior)
    assert priors["new path"].path_prior < 0.05


def test_priors_equal_global_mean_when_site_rates_are_identical(frame):
    rows = [("any", f"h{n % 5}", f"p{n % 3}", float(n % 4 > 0)) for n in range(600)]
    priors = [
        prior
        for (prior,) in collect_sorted_tuples(
            with_site_priors(frame(rows, SITES_SCHEMA)), "path_prior"
        )
    ]
    assert priors == pytest.approx([0.75] * 600)


def test_site_prior_determines_whether_ambiguous_text_is_kept(corpus, frame):
    # The spam is synthetic. The ambiguous text has equal numbers of positive and negative labels.
    good = "The river runs to the sea."
    spam = "BUY!!! NOW!!! $$$ WIN!!!"
    ambiguous = "12 34 56"
    examples = [good] * 10 + [spam] * 10 + [ambiguous] * 10
    labels = list(enumerate([1] * 10 + [0] * 10 + [0, 1] * 5))
    model = TextClassifier.fit(corpus(examples), frame(labels, LABELS_SCHEMA))
    rows = [(10, good, "library")] * 20 + [(20, spam, "spam")] * 20
    docs_df = corpus([*rows, (1, ambiguous, "library"), (2, ambiguous, "spam")])
    filtered_df = QualityFilter(model, "source", "lang").apply(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(1,), *[(10,)] * 20]


def test_scores_every_edge_case_row(corpus, classifier):
    quality_filter = QualityFilter(classifier, "source", "lang")
    rows = [*EDGE_CASE_TEXTS, (None, None, None), (None, None, None)]
    scored_rows = quality_filter.score(corpus(rows)).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.quality <= 1 and row.kept == (row.quality >= 0.5)
        for row in scored_rows
    )
    assert quality_filter.apply(corpus([])).count() == 0


def test_keeps_all_documents_when_no_labels_are_valid(corpus, frame):
    docs_df = corpus(["Some text.", "$$$ !!!", None])
    labels_df = frame(
        [(0, 1), (0, 0), (1, None), (None, 0), (2, 7), (99, 0)], LABELS_SCHEMA
    )
    scored_df = QualityFilter(
        TextClassifier.fit(docs_df, labels_df), "source", "lang"
    ).score(docs_df)
    assert collect_sorted_tuples(scored_df, "kept", "quality") == [(True, 0.5)] * 3


def test_parse_site_extracts_host_and_top_level_directory(frame):
    urls = [
        "https://WWW.Example.org/en/1?a=b",
        "http://example.org/2.html",
        "not a url",
        None,
    ]
    sites = (
        frame([(url,) for url in urls], "url string")
        .select(*parse_site("url"))
        .collect()
    )
    assert sites == [
        ("example.org", "en"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]
