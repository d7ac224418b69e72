"""Document quality scoring that combines a text classifier with host and path priors.

The classifier gives a log likelihood ratio for each text. Other documents with the same path and
host supply the prior odds. Empirical Bayes estimates the shrinkage from the whole corpus: a path
with few documents is shrunk toward its host, and a small host toward the global mean.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.names import as_column
from forecourt.functions.numeric import clamp
from forecourt.kernels.arrays import to_matrix
from forecourt.llm.corpus import CorpusColumns, filter_by_keys, deduplicate_by_key
from forecourt.llm.groups import SaltedGroups, with_row_id
from forecourt.llm.logistic import fit_logistic, logit, sigmoid
from forecourt.llm.per_text import map_texts
from forecourt.llm.style import N_FEATURES, StyleFeatureExtractor
from forecourt.runtime import materialize

MAX_EXAMPLES = 20_000
RIDGE = 0.01
# Bounds on prior strength, as document pseudo-counts. They keep estimates away from 0 and 1 and
# the strength finite.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e15
MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class TextClassifier:
    """A linear model over style features that scores the log likelihood ratio of good to bad."""

    weights: tuple[float, ...]
    intercept: float
    base_log_odds: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = MAX_EXAMPLES,
        columns: CorpusColumns = CorpusColumns(),
    ) -> TextClassifier:
        """Train on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

        A label is 1 for good and 0 for bad. Other labels and null ids are ignored. Duplicate labels
        are resolved by majority vote, and ties are dropped. Without labels every text scores zero.
        """
        texts = docs.select(columns.doc_id(), as_column(columns.text).alias("text"))
        sampled_labels = (
            labels.select(
                columns.doc_id(), as_column(label_col).cast("double").alias("good")
            )
            .filter("good IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.avg("good").alias("good"))
            .filter("good != 0.5")
            .join(texts.select("doc_id").distinct().hint("merge"), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
        )
        labelled_texts = texts.join(F.broadcast(sampled_labels), "doc_id")
        features = map_texts(
            StyleFeatureExtractor, F.col("row.text"), "array<float>"
        ).alias("features")
        examples = (
            deduplicate_by_key(labelled_texts, F.col("doc_id").alias("row_key"))
            .select("row_key", F.round("row.good").alias("good"), features)
            .toArrow()
            .sort_by("row_key")
        )
        targets = examples["good"].to_numpy()
        weights, intercept = fit_logistic(
            to_matrix(examples["features"], N_FEATURES), targets, RIDGE
        )
        base_odds = (targets.sum() + 1) / (len(targets) - targets.sum() + 1)
        return cls(
            tuple(weights.tolist()),
            intercept - math.log(base_odds),
            math.log(base_odds),
        )

    def evidence(self, text: Column | str) -> Column:
        weights = np.array(self.weights)
        intercept = self.intercept

        def create_scorer() -> Callable[[str], float]:
            extractor = StyleFeatureExtractor()
            return lambda text: extractor(text) @ weights + intercept

        return map_texts(create_scorer, text, "double")


class _Shrinkage(NamedTuple):
    """The global mean probability and the host and path prior strengths, as document pseudo-counts."""

    mean: float
    host: float
    path: float

    @classmethod
    def estimate(cls, host_stats: DataFrame) -> _Shrinkage:
        """Estimate beta priors by the method of moments, using a nested ANOVA over all sites."""
        moments = host_stats.selectExpr(
            "count(*) AS n_hosts",
            "sum(n_paths) AS n_paths",
            "sum(host_n) AS n",
            "sum(host_sum) AS total",
            "sum(squares) AS by_document",
            "sum(path_squares) AS by_path",
            "sum(pow(host_sum, 2) / host_n) AS by_host",
            "sum(path_sizes / host_n) AS paths_in_hosts",
            "sum(path_sizes) / sum(host_n) AS paths_in_all",
            "sum(pow(host_n, 2)) / sum(host_n) AS hosts_in_all",
        ).first()
        if not moments.n_hosts:
            return cls(0.5, STRONGEST_PRIOR, STRONGEST_PRIOR)
        mean = moments.total / moments.n

        def estimate_variance(sum_squares: float, weight: float) -> float:
            return max(sum_squares, 0.0) / weight if weight > 0.5 else 0.0

        def estimate_prior_strength(variance: float) -> float:
            pseudo_count = (
                mean * (1 - mean) / variance - 1 if variance else STRONGEST_PRIOR
            )
            return min(max(pseudo_count, WEAKEST_PRIOR), STRONGEST_PRIOR)

        residual_var = estimate_variance(
            moments.by_document - moments.by_path, moments.n - moments.n_paths
        )
        path_var = estimate_variance(
            moments.by_path
            - moments.by_host
            - residual_var * (moments.n_paths - moments.n_hosts),
            moments.n - moments.paths_in_hosts,
        )
        nested_contribution = residual_var * (moments.n_hosts - 1)
        nested_contribution += path_var * (
            moments.paths_in_hosts - moments.paths_in_all
        )
        host_var = estimate_variance(
            moments.by_host - mean * moments.total - nested_contribution,
            moments.n - moments.hosts_in_all,
        )
        return cls(
            mean, estimate_prior_strength(host_var), estimate_prior_strength(path_var)
        )


def with_site_priors(df: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` to a DataFrame with ``host``, ``path`` and ``chance``.

    Each prior is the posterior mean of ``chance`` for that host or path. Priors are computed
    leave-one-out, so a row's own evidence is not counted twice.
    """
    keys = {"host_key": F.struct("host"), "path_key": F.struct("path")}
    path_groups = SaltedGroups(
        with_row_id(df.withColumns(keys), "row"), list(keys), "row"
    )
    path_stats = path_groups.summary(
        F.expr("count(*) AS path_n"),
        F.expr("sum(chance) AS path_sum"),
        F.expr("sum(chance * chance) AS own_squares"),
    )
    path_stats = materialize(path_stats).withColumnRenamed("_salts", "path_salts")
    host_groups = SaltedGroups(path_stats, ["host_key"], "path_key")
    host_stats = host_groups.summary(
        F.expr("count(*) AS n_paths"),
        F.expr("sum(path_n) AS host_n"),
        F.expr("sum(path_sum) AS host_sum"),
        F.expr("sum(own_squares) AS squares"),
        F.expr("sum(pow(path_sum, 2) / path_n) AS path_squares"),
        F.expr("sum(pow(path_n, 2)) AS path_sizes"),
    )
    shrinkage = _Shrinkage.estimate(host_stats)

    def posterior_mean(level: str, prior: Column, strength: float) -> Column:
        leave_one_out_sum = F.col(f"{level}_sum") - F.col("chance")
        mean = (leave_one_out_sum + strength * prior) / (
            F.col(f"{level}_n") - 1 + strength
        )
        return clamp(mean, MIN_PROBABILITY, 1 - MIN_PROBABILITY)

    return (
        path_groups.attach(
            host_groups.attach(host_stats).withColumnRenamed("path_salts", "_salts")
        )
        .withColumn(
            "host_prior", posterior_mean("host", F.lit(shrinkage.mean), shrinkage.host)
        )
        .withColumn(
            "path_prior", posterior_mean("path", F.col("host_prior"), shrinkage.path)
        )
        .select(*df.columns, "host_prior", "path_prior")
    )


def parse_site(url: Column | str) -> tuple[Column, Column]:
    """Extract the host without ``www.`` and the first path segment. Both are null for a malformed URL."""
    host, path = (
        F.try_parse_url(as_column(url), F.lit(part)) for part in ("HOST", "PATH")
    )
    return F.regexp_replace(F.lower(host), r"^www\.", ""), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


@dataclass(frozen=True)
class QualityFilter:
    """Keeps documents whose posterior probability of being good is at least ``threshold``.

    ``host`` and ``path`` are any two nested grouping keys, such as those from ``parse_site``. Null
    keys form their own group. Duplicate rows each count toward their group and get the same result.
    Null text is scored as empty, and long text is not truncated. Other columns are ignored
    regardless of their names, and empty input produces empty output.
    """

    classifier: TextClassifier
    host: Column | str
    path: Column | str
    threshold: float = 0.5
    columns: CorpusColumns = CorpusColumns()

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``kept``, the posterior ``quality``, its components and ``row_key`` per row."""
        evidence_df = docs.select(
            self.columns.doc_id(),
            self._row_key(),
            as_column(self.host).alias("host"),
            as_column(self.path).alias("path"),
            self.classifier.evidence(self.columns.text).alias("evidence"),
        )
        probability = sigmoid(F.col("evidence") + self.classifier.base_log_odds)
        # Round away floating-point differences in the sums, which depend on task order.
        quality = F.round(sigmoid(F.col("evidence") + logit(F.col("path_prior"))), 9)
        return with_site_priors(evidence_df.withColumn("chance", probability)).select(
            "doc_id",
            (quality >= self.threshold).alias("kept"),
            quality.alias("quality"),
            *(
                F.round(name, 9).alias(name)
                for name in ("evidence", "host_prior", "path_prior")
            ),
            "row_key",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the input rows that meet the quality threshold, unchanged."""
        return filter_by_keys(
            docs, self._row_key(), self.score(docs).filter("kept"), once=False
        )

    def _row_key(self) -> Column:
        return self.columns.row_key(self.host, self.path)
