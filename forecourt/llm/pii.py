"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Well-formed values are always reported. Loose patterns generate additional, overlapping candidate
spans, which boosted trees score on format and context. Candidates are accepted using thresholds
calibrated on held-out examples. Detection and redaction are per-row SQL expressions and require no
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.names import quoted
from forecourt.llm.boosted_trees import fit_margin_sql
from forecourt.llm.in_row import let, running_maxima
from forecourt.llm.logistic import fit_logistic
from forecourt.llm.pii_candidates import (
    STRICT_GENERATORS,
    PII_TYPES,
    LOOSE_GENERATORS,
    bind_text_sql,
    features_sql,
    candidate_spans_sql,
)
from forecourt.llm.text import whole_text_sql
from forecourt.runtime import materialize

MAX_EXAMPLES = 50_000
MIN_PRECISION = 0.9
N_TREES, TREE_DEPTH, STEP_SIZE = 12, 6, 0.4
# Hold out one in this many examples for calibration.
HOLDOUT_INTERVAL = 3
CALIBRATION_RIDGE = 0.1
# Candidate spans are short, so overlapping spans are at most this many positions apart when sorted.
MAX_COMPETING_SPANS = 32

_BYTE_ORDER_MARK = "X'0000FEFF'"
_PII_TYPES_SQL = f"array({', '.join(map(repr, PII_TYPES))})"


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that meets ``min_precision``, or 1.0 if none does."""
    for threshold in np.unique([0.5, *probabilities[probabilities > 0.5]]):
        accepted = labels[probabilities >= threshold]
        if accepted.sum() >= min_precision * len(accepted):
            return float(threshold)
    return 1.0


@dataclass(frozen=True)
class PiiDetector:
    """A boosted tree model compiled to SQL, with Platt scaling and a threshold per PII type."""

    margin_sql: str
    slope: float
    intercept: float
    thresholds: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        min_precision: float = MIN_PRECISION,
        max_examples: int = MAX_EXAMPLES,
    ) -> PiiDetector:
        """Train on ``text`` and its labelled ``spans``, each with ``kind``, ``start`` and ``end``.

        Up to ``max_examples`` candidate spans are sampled from the texts by hash. A third of them
        are held out to calibrate the scores and to select a threshold per PII type that meets
        ``min_precision``. Null ``spans`` are treated as empty.
        """
        candidates = bind_text_sql(
            whole_text_sql("text"), candidate_spans_sql(LOOSE_GENERATORS)
        )
        matches_label = f"""exists(spans, own -> own.kind = {_PII_TYPES_SQL}[span.kind]
            AND own.start = span.start AND own.end = span.end)"""
        sample = materialize(
            examples.selectExpr(
                "xxhash64(text) AS draw", "spans", f"explode({candidates}) AS span"
            )
            .selectExpr("draw", "span", f"double({matches_label} IS TRUE) AS label")
            .orderBy("draw", "span", "label")
            .limit(max_examples)
            .selectExpr(
                f"pmod(draw, {HOLDOUT_INTERVAL}) = 0 AS is_held_out",
                "span.kind",
                "label",
                f"{features_sql('span')} AS features",
            )
        )
        if (train := sample.filter("NOT is_held_out")).isEmpty():
            raise ValueError(
                "The examples hold too few spans that resemble personal data"
            )
        margin_sql = fit_margin_sql(train, N_TREES, TREE_DEPTH, STEP_SIZE)

        held_out = (
            sample.filter("is_held_out")
            .selectExpr("kind", "label", margin_sql)
            .collect()
        )
        type_ids, labels, margins = np.array(held_out, np.float64).reshape(-1, 3).T
        (slope,), intercept = fit_logistic(margins, labels, CALIBRATION_RIDGE)
        probabilities = (1 + np.tanh((slope * margins + intercept) / 2)) / 2
        thresholds = (
            _select_threshold(
                probabilities[type_ids == type_id],
                labels[type_ids == type_id],
                min_precision,
            )
            for type_id in range(len(PII_TYPES))
        )
        return cls(margin_sql, float(slope), intercept, tuple(thresholds))

    def spans(self, text_col: str = "text") -> Column:
        """Return the PII spans in a text column, sorted by start and then in ``PII_TYPES`` order.

        Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a PII probability
        (``chance``) and an ``is_certain`` flag for strict matches. Strict matches of different types
        may overlap. Any other span is dropped if it overlaps a higher-ranked one, ranking by strict
        match, higher probability, greater length and earlier position, in that order. Null and
        empty texts have no spans.
        """
        margin = let({"features": features_sql("span")}, self.margin_sql)
        probability = (
            f"(1 + tanh(({self.slope!r}D * {margin} + {self.intercept!r}D) / 2)) / 2"
        )
        thresholds = (
            f"array({', '.join(f'{threshold!r}D' for threshold in self.thresholds)})"
        )

        def scored_spans_sql(
            candidates: str, probability: str, is_certain: bool
        ) -> str:
            return f"""transform({candidates}, span -> struct(span.start AS start, span.kind AS kind,
                span.end AS end, {probability} AS chance, {is_certain} AS is_certain))"""

        def rank_sql(index: str) -> str:
            span = f"ordered[{index}]"
            return f"""struct({span}.is_certain AS is_certain, {span}.chance AS chance,
                {span}.end - {span}.start AS length, -{index} AS earliness)"""

        nearby_indices = f"sequence(greatest(at - {MAX_COMPETING_SPANS}, 0), least(at + {MAX_COMPETING_SPANS}, size(ordered) - 1))"
        is_suppressed = f"""exists({nearby_indices}, other -> ordered[other].start < span.end
            AND span.start < ordered[other].end AND {rank_sql("other")} > {rank_sql("at")})"""
        loose_spans = scored_spans_sql(
            candidate_spans_sql(LOOSE_GENERATORS), probability, False
        )
        bindings = {
            "certain": scored_spans_sql(
                candidate_spans_sql(STRICT_GENERATORS), "1D", True
            ),
            "likely": f"filter({loose_spans}, span -> span.chance >= {thresholds}[span.kind])",
            "ordered": "sort_array(concat(certain, likely))",
            "chosen": f"filter(ordered, (span, at) -> span.is_certain OR NOT {is_suppressed})",
        }
        output_spans = f"""transform(chosen, span -> struct({_PII_TYPES_SQL}[span.kind] AS kind,
            span.start AS start, span.end AS end, span.chance AS chance,
            span.is_certain AS is_certain))"""
        return F.expr(
            bind_text_sql(whole_text_sql(text_col), let(bindings, output_spans))
        )

    def scan(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``spans`` and ``redacted`` columns, overwriting any input columns with those names.

        Returns one row per input row, including duplicates. Texts are scanned without truncation.
        """
        # A generator is evaluated once per row, however often its result is referenced downstream.
        with_spans = docs.withColumn(
            "spans", F.explode_outer(F.array(self.spans(text_col)))
        )
        return with_spans.withColumn("redacted", redact(text_col, "spans"))


def redact(text_col: str, spans_col: str) -> Column:
    """Replace each span in the text with a placeholder for its PII type, such as ``[EMAIL]``.

    Spans must be sorted by start. Overlapping spans are merged and take the first span's type.
    Null text produces an empty string.
    """

    def substring_sql(start: str, end: str) -> str:
        # UTF-32 is fixed-width, so it can be sliced by offset without scanning from the start.
        byte_slice = f"substr(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode({_BYTE_ORDER_MARK} || {byte_slice}, 'UTF-32')"

    previous_end = "nvl(get(reach, at - 1), 0)"
    segments = f"""transform(given.spans, (span, at) -> if(span.start < {previous_end}, '',
        {substring_sql(previous_end, "span.start")} || '[' || upper(span.kind) || ']'))"""
    redacted = let(
        {
            "wide": "encode(given.text, 'UTF-32')",
            "reach": running_maxima("given.spans.end"),
        },
        f"array_join({segments}, '') || {substring_sql('array_max(reach)', 'length(given.text)')}",
    )
    bindings = {
        "given": f"struct({whole_text_sql(text_col)} AS text, {quoted(spans_col)} AS spans)"
    }
    return F.expr(let(bindings, f"if(size(given.spans) > 0, {redacted}, given.text)"))
