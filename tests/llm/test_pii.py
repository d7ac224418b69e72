"""All addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from forecourt.llm import queries
from forecourt.llm.pii import PiiDetector
from forecourt.llm.pii_candidates import PII_TYPES
from forecourt.llm.pii_examples import generate_synthetic_examples
from tests.comparing import physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, sha256


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_valid_pii_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0])))


@pytest.fixture(scope="module")
def detector(spark) -> PiiDetector:
    return PiiDetector.fit(generate_synthetic_examples(spark))


def test_spans_flagged_certain_match_reference_rules(detector, corpus):
    fragments = [*"@.+- ()_\n0179é🙂", "a", "b.c", "x@y.z", "255", "256", "10.0.0.1"]
    fragments += [
        "+1 555",
        "0123456",
        "4111111111111111",
        "4111 1111-1111 1111",
        "0000000000000",
    ]
    rng = random.Random(6)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1_500)]
    for row in detector.scan(corpus(texts)).select("text", "spans").collect():
        assert [
            span[:3] for span in row.spans if span.is_certain
        ] == find_valid_pii_spans(row.text)


def test_precision_and_recall_on_held_out_examples(spark, detector):
    examples_df = generate_synthetic_examples(spark, 1_500, seed=7).withColumnRenamed(
        "spans", "truth"
    )
    rows = detector.scan(examples_df).collect()
    true_spans = {(i, *span) for i, row in enumerate(rows) for span in row.truth}
    detected_spans = [(i, span) for i, row in enumerate(rows) for span in row.spans]
    model_spans = {(i, *span[:3]) for i, span in detected_spans if not span.is_certain}
    missed_by_rules = {
        span
        for span in true_spans
        if not any(detected.is_certain for detected in rows[span[0]].spans)
    }
    assert len(missed_by_rules) > 300
    assert len(model_spans & true_spans) > 0.95 * len(model_spans) and len(
        model_spans & missed_by_rules
    ) > 0.95 * len(missed_by_rules)


def test_redaction_depends_on_format_and_context(detector, corpus):
    redactions = {
        "🙂 Mail ada.byron@example.org now": "🙂 Mail [EMAIL] now",
        "ask ada [at] example [dot] org about it": "ask [EMAIL] about it",
        "Please call 2025550143 tomorrow": "Please call [PHONE] tomorrow",
        "the desk, (202) 555-0143, is open": "the desk, [PHONE], is open",
        "seen on 2001:db8::8a2e:370 and 192.0.2.7": "seen on [IP] and [IP]",
        "so 4111111111111111 5500000000000004 too": "so [CARD] [CARD] too",
        "so +1 (202) 555-0143 198.151.100.204 too": "so [PHONE] [IP] too",
        "\ufeffroot@192.0.2.7\ufeff!": "\ufeff[EMAIL]\ufeff!",
    }
    non_pii_texts = [
        "Order 2025550143 is on its way",
        "the number 4111111111111112 appears",
        "We met at 10:30:15 in 1999-2004; the file is available at example.com",
    ]
    expected = redactions | {text: text for text in non_pii_texts}
    result_df = detector.scan(corpus(list(expected))).select("text", "redacted")
    assert dict(result_df.collect()) == expected


def test_scan_handles_edge_cases_without_python_udfs_or_shuffle(detector, corpus):
    dense_pii_text = "a@b.c 1.2.3.4, " * 4_000
    texts = [*EDGE_CASE_TEXTS, "1 " * 30_000, "a." * 30_000 + "@"]
    scanned_df = detector.scan(
        corpus([*texts, (None, dense_pii_text, None), (None, dense_pii_text, None)])
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(scanned_df))
    expected = [text or "" for text in texts] + ["[EMAIL] [IP], " * 4_000] * 2
    assert [row.redacted for row in scanned_df.select("redacted").collect()] == expected
    assert detector.scan(corpus([])).collect() == []


def test_fit_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="too few spans"):
        PiiDetector.fit(generate_synthetic_examples(spark, 0))


def test_pii_query_lists_and_counts_spans(spark, data_dir, sample_texts):
    rows = queries.personal_data(spark, data_dir).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        spans = find_valid_pii_spans(sample_texts[row.doc_id])
        labels = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES
        ]
        assert row.base_sha256 == sha256(",".join(labels))
        assert row.spans == ",".join(labels)
