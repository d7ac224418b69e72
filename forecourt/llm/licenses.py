"""Detect licence texts and notices in documents, even when reworded or rewrapped."""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.license_templates import EQUIVALENT_WORDS, TEMPLATES, LicenseTemplate
from forecourt.llm.patience import align
from forecourt.llm.per_text import map_texts

MIN_COVERAGE = 0.8
# Maximum length of a match relative to its template.
MAX_SPAN_RATIO = 1.5
# Matches a run of letters, or a number with optional dot-separated parts.
WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
MATCHES_SCHEMA = (
    "array<struct<license: string, start: bigint, end: bigint, coverage: double>>"
)

# Also normalise version numbers, so that "2.0" matches "2".
_CANONICAL_WORDS = {
    **EQUIVALENT_WORDS,
    **{f"{major}.0": str(major) for major in range(10)},
}


def _lowercase_preserving_offsets(text: str) -> str:
    """Lowercase the text without changing character offsets."""
    return text.replace("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "i").lower()


def _normalise_words(words: list[str]) -> list[str]:
    return list(map(_CANONICAL_WORDS.get, words, words))


class _Match(NamedTuple):
    """A template match spanning word indices ``first`` to ``last``, inclusive."""

    n_aligned: int
    coverage: float
    license: str
    first: int
    last: int


class _CompiledTemplate:
    """A tokenised template with the criteria used to prefilter spans before alignment."""

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        self.license = template.license
        self.words = []
        self.required = set()
        for part_idx, part in enumerate(re.split("[{}]", template.text)):
            words = _normalise_words(
                WORD_PATTERN.findall(_lowercase_preserving_offsets(part))
            )
            if part_idx % 2:
                self.required.update(
                    range(len(self.words), len(self.words) + len(words))
                )
            self.words += words
        if not self.words:
            raise ValueError(f"A template of {template.license} has no words")
        self.counts = Counter(self.words)
        self.required_words = {self.words[idx] for idx in self.required}
        self.needed = max(math.ceil(round(min_coverage * len(self.words), 9)), 1)
        self.closing_words = set(self.words[self.needed - 1 :])

    def _stretches(self, words: Sequence[str]) -> Iterator[tuple[int, int]]:
        """Yield the minimal candidate spans that contain enough template words, in any order."""
        template_counts = self.counts
        max_span = math.ceil(MAX_SPAN_RATIO * len(self.words))
        window = deque()
        window_counts = Counter()
        n_matched = 0
        for last_idx in (
            idx for idx, word in enumerate(words) if word in template_counts
        ):
            word = words[last_idx]
            window.append(last_idx)
            window_counts[word] += 1
            n_matched += window_counts[word] <= template_counts[word]
            while (
                window_counts[first_word := words[window[0]]]
                > template_counts[first_word]
                or window[0] <= last_idx - max_span
            ):
                n_matched -= window_counts[first_word] <= template_counts[first_word]
                window_counts[first_word] -= 1
                window.popleft()
            if n_matched >= self.needed and word in self.closing_words:
                yield window[0], last_idx + 1

    def matches(self, words: Sequence[str]) -> Iterator[_Match]:
        min_start = 0
        for start, end in self._stretches(words):
            if end - (start := max(start, min_start)) < self.needed:
                continue
            pairs = align(words[start:end], self.words)
            if len(pairs) >= self.needed and self.required <= {
                template_idx for _, template_idx in pairs
            }:
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                yield _Match(
                    len(pairs), len(pairs) / len(self.words), self.license, first, last
                )
                if len(pairs) == len(self.words):
                    min_start = last + 1


class LicenseScanner:
    """Scan a text for non-overlapping matches of the licence templates."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        min_coverage: float = MIN_COVERAGE,
    ):
        self.wordings = [
            _CompiledTemplate(template, min_coverage) for template in templates
        ]
        self.telling = set(_CANONICAL_WORDS).union(
            *(template.required_words for template in self.wordings)
        )

    def __call__(self, text: str) -> list[tuple[str, int, int, float]]:
        words = WORD_PATTERN.findall(lowercased := _lowercase_preserving_offsets(text))
        found_keywords = set(_normalise_words(list(self.telling.intersection(words))))
        candidates = [
            template
            for template in self.wordings
            if template.required_words <= found_keywords
        ]
        words = _normalise_words(words) if candidates else []
        matches = [
            match for candidate in candidates for match in candidate.matches(words)
        ]
        matches.sort(
            key=lambda match: (
                -match.n_aligned,
                -match.coverage,
                match.last - match.first,
                match,
            )
        )

        word_spans = (
            [word.span() for word in WORD_PATTERN.finditer(lowercased)]
            if matches
            else []
        )
        covered_mask = bytearray(len(word_spans))
        selected = []
        for _, coverage, spdx_id, first, last in matches:
            if not any(covered_mask[first : last + 1]):
                covered_mask[first : last + 1] = b"\1" * (last + 1 - first)
                selected.append(
                    (spdx_id, word_spans[first][0], word_spans[last][1], coverage)
                )
        return sorted(selected, key=lambda match: match[1])


def license_matches(
    text: Column | str,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> Column:
    """Return the spans that align with at least ``min_coverage`` of a template's words.

    Matches are in text order. Each has a ``license``, ``start`` and exclusive ``end`` offsets in
    code points, and a ``coverage``. Case, punctuation and line breaks are ignored. Overlaps are
    resolved by most aligned words, then highest coverage, shortest span and alphabetical order of
    licence ID. Null and empty texts have no matches.
    """
    scanner = LicenseScanner(templates, min_coverage)
    return map_texts(lambda: scanner, text, MATCHES_SCHEMA)


def with_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``matches``, plus the ``license`` and ``coverage`` of the first highest-coverage match.

    If nothing matches, as with null or empty text, the licence is null and the coverage is 0.
    Texts are scanned without truncation. Each input row, including duplicates, produces one output
    row. Existing columns with any of the three output names are overwritten.
    """
    best_match_sql = "get(matches, int(array_position(matches.coverage, array_max(matches.coverage))) - 1)"
    return docs.withColumn(
        "matches", license_matches(text, templates, min_coverage)
    ).withColumns(
        {
            "license": F.expr(f"{best_match_sql}.license"),
            "coverage": F.expr(f"nvl({best_match_sql}.coverage, 0D)"),
        }
    )
