from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.license_templates import TEMPLATES
from forecourt.llm.licenses import LicenseScanner, with_licenses
from forecourt.llm.patience import align, longest_increasing_subsequence
from tests.comparing import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, random_words

scan = LicenseScanner()

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "distributed under the terms of the GNU Lesser General Public Licence v2.1": "LGPL-2.1",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
}


def render_template(template) -> str:
    return template.text.replace("{", "").replace("}", "")


@given(st.permutations(range(7)))
def test_longest_increasing_subsequence_matches_brute_force(permutation):
    pairs = list(enumerate(permutation))
    subsequences = (seq for n in range(8) for seq in combinations(pairs, n))
    increasing = [
        list(seq) for seq in subsequences if all(a[1] < b[1] for a, b in pairwise(seq))
    ]
    actual = longest_increasing_subsequence(pairs)
    assert actual in increasing and len(actual) == len(increasing[-1])


@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=25))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(text, text)) == len(text)


def test_common_words_are_aligned_within_gaps():
    pairs = align("the x the cat and the dog the".split(), "the cat or the dog".split())
    assert [template_idx for _, template_idx in pairs] == [0, 1, 3, 4] and pairs[2] == (
        5,
        3,
    )


def test_distinguishes_each_template_from_similar_licenses():
    rng = random.Random(4)
    for template in TEMPLATES:
        prefix = " ".join(random_words(rng, 40)) + " İ 🙂 "
        suffix = " " + " ".join(random_words(rng, 40))
        text = render_template(template).rstrip(".")
        expected = template.license, len(prefix), len(prefix + text), 1.0
        assert scan(prefix + text + suffix) == [expected]


@pytest.mark.parametrize("notice", NOTICES)
def test_detects_every_occurrence_of_short_notice(notice):
    assert [match[0] for match in scan(f"{notice}\n" * 3)] == [NOTICES[notice]] * 3


def test_reworded_license_has_partial_coverage():
    words = render_template(TEMPLATES[0]).upper().split()
    edited = [*words[:12], "EXTRA", "WORDS", *words[12:50], *words[58:]]
    ((license_id, _, _, coverage),) = scan("\n * ".join(edited))
    assert license_id == "MIT" and 0.85 < coverage < 0.95
    assert scan(" ".join(words[:40])) == scan(" ".join(sorted(words))) == []


def test_ignores_license_keywords_in_unrelated_text():
    assert (
        scan(
            "She studied at MIT and lost the license under a bench. All her rights stay."
        )
        == []
    )


def test_with_licenses_handles_edge_case_rows(corpus):
    two_notices = "All rights reserved. Released under the MIT License."
    result_df = with_licenses(
        corpus([*EDGE_CASE_TEXTS, (None, two_notices, None), (None, two_notices, None)])
    )
    assert collect_sorted_tuples(
        result_df.selectExpr("license", "coverage", "size(matches)")
    ) == [
        *[(None, 0.0, 0)] * len(EDGE_CASE_TEXTS),
        *[("LicenseRef-All-Rights-Reserved", 1.0, 2)] * 2,
    ]
    assert with_licenses(corpus([])).collect() == []


def test_query_detects_exactly_the_declared_licenses(spark, data_dir, sample_texts):
    rows = queries.document_licenses(spark, data_dir).collect()
    assert len(rows) == len(sample_texts) and any(row.license for row in rows)
    for row in rows:
        expected = {
            name
            for notice, name in NOTICES.items()
            if notice in sample_texts[row.doc_id]
        }
        assert {
            match.split(":")[0] for match in row.matches.split(",") if match
        } == expected
