"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    chain, reversed_pairs = chains[-1], []
    while chain:
        pair, chain = chain
        reversed_pairs.append(pair)
    return reversed_pairs[::-1]


def _find_anchors(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the index pairs of words that occur exactly once in each sequence.

    If there are none, fall back to the first occurrence of the rarest shared word. This splits a
    repetitive range into smaller ranges in which words are unique again.
    """
    text_counts = Counter(text)
    template_counts = Counter(template)
    shared_counts = {
        word: n + template_counts[word]
        for word, n in text_counts.items()
        if word in template_counts
    }
    if not shared_counts:
        return []
    if shared_counts[rarest := min(shared_counts, key=shared_counts.get)] > 2:
        return [(text.index(rarest), template.index(rarest))]
    template_index = {word: j for j, word in enumerate(template)}
    return [
        (i, template_index[word])
        for i, word in enumerate(text)
        if shared_counts.get(word) == 2
    ]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return (text index, template index) pairs of matching words, increasing in both indices.

    Matches the longest common subsequence of unique words first, then repeats within each gap.
    """
    aligned: list[Pair] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        start, end, template_start, template_end = gaps.pop()
        anchors = longest_increasing_subsequence(
            _find_anchors(text[start:end], template[template_start:template_end])
        )
        anchors = [(start + i, template_start + j) for i, j in anchors]
        aligned += anchors
        for i, j in [*anchors, (end, template_end)] if anchors else ():
            if i > start and j > template_start:
                gaps.append((start, i, template_start, j))
            start, template_start = i + 1, j + 1
    return sorted(aligned)
