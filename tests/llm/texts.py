"""Synthetic texts for tests, including edge cases."""

from __future__ import annotations

import hashlib
import random

from hypothesis import strategies as st

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "It's   two  spaces\n\n\nand I'll say <|endoftext|> so",
    "naïve café 東京 🙂👩\u200d👩\u200d👧 e\u0301 İstanbul\u00a0ẞ\x00\x1f\ufeff",
    "x" * 40_000,
    "7" * 40_000,
    " " * 20_000 + "end",
    "lorem ipsum dolor. " * 15_000,
]

FRAGMENTS = [*"ab é1.,'\n\t", "  ", "'ll", "'s", "the", " the"]
FRAGMENTS += ["🙂", "東", "<|endoftext|>", "<|", "aaaa"]
edge_case_text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=300).map(
    "".join
)


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
