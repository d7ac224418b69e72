"""BPE pre-tokenization that splits text at exactly the same boundaries as tiktoken.

Split patterns use the letter and digit classes, which grow with every Unicode version. The
``regex`` module may support a newer version than tiktoken, which treats the additions as symbols.
"""

from __future__ import annotations

import re
import sys
from functools import cache

import numpy as np
import regex
import tiktoken

# The published split pattern for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LETTERS_OR_DIGITS = r"[\p{L}\p{N}]+"
# A code point that no Unicode version will ever assign.
UNASSIGNED = "\uffff"
# With SPLIT_PATTERN, the start of a whitespace run is always a pre-token boundary.
LAST_SEAM = regex.compile(r"(?r)(?<=\S)\s")
NEXT_SEAM = regex.compile(r"\S(?=\s)")


@cache
def newer_characters() -> str:
    """Return the letters and digits unknown to tiktoken as character class ranges."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alphanumerics = "".join(regex.findall(LETTERS_OR_DIGITS, all_chars))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve",
        pat_str=LETTERS_OR_DIGITS,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    unknown_chars = set(alphanumerics).difference(
        encoding.decode(encoding.encode_ordinary(alphanumerics))
    )
    code_points = np.array(sorted(map(ord, unknown_chars)))
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs if len(run))


class PreTokenizer:
    """Split text into pattern matches, treating characters in ``newer_ranges`` as unassigned."""

    def __init__(self, pattern: str, newer_ranges: str):
        self.pattern = regex.compile(pattern)
        if self.pattern.groups:
            raise ValueError("A split pattern may have no capturing groups")
        # Check a single enclosing range first to reject most characters cheaply.
        self.newer = (
            re.compile(f"[{newer_ranges[0]}-{newer_ranges[-1]}](?<=[{newer_ranges}])")
            if newer_ranges
            else None
        )

    def __call__(self, text: str) -> list[str]:
        if not self.newer or text.isascii() or not self.newer.search(text):
            return self.pattern.findall(text, concurrent=False)
        matches = self.pattern.finditer(
            self.newer.sub(UNASSIGNED, text), concurrent=False
        )
        return [text[match.start() : match.end()] for match in matches]

    def reach(self, text: str, start: int, end: int) -> tuple[int, int]:
        """Return the range in which pre-tokens may change if ``text[start:end]`` is replaced."""
        if self.pattern.pattern != SPLIT_PATTERN:
            return 0, len(text)
        before = LAST_SEAM.search(text, 0, start)
        after = NEXT_SEAM.search(text, end)
        return before.start() if before else 0, after.end() if after else len(text)
