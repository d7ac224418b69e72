"""Exact token counts for texts of any length, in bounded memory.

A tokenizer uses over a hundred bytes of memory per input character. Long texts are therefore
encoded in overlapping chunks, and adjacent chunks are spliced where their encodings provably match
the encoding of the full text.

A tokenizer first splits its input into words, left to right, and no token crosses a word boundary.
Truncating a chunk can therefore affect only its last words and any special token split by the
truncation, so earlier word boundaries are correct. The next chunk may begin mid-word, but it matches
the full-text encoding from the first correct boundary onward. Any word boundary shared by both
chunks and away from their edges is thus a safe splice point.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from forecourt.llm.per_text import map_texts
from forecourt.llm.text import text_or_empty

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256
# Number of words at each edge of a chunk that are never used as splice points.
EDGE_WORDS = 2
BEFORE_SPACE_PATTERN = re.compile(r"(?=[ \n])(?<=\S)")
# Limits on entry count and word length for each worker's token count cache.
KNOWN_WORDS, LONGEST_KNOWN_WORD = 500_000, 64
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class Encoder(Protocol):
    # Length of the longest special token, which is matched before pre-tokenization.
    longest_special: int

    def count(self, text: str) -> int: ...

    def words(self, text: str) -> tuple[int, dict[int, int]]:
        """Return the token count and a map from word start offset to the number of preceding tokens."""


def _always_splits_before_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer always splits between a word and the following space.

    The byte-level regex does, unless a normalizer or a special token handles the space first.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    special_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    consumes_whitespace = any(
        token.lstrip or token.rstrip or re.search(r"\s", token.content)
        for token in special_tokens
    )
    return (
        is_plain_byte_level and tokenizer.normalizer is None and not consumes_whitespace
    )


class JsonEncoder:
    """Encoder for a ``tokenizers`` JSON file. Each special token in a text counts as one token."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.longest_special = max(
            (len(token.content) for token in special_tokens), default=0
        )
        self.known = {} if _always_splits_before_spaces(self.tokenizer) else None

    def _counts(self, texts: list[str]) -> Iterator[int]:
        return map(
            len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )

    def count(self, text: str) -> int:
        """Count tokens, caching per-word counts if the tokenizer always splits before spaces."""
        if self.known is None:
            return sum(self._counts([text]))
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        words = BEFORE_SPACE_PATTERN.split(text)
        uncached_words = list(set(words).difference(self.known))
        self.known.update(zip(uncached_words, self._counts(uncached_words)))
        n_tokens = sum(map(self.known.__getitem__, words))
        for word in uncached_words:
            if len(word) > LONGEST_KNOWN_WORD:
                del self.known[word]
        return n_tokens

    def words(self, text: str) -> tuple[int, dict[int, int]]:
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoding.word_ids
        word_start_indices = [
            i for i in range(1, len(word_ids)) if word_ids[i] != word_ids[i - 1]
        ]
        return len(word_ids), {
            encoding.token_to_chars(i)[0]: i for i in word_start_indices
        }


class SentencePieceEncoder:
    """Encoder for a SentencePiece model.

    If the model's pieces span words, there are no splice points and texts are encoded in full.
    """

    longest_special = 0

    def __init__(self, content: bytes):
        self.model = SentencePieceProcessor(model_proto=content)
        cross_word_pattern = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
        pieces = self.model.id_to_piece(list(range(len(self.model))))
        self.keeps_words = not any(map(cross_word_pattern.search, pieces))

    def count(self, text: str) -> int:
        return len(self.model.encode(text))

    def words(self, text: str) -> tuple[int, dict[int, int]]:
        encoding = self.model.encode(text, return_type="offset_mapping")
        pieces = encoding["pieces"]
        offsets = encoding["offsets"]
        return len(pieces), {
            offsets[i][0]: i
            for i in range(1, len(pieces))
            if self.keeps_words and pieces[i][0] == SPACE_MARK != pieces[i - 1][-1]
        }


ENCODERS = {".json": JsonEncoder, ".model": SentencePieceEncoder}


class _Chunk(NamedTuple):
    """An encoded slice of a text.

    ``seams`` maps each candidate splice point, a word start away from the chunk's edges, to the
    number of tokens before it in the chunk.
    """

    start: int
    end: int
    n_tokens: int
    seams: dict[int, int]


@dataclass(frozen=True)
class ChunkedTokenCounter:
    """Counts a text's tokens in chunks. A chunk grows only if very long words leave no splice point."""

    encoder: Encoder
    chunk_chars: int = CHUNK_CHARS
    overlap_chars: int = OVERLAP_CHARS

    def __call__(self, text: str) -> int:
        if len(text) <= self.chunk_chars:
            return self.encoder.count(text)
        left = self._encode(text, 0, self.chunk_chars)
        last_splice = 0
        token_offset = 0
        while left.end < len(text):
            if spliced := self._splice(text, left, last_splice):
                right, last_splice = spliced
                token_offset += left.seams[last_splice] - right.seams[last_splice]
                left = right
            else:
                left = self._encode(text, left.start, 2 * left.end - left.start)
        return token_offset + left.n_tokens

    def _encode(self, text: str, start: int, end: int) -> _Chunk:
        n_tokens, tokens_before = self.encoder.words(text[start:end])
        offsets = sorted(tokens_before)
        margin = self.encoder.longest_special
        inner_offsets = offsets[
            bisect_left(offsets, margin) : bisect_right(offsets, end - start - margin)
        ]
        splice_points = {
            start + offset: tokens_before[offset]
            for offset in inner_offsets[EDGE_WORDS:-EDGE_WORDS]
        }
        return _Chunk(start, end, n_tokens, splice_points)

    def _splice(
        self, text: str, left: _Chunk, last_splice: int
    ) -> tuple[_Chunk, int] | None:
        """Return the next chunk and a splice point it shares with ``left``, or None if there is none.

        The overlap doubles on each attempt until it reaches the previous splice point.
        """
        last_candidate = max(left.seams, default=0)
        overlap = self.overlap_chars
        start = left.end
        while start > last_splice:
            start = max(left.end - overlap, last_splice)
            overlap = 2 * overlap
            if start < last_candidate:
                right = self._encode(text, start, left.end + self.chunk_chars)
                if shared_points := left.seams.keys() & right.seams.keys():
                    return right, max(shared_points)
        return None


def token_count(
    text: Column | str,
    tokenizer_path: str | Path,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> Column:
    """Count the tokens in the full text using a ``.json`` or ``.model`` tokenizer file.

    BOS, EOS and padding tokens are not counted. Null and empty texts have zero tokens.
    """
    path = Path(tokenizer_path)
    if path.suffix not in ENCODERS:
        raise ValueError(
            f"A tokenizer file must end in one of {', '.join(ENCODERS)}: {path}"
        )
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps must hold at least one character")
    encoder_cls = ENCODERS[path.suffix]
    content = path.read_bytes()

    def create_counter() -> ChunkedTokenCounter:
        return ChunkedTokenCounter(encoder_cls(content), chunk_chars, overlap_chars)

    return map_texts(create_counter, text, "bigint")


def with_token_counts(
    docs: DataFrame, tokenizer_path: str | Path, limit: int, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and an ``over_limit`` flag.

    Null text has zero bytes and tokens, and a token count equal to the limit is not flagged. All
    rows are preserved, including duplicates. Existing columns with these three names are replaced.
    """
    size_columns = {
        "n_bytes": F.octet_length(text_or_empty(text)).cast("bigint"),
        "n_tokens": token_count(text, tokenizer_path),
    }
    return docs.withColumns(size_columns).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
