"""Byte-level byte-pair encoding (BPE) by dynamic programming over prefixes, and decoding.

Two tokens are compatible if merging their concatenated bytes by rank yields the same two tokens. A
token sequence is the encoding of its bytes if and only if all adjacent pairs are compatible. Every
prefix of a byte string therefore has one valid last token: the one compatible with the last token
of the prefix before it. A table of these tokens is built in linear time, supports appends, and only
needs local updates after an edit. Backtracking through it gives the encoding.

Token ids are stored as ``binary``, four little-endian bytes each, which is how trainers load them.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.names import as_column
from forecourt.kernels.arrays import spans, start_offsets
from forecourt.llm.per_text import map_texts, map_values
from forecourt.llm.pieces import SPLIT_PATTERN, PreTokenizer, newer_characters
from forecourt.llm.text import text_or_empty

ID_BYTES = 4
NO_RANK = 1 << 8 * ID_BYTES
# Limits for each worker's caches of pieces and token pairs.
MAX_CACHE_ENTRIES = 400_000
MAX_CACHE_KEY_LENGTH = 64


class _BoundedCache(dict):
    """A memoization cache that is cleared when it reaches its size limit."""

    def __init__(self, compute: Callable[[Any], Any]):
        self.compute = compute

    def __missing__(self, key: Hashable) -> Any:
        value = self.compute(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class Vocabulary:
    """Tokens parsed from a rank file with one base64-encoded token and its rank per line."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        self.longest = max(map(len, self.ranks))
        self.ids = {
            token: rank.to_bytes(ID_BYTES, "little")
            for token, rank in self.ranks.items()
        }
        by_rank = {rank: token for token, rank in self.ranks.items()}
        tokens = [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)]
        self.spelled = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(token) for token in tokens])
        self.starts = start_offsets(self.sizes)
        self.compatible = _BoundedCache(self._stay_apart)

    def _stay_apart(self, pair: tuple[bytes, bytes]) -> bool:
        """Check whether a token pair is compatible. At the start of input, the first is empty."""
        data = b"".join(pair)
        boundary = len(pair[0])
        get_rank = self.ranks.get
        offsets = list(range(len(data) + 1))
        ranks = [get_rank(data[i : i + 2], NO_RANK) for i in offsets[:-2]]
        while ranks and (min_rank := min(ranks)) < NO_RANK:
            i = ranks.index(min_rank)
            if offsets[i + 1] == boundary:
                return False
            del offsets[i + 1], ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(data[offsets[i - 1] : offsets[i + 1]], NO_RANK)
            if i < len(ranks):
                ranks[i] = get_rank(data[offsets[i] : offsets[i + 2]], NO_RANK)
        return len(ranks) == (boundary > 0)

    def decode(self, ids: bytes) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is truncated or unknown."""
        if len(ids) % ID_BYTES:
            return None
        id_array = np.frombuffer(ids, "<u4")
        if id_array.max(initial=0) >= len(self.sizes):
            return None
        sizes = self.sizes[id_array]
        return (
            self.spelled[spans(self.starts[id_array], sizes)].tobytes()
            if sizes.all()
            else None
        )


class PrefixTable:
    """A byte string and its prefix table: ``last[i]`` is the last token encoding ``data[:i]``."""

    __slots__ = ("vocabulary", "data", "last")

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = data
        self.last = [b""]
        self._fill(len(data))

    def _fill(self, length: int) -> None:
        data, last = self.data, self.last
        ranks = self.vocabulary.ranks
        compatible = self.vocabulary.compatible
        for end in range(len(last), length + 1):
            start = end - 1
            while (token := data[start:end]) not in ranks or not compatible[
                last[start], token
            ]:
                start -= 1
            last.append(token)

    def append(self, suffix: bytes) -> None:
        """Append bytes, leaving existing entries unchanged."""
        self.data += suffix
        self._fill(len(self.data))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Replace a byte range with ``new`` and return the number of recomputed entries.

        An entry depends only on entries within the maximum token length before it. Once that many
        consecutive entries after the edit match the old table, all later entries match too.
        """
        old, edit_end = self.last, start + len(new)
        self.data, self.last = (
            self.data[:start] + new + self.data[end:],
            old[: start + 1],
        )
        self._fill(edit_end)
        offset, n_matching = 0, 0
        while n_matching < self.vocabulary.longest and edit_end + offset < len(
            self.data
        ):
            offset += 1
            self._fill(edit_end + offset)
            n_matching = n_matching + 1 if self.last[-1] == old[end + offset] else 0
        self.last += old[end + offset + 1 :]
        return len(new) + offset

    def ids(self) -> bytes:
        last = self.last
        token_to_id = self.vocabulary.ids
        end = len(self.data)
        reversed_ids = []
        while end:
            token = last[end]
            reversed_ids.append(token_to_id[token])
            end -= len(token)
        return b"".join(reversed(reversed_ids))


class TextEncoder:
    """Encodes each pre-tokenized piece separately. A piece in the vocabulary maps to one token."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary(rank_file)
        self.split = PreTokenizer(pattern, newer_characters())
        self.pieces = _BoundedCache(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        return self.vocabulary.ids.get(data) or PrefixTable(self.vocabulary, data).ids()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def round_trip(self, text: str) -> tuple[bytes, bytes | None]:
        ids = self.encode(text)
        return ids, self.vocabulary.decode(ids)

    def edit(
        self, ids: bytes, start: int | None, end: int | None, new: str
    ) -> bytes | None:
        """Return the token ids of the edited text, re-encoding only the pieces near the edit."""
        data = self.vocabulary.decode(ids)
        if data is None or (text := data.decode(errors="replace")).encode() != data:
            return None
        start = len(text) if start is None else min(max(start, 0), len(text))
        end = len(text) if end is None else min(max(end, start), len(text))
        low, high = self.split.reach(text, start, end)
        token_ends = np.cumsum(self.vocabulary.sizes[np.frombuffer(ids, "<u4")])
        byte_offsets = len(text[:low].encode()), len(text[:high].encode())
        head, tail = ID_BYTES * np.searchsorted(token_ends, byte_offsets, side="right")
        return (
            ids[:head]
            + self.encode(text[low:start] + new + text[end:high])
            + ids[tail:]
        )


@dataclass(frozen=True)
class BytePairCodec:
    """Column functions that convert between text and token ids, without special tokens.

    Text is never truncated. Each result depends only on the given columns of its own row, so
    duplicate rows get identical ids and empty input produces empty output.
    """

    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        return cls(Path(path).read_bytes(), pattern)

    def _encoder(self) -> TextEncoder:
        return TextEncoder(self.rank_file, self.pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text produces no ids."""
        return map_texts(lambda: self._encoder().encode, text, "binary")

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to bytes. Null gives empty bytes; a truncated or unknown id gives null."""
        ids = F.coalesce(as_column(ids), F.lit(b""))
        return map_values(lambda: Vocabulary(self.rank_file).decode, ids, "binary")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one step, returning a struct of ``ids`` and ``decoded`` bytes."""
        schema = "struct<ids: binary, decoded: binary>"
        return map_texts(lambda: self._encoder().round_trip, text, schema)

    def edit(
        self,
        ids: Column | str,
        start: Column | str,
        end: Column | str,
        new: Column | str,
    ) -> Column:
        """Update ids produced by ``encode`` to reflect replacing a text range with ``new``.

        The range is in code points, excludes ``end`` and is clamped to the text; a null bound means
        the end of the text. Null ids and text are treated as empty. Returns null if the ids do not
        decode to valid UTF-8.
        """
        edit_args = F.struct(
            F.coalesce(as_column(ids), F.lit(b"")).alias("ids"),
            as_column(start).cast("bigint").alias("start"),
            as_column(end).cast("bigint").alias("end"),
            F.make_valid_utf8(text_or_empty(new)).alias("new"),
        )

        def make_edit_fn() -> Callable[[dict], bytes | None]:
            encoder = self._encoder()
            return lambda row: encoder.edit(**row)

        def get_input_size(row: dict) -> int:
            return len(row["ids"]) + len(row["new"])

        return map_values(make_edit_fn, edit_args, "binary", get_input_size)

    def append(self, ids: Column | str, suffix: Column | str) -> Column:
        """Return ids for the text plus ``suffix``, which may differ from concatenated encodings."""
        return self.edit(ids, F.lit(None), F.lit(None), suffix)


def token_id_count(ids: Column | str) -> Column:
    return (F.octet_length(as_column(ids)) / ID_BYTES).cast("bigint")
