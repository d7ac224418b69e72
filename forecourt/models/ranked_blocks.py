"""Blocks with rank-encoded features, which are sufficient for finding node splits.

They are much smaller than the raw rows, so checkpointing them once speeds up every later pass.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forecourt.kernels.arrays import to_binary_array, view_binary_records
from forecourt.kernels.histograms import RankedFeatures
from forecourt.operators.blocks import RECORD_BYTES, Blocks, read_blocks
from forecourt.runtime import materialize

# Blocks are split into small records to bound Arrow batch size. `is_last` marks the end of a block.
RANKED_BLOCKS_SCHEMA = "block binary, is_last boolean"


class RankedBlock(NamedTuple):
    """A block's partition ID, rank-encoded features, and per-row label, fold and random draw."""

    part: int
    ranked: RankedFeatures
    facts: dict[str, np.ndarray]

    @classmethod
    def of(cls, partition_id: int, rows: np.ndarray) -> RankedBlock:
        row_metadata = {name: rows[name].copy() for name in ("label", "draw")}
        row_metadata["fold"] = rows["fold"].astype(np.int32)
        return cls(partition_id, RankedFeatures.of(rows["features"]), row_metadata)

    def to_bytes(self) -> bytes:
        ranks = [
            column.astype(np.min_scalar_type(len(values)))
            for values, column in zip(*self.ranked)
        ]
        return pickle.dumps((self.part, self.ranked.values, ranks, self.facts))

    @classmethod
    def from_bytes(cls, payload: bytes) -> RankedBlock:
        partition_id, values, ranks, row_metadata = pickle.loads(payload)
        return cls(partition_id, RankedFeatures(values, np.stack(ranks)), row_metadata)


def _serialize_ranked_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in read_ranked_blocks(batches, width):
        payload = np.frombuffer(block.to_bytes(), np.uint8)
        offsets = np.arange(0, len(payload), RECORD_BYTES)
        records = to_binary_array(payload, np.diff(offsets, append=len(payload)))
        yield pa.record_batch({"block": records, "is_last": offsets == offsets[-1]})


def checkpoint_ranked_blocks(blocks: Blocks) -> Blocks:
    """Rank-encode and checkpoint the blocks. Only ``read_ranked_blocks`` can read the result."""
    ranked_df = blocks.table.mapInArrow(
        partial(_serialize_ranked_blocks, blocks.width), RANKED_BLOCKS_SCHEMA
    )
    return blocks._replace(table=materialize(ranked_df))


def read_ranked_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[RankedBlock]:
    """Yield ranked blocks from a task's Arrow batches, rank-encoding any raw blocks on the fly."""
    chunks = []
    for batch in batches:
        if "is_last" not in batch.schema.names:
            yield from (RankedBlock.of(*block) for block in read_blocks([batch], width))
            continue
        is_last = batch["is_last"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [0, *np.flatnonzero(is_last[:-1]) + 1, len(is_last)]
        ):
            chunks.append(view_binary_records(batch["block"][start:end], np.uint8))
            if is_last[end - 1]:
                block, chunks = RankedBlock.from_bytes(b"".join(chunks)), []
                yield block
