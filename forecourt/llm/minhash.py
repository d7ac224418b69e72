"""Shingling, MinHash signatures and the similarity join within a bounded tile of documents."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from forecourt.functions.draws import DEFAULT_SEED
from forecourt.kernels.arrays import spans, start_offsets

SKETCH_SCHEMA = (
    "struct<n_shingles: bigint, set_digest: binary, signature: array<bigint>>"
)
# A posting key is a signature value whose lowest bits are replaced by its coordinate.
COORDINATE_BITS = 8
SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Text is tokenised on whitespace, with ASCII letters lowercased. Its shingle set contains the
    64-bit hashes of its distinct n-grams of ``shingle_words`` words; a shorter text has one
    shingle, and a text without words has none. Two sets are near duplicates if their Jaccard
    similarity is at least ``percent``. Signatures are used only to select candidate pairs; the
    false negative probability for a pair exactly at the threshold is at most ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 75
    n_coordinates: int = 64
    miss_chance: float = 1e-6
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity is from 1 to 100 percent"
            )
        if (
            not 0 < self.n_coordinates <= 1 << COORDINATE_BITS
            or not self.min_collisions()
        ):
            raise ValueError(
                "This number of coordinates cannot keep the chance of a miss"
            )

    def min_collisions(self) -> int:
        """Return the highest threshold on matching coordinates that satisfies ``miss_chance``."""
        n, p = self.n_coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_chance for probability in binomial_cdf)


class MinHashSketcher:
    """Compute shingle sets and MinHash signatures for texts."""

    def __init__(self, settings: MinHashConfig):
        def generate_odd_multipliers(namespace: str, count: int) -> np.ndarray:
            seed_keys = (
                f"{settings.seed}:{namespace}:{n}".encode() for n in range(count)
            )
            return np.array(
                [xxhash.xxh3_64_intdigest(key) | 1 for key in seed_keys], np.uint64
            )

        self.places = generate_odd_multipliers("place", settings.shingle_words)
        self.permutations = generate_odd_multipliers(
            "permutation", settings.n_coordinates
        )[:, None]
        self.coordinates = np.arange(settings.n_coordinates, dtype=np.uint64)

    def shingles(self, text: str) -> np.ndarray:
        """Return the text's distinct shingle hashes in ascending order."""
        words = text.encode().lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes
        shingle_hashes = np.correlate(word_hashes, self.places[: len(words)])
        shingle_hashes ^= shingle_hashes >> 32
        shingle_hashes.sort()
        return shingle_hashes[
            np.append(True, shingle_hashes[1:] != shingle_hashes[:-1])
        ]

    def __call__(self, text: str) -> tuple[int, bytes, np.ndarray | None]:
        """Return the shingle set's size and digest, and its signature encoded as posting keys."""
        shingles = self.shingles(text)
        digest = xxhash.xxh3_128_digest(shingles.tobytes())
        if not len(shingles):
            return 0, digest, None
        min_hashes = np.full(len(self.coordinates), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
            permuted = self.permutations * shingles[start : start + SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        posting_keys = (
            min_hashes >> COORDINATE_BITS << COORDINATE_BITS | self.coordinates
        )
        return len(shingles), digest, posting_keys.view(np.int64)


class _InvertedIndex:
    """Posting lists for one tile, built from each document's shared ``keys``, rarest first."""

    def __init__(
        self, keys: pa.ListArray, settings: MinHashConfig, min_collisions: int
    ):
        sizes = keys.value_lengths().to_numpy()
        keys = keys.flatten().to_numpy()
        doc_indices = np.repeat(np.arange(len(sizes)), sizes)
        distinct_keys, self.lists = np.unique(keys, return_inverse=True)
        # Fill coordinates with unshared values using a per-document sentinel that never collides.
        sentinels = -1 - np.arange(len(sizes), dtype=np.int32)
        self.signatures = np.repeat(sentinels[:, None], settings.n_coordinates, axis=1)
        self.signatures[doc_indices, keys & (1 << COORDINATE_BITS) - 1] = self.lists

        self.firsts = start_offsets(sizes)
        self.prefix_sizes = sizes - min_collisions + 1
        prefix_indices = spans(self.firsts, self.prefix_sizes)
        self.postings = doc_indices[prefix_indices][
            np.argsort(self.lists[prefix_indices], kind="stable")
        ]
        self.list_starts = start_offsets(
            np.bincount(self.lists[prefix_indices], minlength=len(distinct_keys))
        )
        self.cursors = np.zeros(len(distinct_keys), np.int64)

    def merge_prefix(self, doc_idx: int) -> np.ndarray:
        """Return earlier documents that share a prefix key. Call once per document, in order."""
        list_ids = self.lists[
            self.firsts[doc_idx] : self.firsts[doc_idx] + self.prefix_sizes[doc_idx]
        ]
        candidates = self.postings[
            spans(self.list_starts[list_ids], self.cursors[list_ids])
        ]
        self.cursors[list_ids] += 1
        return np.flatnonzero(np.bincount(candidates))

    def collisions(self, doc_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Count all matching coordinates per candidate, without scanning long posting lists."""
        return (self.signatures[candidates] == self.signatures[doc_idx]).sum(axis=1)


def _meets_jaccard_threshold(
    shingles: np.ndarray, candidate_sets: list[np.ndarray], threshold_pct: int
) -> np.ndarray:
    sizes = np.array([len(candidate) for candidate in candidate_sets])
    candidate_shingles = np.concatenate(candidate_sets)
    is_shared = (
        shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
        == candidate_shingles
    )
    intersection_sizes = np.add.reduceat(
        is_shared, start_offsets(sizes), dtype=np.int64
    )
    return 100 * intersection_sizes >= threshold_pct * (
        len(shingles) + sizes - intersection_sizes
    )


class TileSimilarityJoin:
    """Cluster the near-duplicate documents in one tile into connected components."""

    def __init__(self, settings: MinHashConfig):
        self.settings = settings
        self.sketcher = MinHashSketcher(settings)
        self.min_collisions = settings.min_collisions()

    def link(self, tile: pa.Table) -> pa.Table:
        """Set each row's ``root`` to the smallest root in its connected component within the tile.

        Pairs with the same ``root`` are already connected and pairs with the same ``side`` are
        compared elsewhere, so both are skipped. The candidate with the most collisions is verified
        first, which makes the remaining comparisons unnecessary in a cluster of near duplicates.
        """
        threshold_pct = self.settings.percent
        index = _InvertedIndex(
            tile["keys"].combine_chunks(), self.settings, self.min_collisions
        )
        shingle_sets = [
            self.sketcher.shingles(text) for text in tile["text"].to_pylist()
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        roots = tile["root"].to_numpy().copy()
        sides = tile["side"].to_numpy()
        for doc_idx, size in enumerate(sizes):
            candidates = index.merge_prefix(doc_idx)
            candidates = candidates[
                (roots[candidates] != roots[doc_idx])
                & (sides[candidates] != sides[doc_idx])
            ]
            if not len(candidates):
                continue
            min_sizes = np.minimum(sizes[candidates], size)
            max_sizes = np.maximum(sizes[candidates], size)
            candidates = candidates[100 * min_sizes >= threshold_pct * max_sizes]
            collisions = index.collisions(doc_idx, candidates)
            candidates = candidates[
                np.argsort(-collisions)[: (collisions >= self.min_collisions).sum()]
            ]
            batch_size = 1
            while len(candidates):
                batch, candidates, batch_size = (
                    candidates[:batch_size],
                    candidates[batch_size:],
                    8 * batch_size,
                )
                matches = batch[
                    _meets_jaccard_threshold(
                        shingle_sets[doc_idx],
                        [shingle_sets[idx] for idx in batch],
                        threshold_pct,
                    )
                ]
                if len(matches):
                    roots_to_merge = np.append(roots[matches], roots[doc_idx])
                    roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
                    candidates = candidates[roots[candidates] != roots[doc_idx]]
        return tile.set_column(tile.schema.get_field_index("root"), "root", [roots])
