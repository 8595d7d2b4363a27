"""Shingle sets and parity sketches, computed within the tasks of the similarity join.

A sketch is an array of 64-bit blocks in which each shingle flips one bit selected by its hash. Shared
shingles cancel out, so the Hamming distance between two sketches is a lower bound on the size of the
sets' symmetric difference. Similar sets have a small difference and therefore few differing blocks.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from stockhouse.llm.batches import (
    is_white_space,
    mix_hashes,
    to_bytes_and_offsets,
    run_starts,
    sorted_distinct,
    span_hashes,
    find_true_spans,
    window_hashes,
)

Sizes = TypeVar("Sizes", np.ndarray, Column)


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their word shingle sets have a Jaccard similarity of at least ``percent``.

    Sets are bucketed by size into *bands*, each with its own sketch length. A pair is compared in the
    band of its smaller set, so each set is sketched for its own band and sometimes the one below.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the percentage lies above 0 and up to 100"
            )

    @cached_property
    def _band_tops(self) -> np.ndarray:
        upper_bounds = [4]
        while upper_bounds[-1] < 2**32:
            upper_bounds.append(
                int(upper_bounds[-1] * max((100 / self.percent) ** 2, 1.25)) + 1
            )
        return np.array(upper_bounds)

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index (ascending) and band of each sketch to build. Empty sets are skipped."""
        primary_bands, lowest_bands = np.searchsorted(
            self._band_tops, [sizes, -(-sizes * self.percent // 100)]
        )
        rows, band_offsets = np.nonzero(
            np.stack([sizes > 0, lowest_bands < primary_bands], axis=1)
        )
        return rows, primary_bands[rows] - band_offsets

    def tolerance(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum number of shingles, and thus blocks, by which a set can differ from a match in a band."""
        return (
            np.minimum(sizes, self._band_tops[bands])
            * (100 - self.percent)
            // self.percent
        )

    def blocks(self, bands: np.ndarray) -> np.ndarray:
        """Return each band's block count, which exceeds the tolerance so a set's most frequent blocks can be skipped."""
        return 3 * self.tolerance(self._band_tops[bands], bands) // 2 + 8

    def allows(self, difference: Sizes, total_size: Sizes) -> Sizes:
        """Return whether two sets match, given the size of their symmetric difference and the sum of their sizes."""
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. If a text has too few words, they form a single shingle."""
    data, text_offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    starts, ends = find_true_spans(~is_white_space(data), text_offsets)
    word_hashes = span_hashes(data, starts, ends)
    shingles = window_hashes(word_hashes, shingle_words)
    word_offsets = np.searchsorted(starts, text_offsets).tolist()

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start >= shingle_words:
            return sorted_distinct(shingles[start : end - shingle_words + 1])
        return window_hashes(word_hashes[start:end], max(end - start, 1))

    return [
        build_shingle_set(start, end)
        for start, end in zip(word_offsets, word_offsets[1:])
    ]


class Sketches:
    """Parity sketches for a batch of sets in the given bands. ``row`` and ``block`` index the occupied blocks."""

    def __init__(
        self, sets: list[np.ndarray], bands: np.ndarray, similarity: Similarity
    ):
        self._bands = bands
        self._widths = similarity.blocks(bands)
        self._shingles = np.concatenate([np.zeros(0, np.uint64), *sets])
        rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
        # The high bits select the block, so a sorted set is already grouped by block.
        blocks = (self._shingles >> 32) * self._widths.astype(np.uint64)[rows] >> 32
        self._firsts = run_starts(rows, blocks)
        self.row, self.block = rows[self._firsts], blocks[self._firsts]

    def bits(self) -> np.ndarray:
        """Return a dense matrix with one sketch per row."""
        sketches = np.zeros((len(self._bands), self._widths.max()), np.uint64)
        sketches[self.row, self.block] = np.bitwise_xor.reduceat(
            np.uint64(1) << (self._shingles & 63), self._firsts
        )
        return sketches

    def keys(self) -> np.ndarray:
        """Return each block's join key, based on the XOR of full hashes because sparse bit patterns often collide."""
        parity = np.bitwise_xor.reduceat(self._shingles, self._firsts)
        return mix_hashes(parity + self._bands.astype(np.uint64)[self.row])


def fold_sketch(sketch: np.ndarray) -> bytes:
    """XOR-fold a sketch to a quarter of its size. Hamming distances cannot increase, so they remain lower bounds."""
    return np.bitwise_xor.reduceat(sketch, np.arange(0, len(sketch), 4)).tobytes()


def may_link(
    sketches: np.ndarray, sizes: np.ndarray, groups: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return a mask of the sketches (one per row) that have a candidate match in another group by Hamming distance."""
    has_candidate = np.zeros(len(sizes), bool)
    for current in range(1, len(sizes)):
        distances = np.bitwise_count(sketches[:current] ^ sketches[current]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = similarity.allows(
            distances, sizes[:current] + sizes[current]
        ) & (groups[:current] != groups[current])
        has_candidate[:current] |= is_candidate
        has_candidate[current] = is_candidate.any()
    return has_candidate


def spanning_links(
    sets: list[np.ndarray], groups: np.ndarray, band: int, similarity: Similarity
) -> list[tuple[int, int]]:
    """Return index pairs of matching sets that form a spanning forest over the known ``groups``.

    Hamming distance prunes most pairs, and the rest are verified against the full sets, nearest first.
    Sets that are already connected are not compared, so ``n`` near-duplicates take ``n`` verifications.
    """
    groups = groups.copy()
    sizes = np.array([len(shingles) for shingles in sets])
    edges = []
    sketches = Sketches(sets, np.full(len(sets), band), similarity).bits()
    for current in range(1, len(sets)):
        candidates = np.flatnonzero(groups[:current] != groups[current])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[current]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = similarity.allows(distances, sizes[candidates] + sizes[current])
        candidates = candidates[is_candidate][np.argsort(distances[is_candidate])]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            total_size = sizes[current] + sizes[candidate]
            intersection_size = len(
                np.intersect1d(sets[current], sets[candidate], assume_unique=True)
            )
            if similarity.allows(total_size - 2 * intersection_size, total_size):
                edges.append((candidate, current))
                groups[groups == groups[candidate]] = groups[current]
                candidates = candidates[groups[candidates] != groups[current]]
    return edges
