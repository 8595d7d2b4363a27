"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015) for storing the token ids of one shard.

Each id is encoded as its index in the shard's alphabet. Plane 0 holds the most significant bit of
every code. The sequence is then stably partitioned by that bit, plane 1 holds the next bit, and so on.
*Rank* (the number of set bits before a position) maps a position to the next plane, and *select*
(the position of the n-th set bit) maps it back. All operations are vectorised over arrays of queries.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Planes are partitioned in chunks of this many entries so that each chunk fits in the CPU cache.
_CHUNK_SIZE = 2**15


@dataclass(frozen=True)
class BitPlane:
    """A bit vector packed into 64-bit words, with a lazily built rank index of one count per 512-bit block."""

    words: np.ndarray
    length: int

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.zeros(cls.word_count(len(bits)) * 8, np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        return cls(packed.view("<u8"), len(bits))

    @staticmethod
    def word_count(length: int) -> int:
        return (length // 512 + 1) * 8

    @cached_property
    def _ones_before_block(self) -> np.ndarray:
        return np.concatenate(
            [
                [0],
                np.bitwise_count(self.words)
                .reshape(-1, 8)
                .sum(axis=1, dtype=np.int64)
                .cumsum(),
            ]
        )

    @property
    def zeros(self) -> int:
        return self.length - int(self._ones_before_block[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks = positions >> 9
        prefix_lengths = np.clip(
            (positions & 511)[:, None] - 64 * np.arange(8), 0, 64
        ).astype(np.uint64)
        popcounts = np.bitwise_count(
            self.words.reshape(-1, 8)[blocks] << (64 - prefix_lengths)
        )
        return self._ones_before_block[blocks] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: bool, ordinals: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based ordinal n."""
        block_ranks = self._ones_before_block
        block_ranks = (
            block_ranks if bit else 512 * np.arange(len(block_ranks)) - block_ranks
        )
        blocks = np.searchsorted(block_ranks, ordinals, side="right") - 1
        words = self.words.reshape(-1, 8)[blocks]
        words = words if bit else ~words
        remaining = ordinals - block_ranks[blocks]
        popcounts = np.bitwise_count(words).astype(np.int64)
        skipped = popcounts.cumsum(axis=1) <= remaining[:, None]
        word_index = skipped.sum(axis=1)
        word = words[np.arange(len(words)), word_index]
        remaining = remaining - (popcounts * skipped).sum(axis=1)
        offset = np.zeros(len(word), np.uint64)
        for stride in np.array([32, 16, 8, 4, 2, 1], np.uint64):
            offset += stride * (
                np.bitwise_count(word << (64 - offset - stride)) <= remaining
            )
        return 512 * blocks + 64 * word_index + offset.astype(np.int64)

    def follow(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map entries with the given positions and bits to their positions in the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


@dataclass(frozen=True)
class WaveletMatrix:
    """An id sequence using ``log2(len(alphabet))`` bits per id. Frequent ids get low codes so upper planes compress."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        chunks = [
            slice(start, start + _CHUNK_SIZE)
            for start in range(0, len(ids), _CHUNK_SIZE)
        ]
        counts = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        for chunk in chunks:
            np.add.at(counts, ids[chunk], 1)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))

        codes, planes = id_to_code[ids], []
        buffer = np.empty_like(codes)
        bits = np.empty(len(ids), bool)
        for level in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            np.not_equal(np.bitwise_and(codes, 1 << level, out=buffer), 0, out=bits)
            planes.append(BitPlane.of(bits))
            for chunk, indices, target in _iter_partition_moves(bits):
                codes[chunk].take(indices, out=buffer[target], mode="clip")
            codes, buffer = buffer, codes
        return cls(alphabet.astype("<u4"), planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.follow(positions, bits)
        return self.alphabet[codes]

    def count(self, token: int, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position in ``ends``."""
        path = self._path(token)
        if not path:
            return np.zeros(len(ends), np.int64)
        final_positions = self._descend(path, np.concatenate([[0], ends]))
        return final_positions[1:] - final_positions[0]

    def locate(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        path = self._path(token)
        positions = (
            np.arange(*self._descend(path, np.array([0, len(self)])))
            if path
            else np.arange(0)
        )
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def decode(self) -> np.ndarray:
        """Decode all ids. Inverting each plane's partition in bulk is far cheaper than accessing every position."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        buffer = np.empty_like(codes)
        for level, plane in enumerate(reversed(self.planes)):
            codes[plane.zeros :] |= 1 << level
            for chunk, indices, target in _iter_partition_moves(plane.bits()):
                buffer[chunk][indices] = codes[target]
            codes, buffer = buffer, codes
        return self.alphabet[codes]

    def _path(self, token: int) -> list[tuple[BitPlane, bool]]:
        """Return the token's ``(plane, bit)`` pairs, or an empty list if the token does not occur."""
        return [
            (plane, bool(code >> (len(self.planes) - 1 - depth) & 1))
            for code in np.flatnonzero(self.alphabet == token)
            for depth, plane in enumerate(self.planes)
        ]

    @staticmethod
    def _descend(
        path: list[tuple[BitPlane, bool]], positions: np.ndarray
    ) -> np.ndarray:
        for plane, bit in path:
            positions = plane.follow(positions, bit)
        return positions


def _iter_partition_moves(bits: np.ndarray):
    """Yield the moves of a stable partition by ``bits`` as (chunk slice, indices within the chunk, target slice)."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        for bit, mask in enumerate((~bits[chunk], bits[chunk])):
            indices = mask.nonzero()[0]
            yield chunk, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)
