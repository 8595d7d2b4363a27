"""Pack documents into training sequences in order, choosing cut points by dynamic programming.

Token ids are concatenated into one stream in ``doc_id`` order. A sequence may end at a document or
sentence boundary. Ending early incurs padding, and splitting a document incurs a penalty. Cuts are
optimized exactly within blocks of about a million tokens, which keeps tasks independent and their
memory bounded, at the cost of at most one partially filled sequence per block.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse.llm.batches import (
    Batches,
    binary_slices,
    lengths_to_offsets,
    map_batches,
    sorted_distinct,
    iter_text_blocks,
)
from stockhouse.llm.id_ranges import RANGE_BYTES, iter_ranges, partition_by_id_range
from stockhouse.llm.tokens import (
    TOKEN_ID,
    EncodedBatch,
    broadcast_tokenizer,
    get_worker_encoder,
)

SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long, input_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>
"""
_SEQUENCES_PER_RANGE = 2**32


@dataclass(frozen=True)
class PackingRules:
    """Sequence capacity and the penalties for splitting a document, measured in padding tokens."""

    capacity: int = 2048
    sentence_penalty: int = 16
    # Applies only to sentences longer than the capacity; other sentences are never split.
    mid_sentence_penalty: int = 256
    end_id: int = 1
    pad_id: int = 0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    rules: PackingRules = PackingRules(),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return one row per packed sequence. The result is deterministic and independent of partitioning.

    ``sequence_id`` increases in document order but is not consecutive. ``input_ids`` holds little-endian
    32-bit token ids: ``n_tokens`` real tokens, padded to the capacity. A sequence whose length is a
    power of two is left unpadded, since it can be batched with others of that length. Each entry in
    ``pieces`` maps a document's token range to its ``offset`` in the sequence.

    All rows are packed, including duplicates, with null ids first. Null or empty text produces only
    the end token. Rows that share an id are ordered by text. Other columns are ignored.
    """
    if rules.capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Batches) -> Batches:
        encoder = get_worker_encoder(tokenizer_broadcast.value)
        for id_range, rows in iter_ranges(batches):
            next_id = id_range * _SEQUENCES_PER_RANGE
            for block in iter_text_blocks(rows):
                sequences = _build_sequence_batch(
                    block["doc_id"],
                    encoder.encode(block["text"], rules.end_id),
                    rules,
                    next_id,
                )
                next_id += len(sequences)
                yield sequences

    return map_batches(
        partition_by_id_range(docs, range_bytes), pack_partition, SEQUENCE_SCHEMA
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its token ``ids`` sliced from the sequence and their checksum ``ids_crc32``."""
    bytes_per_token = TOKEN_ID.itemsize

    def with_ids(piece: Column) -> Column:
        ids = F.substring(
            "input_ids",
            (piece.offset * bytes_per_token + 1).cast("int"),
            (piece.length * bytes_per_token).cast("int"),
        )
        return piece.withField("ids", ids)

    pieces = sequences.select("sequence_id", F.inline(F.transform("pieces", with_ids)))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Choose cuts from ascending ``positions`` to minimize padding plus penalties, including both endpoints.

    ``cost[j] = min(cost[i] + positions[i]) - positions[j] + capacity + penalties[j]`` over all ``i``
    at most ``capacity`` tokens back. This is a sliding window minimum, so a monotonic queue yields
    each value in amortized constant time. Ties go to the later cut.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - capacity:
            queue.popleft()
        min_value, _, predecessors[index] = queue[0]
        value = min_value + capacity + penalties[index]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, index))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def find_allowed_cuts(
    encoded: EncodedBatch, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where a sequence may end, at most ``rules.capacity`` apart, and their penalties."""
    forbidden = -1
    penalties = np.full(len(encoded.ids) + 1, forbidden, np.int32)
    penalties[encoded.sentence_ends] = rules.sentence_penalty
    penalties[encoded.bounds] = 0
    boundaries = np.flatnonzero(penalties != forbidden)
    for long_sentence_index in np.flatnonzero(np.diff(boundaries) > rules.capacity):
        penalties[
            boundaries[long_sentence_index] + 1 : boundaries[long_sentence_index + 1]
        ] = rules.mid_sentence_penalty
    positions = np.flatnonzero(penalties != forbidden)
    return positions, penalties[positions]


def _build_sequence_batch(
    doc_ids: pa.Array, encoded: EncodedBatch, rules: PackingRules, first_id: int
) -> pa.RecordBatch:
    positions, penalties = find_allowed_cuts(encoded, rules)
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), rules.capacity)
    )
    lengths = np.diff(cuts)

    padded_offsets = lengths_to_offsets(
        np.where(lengths & (lengths - 1), rules.capacity, lengths)
    )
    padded_ids = np.full(padded_offsets[-1], rules.pad_id, TOKEN_ID)
    for offset, cut, length in zip(
        padded_offsets.tolist(), cuts.tolist(), lengths.tolist()
    ):
        padded_ids[offset : offset + length] = encoded.ids[cut : cut + length]

    piece_bounds = sorted_distinct(np.concatenate([cuts, encoded.bounds]))
    starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(encoded.bounds, starts, side="right") - 1
    pieces = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts - encoded.bounds[doc_indices],
        "length": np.diff(piece_bounds),
        "offset": starts - cuts[np.searchsorted(cuts, starts, side="right") - 1],
        "doc_tokens": np.diff(encoded.bounds)[doc_indices],
    }
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(lengths)),
            "n_tokens": lengths,
            "input_ids": binary_slices(padded_ids, padded_offsets),
            "pieces": pa.ListArray.from_arrays(
                np.searchsorted(piece_bounds, cuts),
                pa.record_batch(pieces).to_struct_array(),
            ),
        }
    )
