"""Helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from stockhouse.session import add_package_to_worker_path

# Bytes of text that a task processes at a time. Its working arrays are tens of times larger.
BLOCK_BYTES = 2 * 2**20

Batches = Iterator[pa.RecordBatch]

# The multipliers of the SplitMix64 finaliser, and the 64-bit golden ratio.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_LONG_SPAN_THRESHOLD = 32

# Spark reuses Python workers. Each worker caches the state of the most recent task's module here.
_worker_state_by_module: dict[str, dict] = {}


def map_batches(
    df: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``work`` with ``mapInArrow``, making this package importable on the workers."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(partial(_run_task, work), schema)


def worker_state() -> dict:
    """Return worker-local state inside ``map_batches``. It persists across tasks until another operator runs."""
    return next(iter(_worker_state_by_module.values()), {})


def _run_task(work: Callable[[Batches], Batches], batches: Batches) -> Batches:
    """Run a task, freeing other modules' state and unused Arrow memory for the executor's other work."""
    if work.__module__ not in _worker_state_by_module:
        _worker_state_by_module.clear()
        _worker_state_by_module[work.__module__] = {}
    yield from work(batches)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_blocks(
    df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``work`` to each block of rows from ``iter_text_blocks``."""
    return map_batches(df, lambda batches: map(work, iter_text_blocks(batches)), schema)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Rebatch rows into blocks, each ending with the row that brings its ``text`` size to ``block_bytes``.

    Block boundaries depend only on row order, not on how Spark batched the rows.
    """
    buffered, remaining_bytes = [], block_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        start_row, consumed_bytes = 0, 0
        while (
            last_row := np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)
        ) < len(end_offsets):
            yield pa.concat_batches([*buffered, batch[start_row : last_row + 1]])
            buffered = []
            remaining_bytes = block_bytes
            start_row = last_row + 1
            consumed_bytes = end_offsets[last_row]
        if start_row < len(end_offsets):
            buffered.append(pa.concat_batches([batch[start_row:]]))
            remaining_bytes -= end_offsets[-1] - consumed_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a non-null string or binary array."""
    _, offsets_buffer, data_buffer = values.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array holding ``values[offsets[i]:offsets[i + 1]]`` for every ``i``."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    slices = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
    return slices.cast(pa.binary())


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indexes where any column differs from the previous row, starting with 0."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than ``np.unique`` for small arrays of hashes."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def find_true_spans(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of true values, splitting runs at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def is_between(data: np.ndarray, first_char: str, last_char: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive character range."""
    return data - np.uint8(ord(first_char)) <= ord(last_char) - ord(first_char)


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return reduce(np.logical_or, (data == character for character in characters))


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span, eight bytes at a time, vectorised across spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix_hashes(
        uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)
    pending_spans = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_THRESHOLD, 8):
        chunk = uint64_view[starts[pending_spans] + offset] & _BYTE_MASKS.take(
            lengths[pending_spans] - offset, mode="clip"
        )
        hashes[pending_spans] = mix_hashes(hashes[pending_spans] ^ chunk)
        pending_spans = pending_spans[lengths[pending_spans] > offset + 8]
    for span in pending_spans:
        hashes[span] = xxh3_64_intdigest(padded[starts[span] : ends[span]])
    return hashes


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 30)) * _MIX_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> 27)) * _MIX_MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. The result is indexed by window start."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix_hashes(combined)
