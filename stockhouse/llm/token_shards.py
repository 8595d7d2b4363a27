"""Store a tokenized corpus as shards that support access, count and search queries, with one wavelet matrix per file.

A shard file is a Zstandard frame with a checksum. Its payload has this little-endian layout:

| Field | Type |
| --- | --- |
| Magic bytes ``TOKWAVE1`` | 8 bytes |
| Document, token, alphabet entry and bit plane counts | 4 x uint64 |
| Document ids, then document end offsets | 2 x int64 per document |
| Bit planes, most significant first, each padded up to the next multiple of 512 bits | uint64 words |
| Alphabet | uint32 per entry |
| Null mask for document ids | 1 byte per document |
"""

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockhouse.llm.batches import (
    Batches,
    binary_slices,
    lengths_to_offsets,
    map_batches,
    run_starts,
    iter_text_blocks,
)
from stockhouse.llm.id_ranges import RANGE_BYTES, iter_ranges, partition_by_id_range
from stockhouse.llm.storage import (
    commit_manifest,
    create_output_folder,
    open_file,
    publishing,
    read_manifest,
)
from stockhouse.llm.tokens import broadcast_tokenizer, get_worker_encoder
from stockhouse.llm.wavelet import BitPlane, WaveletMatrix
from stockhouse.operators.joins import lookup_join
from stockhouse.session import get_shuffle_partitions
from stockhouse.sources.arrow_files import ArrowFiles
from stockhouse.sources.files import SharedPath
from stockhouse.sources.scratch import materialize

_MAGIC = b"TOKWAVE1"
_HEADER = struct.Struct("<8s4Q")

# Positions are bucketed into chunks of this many tokens so they can be matched to shards with an equi-join.
_CHUNK_SIZE = 2**22


@dataclass(frozen=True)
class Shard:
    """The ids, boundary offsets and tokens of a contiguous range of documents."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        parts = [
            _HEADER.pack(
                _MAGIC,
                len(self.doc_ids),
                len(self.tokens),
                len(self.tokens.alphabet),
                len(self.tokens.planes),
            ),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.bounds[1:].astype("<i8"),
            *(plane.words for plane in self.tokens.planes),
            self.tokens.alphabet,
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            b"".join(parts)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        reader = pa.BufferReader(zstandard.decompress(data))
        magic, n_docs, n_tokens, alphabet_size, n_planes = _HEADER.unpack(
            reader.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")

        def read_array(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(
                reader.read_buffer(count * np.dtype(dtype).itemsize), dtype
            )

        doc_ids = read_array("<i8", n_docs)
        end_offsets = read_array("<i8", n_docs)
        planes = [
            BitPlane(read_array("<u8", BitPlane.word_count(n_tokens)), n_tokens)
            for _ in range(n_planes)
        ]
        tokens = WaveletMatrix(read_array("<u4", alphabet_size), planes)
        return cls(
            pa.array(doc_ids, mask=read_array("?", n_docs)),
            np.concatenate([[0], end_offsets]),
            tokens,
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int = 0,
    shard_bytes: int = RANGE_BYTES,
) -> "TokenShards":
    """Tokenize the documents, append ``eos_id`` to each, and write shards to a new folder in ascending ``doc_id`` order.

    A shard holds about ``shard_bytes`` of text, and documents are never split across shards. Every row is
    written, including duplicates, with null ids first. A null or empty text encodes to just ``eos_id``. Rows
    that share an id are ordered by text. Other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    store = ArrowFiles.of(docs.sparkSession)
    folder, tokenizer_broadcast = create_output_folder(
        spark, folder
    ), broadcast_tokenizer(spark, tokenizer_path)

    def build_shard(batch: pa.RecordBatch) -> Shard:
        encoder = get_worker_encoder(tokenizer_broadcast.value)
        parts = [
            encoder.encode(block["text"], eos_id) for block in iter_text_blocks([batch])
        ]
        offsets = lengths_to_offsets(
            np.concatenate([np.diff(part.bounds) for part in parts])
        )
        token_ids = np.concatenate([part.ids for part in parts])
        parts.clear()
        return Shard(batch["doc_id"], offsets, WaveletMatrix.of(token_ids))

    def write_partition(batches: Batches) -> Batches:
        for id_range, range_batches in iter_ranges(batches):
            # Range sizes are approximate; 25% headroom keeps an oversized range from producing a tiny second shard.
            for part, shard in enumerate(
                map(build_shard, iter_text_blocks(range_batches, shard_bytes * 5 // 4))
            ):
                filename = f"shard-{id_range:05d}-{part:05d}.wavelet.zst"
                with publishing(store, f"{folder}/{filename}") as file:
                    file.write(shard.to_bytes())
                entry = {
                    "file": filename,
                    "id_range": id_range,
                    "n_docs": len(shard.doc_ids),
                    "n_tokens": len(shard.tokens),
                }
                yield pa.RecordBatch.from_pylist([entry])

    entry_schema = "file string, id_range long, n_docs long, n_tokens long"
    commit_manifest(
        _with_start_offsets(
            materialize(
                map_batches(
                    partition_by_id_range(docs, shard_bytes),
                    write_partition,
                    entry_schema,
                )
            )
        ),
        folder,
    )
    return TokenShards(spark, folder)


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's global token offset. The unpartitioned window holds one row per range, at most 50,000."""
    ranges = shards.groupBy("id_range").agg(F.sum("n_tokens").alias("size"))
    ranges = ranges.select(
        "id_range",
        (F.sum("size").over(Window.orderBy("id_range")) - F.col("size")).alias(
            "before"
        ),
    )
    offset_in_range = F.sum("n_tokens").over(
        Window.partitionBy("id_range").orderBy("file")
    ) - F.col("n_tokens")
    return shards.join(ranges, "id_range").select(
        "file", "n_docs", "n_tokens", (F.col("before") + offset_in_range).alias("start")
    )


class TokenShards:
    """Reader for a folder of token shards. A *position* is a zero-based token offset into the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = SharedPath(spark, folder).qualified()
        self.manifest = read_manifest(spark, folder)

    def documents(self) -> DataFrame:
        """Return each document's ``start`` position and its token ``ids`` as little-endian 32-bit integers."""

        def read_documents(
            shard: Shard, start: int, _: pa.RecordBatch
        ) -> Iterator[dict]:
            yield {
                "doc_id": shard.doc_ids,
                "start": start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": binary_slices(shard.tokens.decode(), shard.bounds),
            }

        return self._ask_all(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the occurrences of each token id, using two rank queries per bit plane per shard."""
        token_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, *_) -> Iterator[dict]:
            yield {
                "token": token_ids,
                "n": [
                    shard.tokens.count(token_id, shard.bounds[-1:])[0]
                    for token_id in token_ids
                ],
            }

        return (
            self._ask_all(count_tokens, "token long, n long")
            .groupBy("token")
            .agg(F.sum("n").alias("occurrences"))
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token id, with its ``doc_id`` and its ``offset`` within that document."""

        def locate_token(shard: Shard, start: int, _: pa.RecordBatch) -> Iterator[dict]:
            positions = shard.tokens.locate(token_id)
            doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
            yield {
                "position": start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.bounds[doc_indices],
            }

        return self._ask_all(locate_token, "position long, doc_id long, offset long")

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token`` at each distinct ``position``, skipping positions outside the corpus."""

        def lookup_tokens(
            shard: Shard, start: int, requests: pa.RecordBatch
        ) -> Iterator[dict]:
            token_ids = shard.tokens.access(requests["position"].to_numpy() - start)
            yield {
                "position": requests["position"],
                "token": token_ids.astype(np.int64),
            }

        position = F.col("position").cast("long")
        last_position = F.col("start") + F.col("n_tokens") - 1
        chunk_ids = F.sequence(
            F.floor(F.col("start") / _CHUNK_SIZE), F.floor(last_position / _CHUNK_SIZE)
        )
        requests = positions.select(
            position.alias("position"), F.floor(position / _CHUNK_SIZE).alias("stretch")
        ).distinct()
        shards = self.manifest.withColumn("stretch", F.explode(chunk_ids))
        shard_requests = lookup_join(
            requests,
            shards,
            ["stretch"],
            "inner",
            position.between(F.col("start"), last_position),
        )
        return self._ask(
            shard_requests.repartition("file").sortWithinPartitions("file"),
            lookup_tokens,
            "position long, token long",
        )

    def _ask_all(
        self, query_fn: Callable[..., Iterator[dict]], schema: str
    ) -> DataFrame:
        return self._ask(
            self.manifest.repartition(
                get_shuffle_partitions(self.manifest.sparkSession)
            ),
            query_fn,
            schema,
        )

    def _ask(
        self, requests: DataFrame, query_fn: Callable[..., Iterator[dict]], schema: str
    ) -> DataFrame:
        """Load a shard once per run of consecutive rows with the same ``file``, and call ``query_fn(shard, start, rows)``."""
        folder = self.folder
        store = ArrowFiles.of(requests.sparkSession)

        def query_partition(batches: Batches) -> Batches:
            filename, shard = None, None
            for batch in batches:
                start_rows = run_starts(batch["start"].to_numpy()).tolist()
                for start_row, end_row in zip(
                    start_rows, [*start_rows[1:], len(batch)]
                ):
                    if filename != (filename := batch["file"][start_row].as_py()):
                        with open_file(store, f"{folder}/{filename}") as file:
                            shard = Shard.from_bytes(file.read())
                    results = map(
                        pa.record_batch,
                        query_fn(
                            shard,
                            batch["start"][start_row].as_py(),
                            batch[start_row:end_row],
                        ),
                    )
                    yield from filter(len, results)

        return map_batches(requests, query_partition, schema)
