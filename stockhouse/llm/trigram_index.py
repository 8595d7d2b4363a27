"""An inverted index from trigrams to documents, partitioned by document into segments.

Each task indexes the texts it reads, so the build needs no shuffle and posting lists are bounded by
the segment size, even for common trigrams. The index is a regular table: write it once, and each
search reads only the rows for the trigrams in its queries.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stockhouse.llm.batches import (
    Batches,
    binary_slices,
    map_batches,
    to_bytes_and_offsets,
    run_starts,
    sorted_distinct,
    iter_text_blocks,
)
from stockhouse.llm.documents import DOC_KEY, select_keyed_text
from stockhouse.llm.trigram_queries import Query
from stockhouse.session import add_package_to_worker_path

_SEGMENT_BYTES = 8 * 2**20
_MAX_SEGMENT_DOCUMENTS = 2**16
_GAP_DTYPE = np.dtype("<u2")

# Sentinel trigram for the row that stores a segment's document keys instead of postings.
_DIRECTORY_TRIGRAM = -1


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build ``(segment, trigram, postings)`` rows, where postings are 16-bit delta-encoded document ordinals."""

    def build_segments(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, _SEGMENT_BYTES):
            yield from (
                _build_segment(block[start : start + _MAX_SEGMENT_DOCUMENTS])
                for start in range(0, len(block), _MAX_SEGMENT_DOCUMENTS)
            )

    return map_batches(
        select_keyed_text(docs),
        build_segments,
        "segment binary, trigram int, postings binary",
    )


def find_candidates(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return the ``DOC_KEY`` of each document matching any query, with the matching query ids as ``satisfied``."""

    def search_segment(segment: pa.Table) -> pa.Table:
        postings_by_trigram = dict(
            zip(segment["trigram"].to_pylist(), segment["postings"].to_pylist())
        )
        doc_keys = np.frombuffer(
            postings_by_trigram[_DIRECTORY_TRIGRAM], "<i8"
        ).reshape(len(DOC_KEY), -1)

        def get_postings(trigram: int) -> np.ndarray:
            return np.frombuffer(
                postings_by_trigram.get(trigram, b""), _GAP_DTYPE
            ).cumsum(dtype=np.int64)

        hits_per_query = [query.evaluate(get_postings) for query in queries.values()]
        rows = np.concatenate([np.arange(0), *hits_per_query])
        query_ids = np.repeat(
            np.array(list(queries), np.int32), [len(hits) for hits in hits_per_query]
        )
        return pa.table([*doc_keys[:, rows], query_ids], names=[*DOC_KEY, "query"])

    add_package_to_worker_path(index.sparkSession)
    required_trigrams = {_DIRECTORY_TRIGRAM}.union(
        *(query.trigrams() for query in queries.values())
    )
    segments = index.filter(F.col("trigram").isin(sorted(required_trigrams))).groupBy(
        "segment"
    )
    matches = segments.applyInArrow(
        search_segment, "doc_id long, text_hash long, query int"
    )
    return matches.groupBy(*DOC_KEY).agg(F.collect_set("query").alias("satisfied"))


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``DOC_KEY`` of every document in the index."""

    def unpack_doc_keys(batches: Batches) -> Batches:
        for batch in batches:
            for directory in batch["postings"].to_pylist():
                yield pa.record_batch(
                    list(np.frombuffer(directory, "<i8").reshape(len(DOC_KEY), -1)),
                    names=DOC_KEY,
                )

    return map_batches(
        index.filter(F.col("trigram") == _DIRECTORY_TRIGRAM).select("postings"),
        unpack_doc_keys,
        "doc_id long, text_hash long",
    )


def _build_segment(block: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = to_bytes_and_offsets(pc.ascii_lower(block["text"]))
    four_grams = np.ndarray(
        len(data), ">u4", np.concatenate([data, np.zeros(4, np.uint8)]), strides=(1,)
    )
    doc_trigrams = [
        sorted_distinct(four_grams[start : max(end - 2, start)] >> 8)
        for start, end in zip(offsets, offsets[1:])
    ]
    entries = np.concatenate(doc_trigrams).astype(np.int64) << 16
    entries |= np.repeat(
        np.arange(len(doc_trigrams), dtype=_GAP_DTYPE),
        [len(trigrams) for trigrams in doc_trigrams],
    )
    entries.sort()

    trigrams = (entries >> 16).astype(np.int32)
    doc_ordinals = entries.astype(_GAP_DTYPE)
    list_starts = run_starts(trigrams)
    gaps = doc_ordinals - np.roll(doc_ordinals, 1)
    gaps[list_starts] = doc_ordinals[list_starts]

    directory = (
        np.concatenate([block[name].to_numpy() for name in DOC_KEY])
        .astype("<i8")
        .tobytes()
    )
    return pa.record_batch(
        {
            "segment": pa.repeat(xxh3_128_digest(directory), len(list_starts) + 1),
            "trigram": np.append(np.int32(_DIRECTORY_TRIGRAM), trigrams[list_starts]),
            "postings": pa.concat_arrays(
                [
                    pa.array([directory]),
                    binary_slices(gaps, np.append(list_starts, len(gaps))),
                ]
            ),
        }
    )
