"""An inverted index with BM25 impacts, stored as three Parquet tables.

- ``postings``: each term's posting list within one *segment* of the corpus. Each task indexes its own
  input partition, so no text is shuffled and no posting list is longer than a segment.
- ``lexicon``: each term's corpus-wide document frequency and IDF weight.
- ``pairs``: for terms that are often queried together, the documents in a segment that contain both,
  with their maximum combined impact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockhouse.llm.batches import (
    Batches,
    binary_slices,
    lengths_to_offsets,
    is_between,
    map_batches,
    map_blocks,
    to_bytes_and_offsets,
    run_starts,
    find_true_spans,
    iter_text_blocks,
)
from stockhouse.llm.documents import (
    DOC_KEY,
    ascii_lower,
    select_keyed_text,
    split_by_ids,
    text_or_empty,
)
from stockhouse.llm.max_score import NUMBER, SATURATION, TermPostingList, intersection
from stockhouse.llm.storage import create_output_folder
from stockhouse.operators.joins import lookup_join
from stockhouse.sources.scratch import materialize, materialize_with_metrics

SEGMENT_BYTES = 16 * 2**20
_MAX_SEGMENT_DOCUMENTS = 2**16

# Only the most frequently queried pairs get posting lists. They speed up queries without affecting results.
MAX_PAIRS = 50_000

# Sentinel for the row that stores a segment's document ids in ``numbers``. Real terms are never empty.
DIRECTORY_TERM = ""

_POSTINGS_SCHEMA = "segment long, term string, documents int, max_saturation long, numbers binary, saturations binary"
_PAIRS_SCHEMA = (
    "segment long, term string, partner string, max_impact long, numbers binary"
)


@dataclass(frozen=True)
class BM25Ranking:
    """BM25 in integer arithmetic, so scores are exact and independent of summation order.

    A term's impact on a document is its IDF weight (scaled by 1e3) times its TF saturation (scaled by 1e6).
    """

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 is not negative, and b lies from 0 to 100 percent")

    def weight(self, doc_freq: Column, total_docs: int) -> Column:
        return F.floor(1000 * F.ln(F.lit(2 * total_docs + 2) / (2 * doc_freq + 1)))

    def length_norms(
        self, doc_lengths: np.ndarray, total_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length as a percentage of the average, damped by ``b``. Products cannot overflow."""
        relative_lengths = (
            self.b_percent
            * total_docs
            * doc_lengths.astype(object)
            // max(total_terms, 1)
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def saturations(
        self, term_freqs: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_norms)


@dataclass(frozen=True)
class SearchIndex:
    """Reader for the tables written by ``build_search_index``."""

    spark: SparkSession
    folder: str

    def postings(self) -> DataFrame:
        return self.spark.read.schema(_POSTINGS_SCHEMA).parquet(
            f"{self.folder}/postings"
        )

    def lexicon(self) -> DataFrame:
        return self.spark.read.schema(
            "term string, documents long, weight long"
        ).parquet(f"{self.folder}/lexicon")

    def pairs(self) -> DataFrame:
        return self.spark.read.schema(_PAIRS_SCHEMA).parquet(f"{self.folder}/pairs")

    def weighted_terms(self, queries: DataFrame) -> DataFrame:
        """Return ``(item_id, term, weight)`` for each query's distinct terms that have a positive weight."""
        terms = F.regexp_extract_all(
            ascii_lower(text_or_empty()),
            F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"),
            0,
        )
        query_terms = (
            queries.select(
                F.col("item_id").cast("long"), F.explode(terms).alias("term")
            )
            .dropna()
            .distinct()
        )
        return lookup_join(
            materialize(query_terms),
            self.lexicon().filter("weight > 0").drop("documents"),
            ["term"],
            "inner",
        )


def build_search_index(
    docs: DataFrame,
    folder: str,
    query_log: DataFrame,
    ranking: BM25Ranking = BM25Ranking(),
    max_pairs: int = MAX_PAIRS,
    segment_bytes: int = SEGMENT_BYTES,
) -> SearchIndex:
    """Build an inverted index of all document terms in a new folder.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``query_log (item_id, text)`` only selects which pairs get posting lists; results are exact for any query.

    Duplicate rows count as one document; different texts with the same id count separately. Rows with a
    null id, null text or no terms are excluded from all statistics. Other columns are ignored, and empty
    input produces an empty index.
    """
    index = SearchIndex(
        docs.sparkSession, create_output_folder(docs.sparkSession, folder)
    )
    unique_docs, total_docs, total_terms = _deduplicate_with_stats(docs)

    def index_partition(batches: Batches) -> Batches:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, block in enumerate(
            _split_into_segments(batches, segment_bytes), start=first_segment_id
        ):
            yield from _build_postings(
                segment_id, block, ranking, total_docs, total_terms
            )

    map_batches(
        unique_docs.drop("text_hash"), index_partition, _POSTINGS_SCHEMA
    ).write.parquet(f"{index.folder}/postings")
    doc_freqs = (
        index.postings()
        .filter(F.col("term") != DIRECTORY_TERM)
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"))
    )
    lexicon = doc_freqs.withColumn(
        "weight", ranking.weight(F.col("documents"), total_docs)
    )
    lexicon.write.parquet(f"{index.folder}/lexicon")
    _build_pair_postings(
        index, _select_term_pairs(index, query_log, max_pairs)
    ).write.parquet(f"{index.folder}/pairs")
    return index


def to_term_list(row: dict) -> TermPostingList:
    """Wrap a postings row, joined with its term's ``weight``, in a zero-copy ``TermPostingList``."""
    doc_numbers = np.frombuffer(row["numbers"], NUMBER)
    saturations = np.frombuffer(row["saturations"], SATURATION)
    return TermPostingList(
        row["term"],
        row["weight"],
        doc_numbers,
        saturations,
        row["weight"] * row["max_saturation"],
    )


def _deduplicate_with_stats(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the deduplicated documents, the number that contain terms, and the total term count.

    Text is shuffled only for ids that have duplicate rows.
    """

    def count_terms(block: pa.RecordBatch) -> pa.RecordBatch:
        return block.select(DOC_KEY).append_column(
            "length", pa.array(_tokenize(block["text"])[1])
        )

    doc_stats = (
        map_blocks(
            select_keyed_text(docs),
            count_terms,
            "doc_id long, text_hash long, length long",
        )
        .groupBy(*DOC_KEY, "length")
        .count()
    )
    is_duplicate = F.col("count") > 1
    doc_stats, metrics = materialize_with_metrics(
        doc_stats,
        documents=F.count_if(F.col("length") > 0),
        terms=F.sum("length"),
        repeated=F.count_if(is_duplicate),
    )
    keyed_docs = select_keyed_text(docs)
    if metrics["repeated"]:
        duplicate_docs, other_docs = split_by_ids(
            keyed_docs, doc_stats.filter(is_duplicate)
        )
        keyed_docs = duplicate_docs.distinct().union(other_docs)
    return keyed_docs, metrics["documents"], metrics["terms"] or 0


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all terms and the term count of each text."""
    data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    in_term = is_between(data, "a", "z") | is_between(data, "0", "9") | (data >= 0x80)
    starts, ends = find_true_spans(in_term, offsets)
    terms = binary_slices(data[in_term], lengths_to_offsets(ends - starts)).view(
        pa.string()
    )
    return terms, np.diff(np.searchsorted(starts, offsets))


def _split_into_segments(batches: Batches, segment_bytes: int) -> Batches:
    for block in iter_text_blocks(batches, segment_bytes):
        yield from (
            block[start : start + _MAX_SEGMENT_DOCUMENTS]
            for start in range(0, len(block), _MAX_SEGMENT_DOCUMENTS)
        )


def _build_postings(
    segment_id: int,
    block: pa.RecordBatch,
    ranking: BM25Ranking,
    total_docs: int,
    total_terms: int,
) -> Batches:
    """Yield a segment's directory row, followed by its posting lists."""
    terms, doc_lengths = _tokenize(block["text"])
    terms = terms.dictionary_encode()
    posting_keys = terms.indices.to_numpy() * np.int64(
        _MAX_SEGMENT_DOCUMENTS
    ) + np.repeat(np.arange(len(block), dtype=NUMBER), doc_lengths)
    posting_keys, term_freqs = np.unique(posting_keys, return_counts=True)
    doc_numbers = posting_keys.astype(NUMBER)
    term_starts = run_starts(posting_keys // _MAX_SEGMENT_DOCUMENTS)
    saturations = ranking.saturations(
        term_freqs,
        ranking.length_norms(doc_lengths, total_docs, total_terms)[doc_numbers],
    )

    offsets = np.append(term_starts, len(doc_numbers))
    postings = pa.record_batch(
        {
            "segment": np.full(len(term_starts), segment_id),
            "term": terms.dictionary,
            "documents": np.diff(offsets).astype(np.int32),
            "max_saturation": np.maximum.reduceat(saturations, term_starts),
            "numbers": binary_slices(doc_numbers, offsets),
            "saturations": binary_slices(saturations.astype(SATURATION), offsets),
        }
    )
    doc_ids = block["doc_id"].to_numpy().astype("<i8").tobytes()
    yield pa.RecordBatch.from_pylist(
        [{"segment": segment_id, "term": DIRECTORY_TERM, "numbers": doc_ids}],
        postings.schema,
    )
    yield postings


def _select_term_pairs(
    index: SearchIndex, query_log: DataFrame, max_pairs: int
) -> DataFrame:
    """Return ``term``, ``weight`` and higher-weight ``partners`` for each term in the most frequently queried pairs.

    Each query contributes the pairs of terms that are adjacent when sorted by weight. These become
    non-essential in MaxScore together, and a pair saves the most work when its terms have equal weights.
    """
    weighted_term = F.struct("weight", "term")
    next_term = F.lead(weighted_term).over(
        Window.partitionBy("item_id").orderBy("weight", "term")
    )
    adjacent_pairs = (
        index.weighted_terms(query_log)
        .select(weighted_term.alias("lighter"), next_term.alias("heavier"))
        .dropna()
    )
    top_pairs = (
        adjacent_pairs.groupBy("lighter", "heavier")
        .count()
        .orderBy(F.desc("count"), "lighter", "heavier")
        .limit(max_pairs)
    )
    paired_terms = top_pairs.selectExpr(
        "stack(2, lighter, heavier.term, heavier, NULL) AS (own, partner)"
    )
    return materialize(
        paired_terms.groupBy("own.term", "own.weight").agg(
            F.collect_list("partner").alias("partners")
        )
    )


def _build_pair_postings(index: SearchIndex, paired_terms: DataFrame) -> DataFrame:
    """Intersect the posting lists of each selected pair in every segment that contains both terms.

    Empty intersections are kept because they give the tightest score bound.
    """
    schema = pa.schema(
        {
            "segment": pa.int64(),
            "term": pa.string(),
            "partner": pa.string(),
            "max_impact": pa.int64(),
            "numbers": pa.binary(),
        }
    )

    def iter_pair_rows(rows: list[dict]) -> Iterator[dict]:
        posting_lists = {row["term"]: to_term_list(row) for row in rows}
        for row in rows:
            for partner in posting_lists.keys() & row["partners"]:
                pair = intersection(posting_lists[row["term"]], posting_lists[partner])
                yield row | {
                    "partner": partner,
                    "max_impact": pair.max_impact,
                    "numbers": pair.numbers.tobytes(),
                }

    def intersect_postings(segment: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(iter_pair_rows(segment.to_pylist())), schema)

    return (
        lookup_join(index.postings(), paired_terms, ["term"], "inner")
        .groupBy("segment")
        .applyInArrow(intersect_postings, _PAIRS_SCHEMA)
    )
