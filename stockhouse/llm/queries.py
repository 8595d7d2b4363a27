"""Queries that run each operator with production settings on a data directory and return verifiable results."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockhouse.llm.decontamination import find_leaks
from stockhouse.llm.filter_audit import audit_filter_orders, evaluate_filters
from stockhouse.llm.jaccard_join import find_near_duplicate_groups
from stockhouse.llm.line_dedup import drop_repeated_lines
from stockhouse.llm.packing import pack_documents, explode_sequence_pieces
from stockhouse.llm.parity_sketch import Similarity
from stockhouse.llm.quality import evaluate_quality
from stockhouse.llm.ranked_search import search
from stockhouse.llm.search_index import BM25Ranking, build_search_index
from stockhouse.llm.secret_scan import BASE_RULES, scan_secrets
from stockhouse.llm.simhash import SimHashConfig, to_hex, simhash_groups
from stockhouse.llm.token_shards import write_token_shards
from stockhouse.llm.tokens import get_tokenizer_path
from stockhouse.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from stockhouse.llm.warc import read_warc, resolve_revisits, write_warc
from stockhouse.sources.scratch import create_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
SHARD_TOKENIZER = "byte_bpe_50k.json"

# WARC records require a timestamp, but the source pages have none.
CAPTURED_AT = datetime(2024, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_sql(name: str) -> str:
    """Load ``NAME.sql`` from this module's directory: the DuckDB statement defining a query's expected result."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split used to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with duplicate line runs of 50 or more words removed, keeping the first occurrence."""
    deduplicated = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed_lines = F.aggregate(
        "removed_runs", F.lit(0).cast("long"), lambda acc, run: acc + run.n_lines
    )
    n_removed_runs = F.array_size("removed_runs").cast("long")
    return deduplicated.select(
        "doc_id",
        "text",
        n_removed_lines.alias("n_removed_lines"),
        n_removed_runs.alias("n_removed_runs"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the location of each document piece."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PACKING_TOKENIZER)
    )
    return explode_sequence_pieces(sequences).drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back their record metadata."""
    warc_dir = str(create_scratch_folder(spark, "warc"))
    write_warc(read_table(spark, data_dir, "pages"), warc_dir, CAPTURED_AT)
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    records = resolve_revisits(read_warc(spark, warc_dir, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, either verbatim or with different values."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks.drop("text_hash")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token shards and read back the location and checksum of each document's token ids."""
    docs = read_table(spark, data_dir, "documents")
    shard_dir = str(create_scratch_folder(spark, "shards"))
    stored_docs = write_token_shards(
        docs, shard_dir, get_tokenizer_path(SHARD_TOKENIZER)
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the matches from the three base rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    scored_docs = score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it is kept after per-source boilerplate removal."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and an 85% Jaccard threshold."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        Similarity(shingle_words=4, percent=85),
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and group, using three-word shingles and a maximum Hamming distance of 2."""
    groups = simhash_groups(
        read_table(spark, data_dir, "documents"),
        SimHashConfig(shingle_words=3, radius=2),
    )
    return groups.select(
        "doc_id", to_hex(F.col("fingerprint")).alias("fingerprint"), "component_id"
    )


def filter_order_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five text filters removes per language, at every step of all 120 permutations."""
    filter_results = evaluate_filters(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return audit_filter_orders(filter_results)


def best_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25 with k1=0.8 and b=0.9."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    index_dir = str(create_scratch_folder(spark, "search-index"))
    return search(
        build_search_index(
            docs, index_dir, items, BM25Ranking(k1_tenths=8, b_percent=90)
        ),
        items,
    )
