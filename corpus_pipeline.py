"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels``
and ``benchmark`` tables. All stages except the last preserve the input columns. Rows with null or empty
text, or with a null id, pass every filter except the first, which scores every row by its text.
All stages process texts of any length without truncation and return no rows for empty input.

Usage: ``python corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse
import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockhouse.llm.decontamination import LeakRules, drop_contaminated
from stockhouse.llm.documents import split_words
from stockhouse.llm.jaccard_join import drop_near_duplicates
from stockhouse.llm.line_dedup import drop_repeated_lines
from stockhouse.llm.packing import pack_documents, explode_sequence_pieces
from stockhouse.llm.parity_sketch import Similarity
from stockhouse.llm.queries import PACKING_TOKENIZER, read_table, training_labels
from stockhouse.llm.tokens import get_tokenizer_path
from stockhouse.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
)
from stockhouse.session import build_session
from stockhouse.sources.files import SharedPath
from stockhouse.sources.scratch import create_scratch_folder, scratch_scope

# A document that retains less than this fraction of its words after line deduplication is a near duplicate.
MIN_REMAINING_RATIO = 0.5

_MANIFEST_FILE = "inputs.json"


class ChangedInputsError(RuntimeError):
    """Raised when the output directory contains results from different input tables or settings."""


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic after their words are restored.

    The threshold is inclusive. Duplicate rows get the same classification and count once in training.
    """
    scored_df = score_toxicity(
        _wrap_source_rows(docs), fit_toxicity(docs, training_labels(spark, sf_dir))
    )
    return scored_df.filter(F.col("score") < THRESHOLD).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines and drop documents that lose more than half of their words as a result.

    Such documents are near duplicates, but their remaining text differs too much for the next stage to detect.
    The first occurrence, by id and then line position, is kept. Duplicate rows are treated as one document.
    """
    deduped_df = drop_repeated_lines(
        _wrap_source_rows(docs, "text").withColumn("original", F.col("text"))
    )
    is_unchanged = F.array_size("removed_runs") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    n_remaining_words, n_original_words = (
        F.array_size(split_words(F.col(name))) for name in ("text", "original")
    )
    filtered_df = deduped_df.filter(
        is_unchanged | (n_remaining_words >= MIN_REMAINING_RATIO * n_original_words)
    )
    return filtered_df.select(
        *(
            updated_cols.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% Jaccard similarity on five-word shingles).

    Among rows with the same id, including exact duplicates, only the one with the smallest text is kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain their best-matching benchmark item, along with all their duplicate rows."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, with one row per document piece giving its token ids and position.

    Documents are ordered by id and then by text. Duplicate rows are each packed.
    """
    return explode_sequence_pieces(
        pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, using scratch storage that lasts until the application exits."""
    return run_pipeline(spark, sf_dir, str(create_scratch_folder(spark, "corpus")))


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the stages in order, checkpointing each to ``output/STAGE`` as Parquet, and return the final result.

    Output is moved to that path only when complete, so a rerun resumes after the last completed stage,
    provided the input tables and settings are unchanged. Each stage's intermediate tables are deleted
    before the next stage starts.
    """
    output_dir = SharedPath(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    _write_or_validate_manifest(
        output_dir, json.dumps(_build_input_manifest(spark, sf_dir), indent=2)
    )
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            temp_dir = output_dir / f"unfinished-{name}-{uuid4().hex}"
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(str(temp_dir))
            temp_dir.move_to(output_dir / name)
        docs = spark.read.parquet(str(output_dir / name))
    return docs


def main(arguments: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run or resume the pipeline, and print how many rows each stage returned."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="a folder for the results, one for each set of tables"
    )
    args = parser.parse_args(arguments)
    spark = spark or build_session()
    run_pipeline(spark, args.tables, args.output)
    print(
        json.dumps(
            {
                name: spark.read.parquet(f"{args.output}/{name}").count()
                for name, _ in STAGES
            }
        )
    )


def _build_input_manifest(spark: SparkSession, sf_dir: str) -> dict:
    """Build a manifest with the settings and a digest of the input files' paths, sizes and modification times."""
    table_paths = [
        f"{sf_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")
    ]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    file_count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    settings = [
        TrainingConfig(),
        THRESHOLD,
        MIN_REMAINING_RATIO,
        Similarity(),
        LeakRules(),
        PACKING_TOKENIZER,
    ]
    return {
        "files": file_count,
        "digest": digest,
        "stages": [name for name, _ in STAGES],
        "settings": list(map(repr, settings)),
    }


def _write_or_validate_manifest(folder: SharedPath, manifest_json: str) -> None:
    """Write the manifest if the output directory is empty; otherwise raise if its manifest is missing or differs."""
    if not folder.names():
        folder.publish_text(_MANIFEST_FILE, manifest_json)
    if (
        not (folder / _MANIFEST_FILE).exists()
        or (folder / _MANIFEST_FILE).read_text() != manifest_json
    ):
        raise ChangedInputsError(
            f"{folder} was filled from other tables or settings; choose a new folder"
        )


def _wrap_source_rows(docs: DataFrame, *excluded_cols: str) -> DataFrame:
    """Select the id and text, nesting the source row in a struct so result columns cannot overwrite its fields."""
    row_struct = (
        F.struct("*").dropFields(*excluded_cols) if excluded_cols else F.struct("*")
    )
    return docs.select("doc_id", "text", row_struct.alias("row"))


if __name__ == "__main__":
    main()
