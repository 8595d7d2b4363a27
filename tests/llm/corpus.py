"""Helpers for small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockhouse.llm.queries import load_sql
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "text_hash",
    "finding",
    "filter_word",
    "filter_bits",
    "measures",
    "assessment",
    "copy_id",
    "row",
    "a.b",
]


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with ``CONFLICTING_COLUMNS`` added, each set to its own name."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_extra_columns_preserved(rows: list) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices("bdfgklmnprstaeiou", k=rng.randint(4, 9)))
        for _ in range(n_words)
    )


def read_sample_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_reference_sql(query_name: str, data_dir) -> pa.Table:
    connection = duckdb.connect()
    for table in ("documents", "pages", "labels", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection.sql(load_sql(query_name)).to_arrow_table()
