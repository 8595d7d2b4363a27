"""Aggregates computed from Parquet footer statistics to avoid scanning rows."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockhouse.session import with_settings

# Only the DataSource V2 Parquet reader supports aggregate pushdown.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def read_max_from_footers(
    spark: SparkSession, paths: Sequence[str], column: str
) -> DataFrame:
    """Return a single row with the maximum of a ``bigint`` column across the given files or directories."""
    return _column(
        with_settings(spark, _AGGREGATE_PUSHDOWN_SETTINGS), paths, column
    ).agg(F.max(column))


def get_max_key(
    spark: SparkSession,
    paths: Sequence[str],
    column: str,
    at_least: int,
    below: int = 2**63 - 1,
) -> int:
    """Return the maximum key in ``[at_least, below)`` across the paths, or ``at_least`` if there is none.

    Rows are scanned only if footer statistics are missing or a key is at or above ``below``. Even then,
    row groups that cannot contain a key in range are skipped.
    """
    if not paths:
        return at_least
    try:
        max_key = read_max_from_footers(spark, paths, column).first()[0]
    except (Py4JJavaError, PySparkException):
        max_key = below
    if max_key is not None and max_key >= below:
        in_range_df = _column(spark, paths, column).filter(
            (F.col(column) > at_least) & (F.col(column) < below)
        )
        max_key = in_range_df.agg(F.max(column)).first()[0]
    return at_least if max_key is None else max(max_key, at_least)


def _column(spark: SparkSession, paths: Sequence[str], column: str) -> DataFrame:
    return spark.read.schema(f"{column} bigint").parquet(
        *paths, recursiveFileLookup=True
    )
