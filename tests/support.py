"""Helpers for building small inputs and comparing results."""

import math
import os
from collections import Counter
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockhouse.plans.statements import load_sql
from stockhouse.schemas import SOURCE_TABLES, TABLES

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: float) -> datetime:
    """Return the given day of January 2024; the fractional part sets the time of day."""
    return datetime(2023, 12, 31) + timedelta(days=number)


def _to_arrow_table(schema: str, rows: list) -> pa.Table:
    columns = (column.split() for column in TABLES.get(schema, schema).split(","))
    arrow_schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts (missing keys are null); ``schema`` is a table name or DDL string."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(TABLES.get(schema, schema))
    )


def write_rows(path, table: str, rows: list) -> None:
    """Write rows to a single Parquet file using the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def deliver(path, text: str, modified_at: datetime) -> str:
    """Write or overwrite a feed file with a given modification time."""
    path.write_bytes(text.encode())
    mtime = modified_at.replace(tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))
    return str(path)


def corrupt_data_pages(directory) -> None:
    """Corrupt the data pages of a directory's Parquet files so that reading any row fails; footers stay intact."""
    for file in filter(lambda path: path.is_file(), directory.rglob("*.parquet")):
        data = file.read_bytes()
        footer_size = int.from_bytes(data[-8:-4], "little") + 8
        file.write_bytes(
            data[:4] + bytes(len(data) - 4 - footer_size) + data[-footer_size:]
        )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_reference_query(name: str, data_dir) -> pa.Table:
    """Run the named SQL query in DuckDB against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).sql(load_sql(name)).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} instead of {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            pairs = enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
            )
            mismatch = [index for index, pair in pairs if not _values_match(*pair)][:1]
            assert (
                not mismatch
            ), f"{actual.take(mismatch).to_pylist()} instead of {expected.take(mismatch).to_pylist()}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
