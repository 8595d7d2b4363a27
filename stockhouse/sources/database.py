"""JDBC reads and atomic, idempotent writes for a relational database.

Spark's JDBC writer commits each task separately. To make a write atomic, tasks load staging tables
in parallel, then a single transaction applies them and records the run in the same database.
"""

import hashlib
import json
import re
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockhouse.session import is_local
from stockhouse.sources.scratch import materialize, materialize_with_metrics

# Session settings with this prefix are passed to Spark's JDBC source, e.g. ``url`` and ``user``.
SETTINGS_PREFIX = "spark.stockhouse.jdbc."

# Tracks the runs that have been applied to the database.
RUNS_TABLE = "stockhouse_runs"

_DEFAULT_OPTIONS = {
    "batchsize": "10000",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}
_STAGING_ATTEMPTS = 5

# Matches a string prefix that every database interprets literally when quoted.
_SAFE_PREFIX_PATTERN = re.compile(r"[^\\\x00]{0,200}")


@dataclass(frozen=True)
class TableChange:
    """Rows to insert or merge into a table. ``match`` maps target join keys to source join keys.

    Matched target rows are updated with the remaining source columns, except those in ``insert_only``.
    If ``adds`` is true, unmatched source rows are inserted.
    """

    rows: DataFrame
    match: Mapping[str, str] = field(default_factory=dict)
    adds: bool = True
    insert_only: Collection[str] = ()


@dataclass(frozen=True)
class Database:
    """A database configured by Spark JDBC ``options``, limited to ``connections`` concurrent connections.

    Some databases cannot compare unbounded text, so string keys in new tables use ``text_key_type``.
    String keys must also match on ``exact_text``, a SQL expression with ``{}`` as the key placeholder. The
    default makes trailing spaces significant; case-insensitive databases need a binary cast or a hash.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8
    text_key_type: str = "VARCHAR(4000)"
    exact_text: str = "LENGTH({})"

    @classmethod
    def from_session(
        cls, spark: SparkSession, or_in_process: bool = False
    ) -> "Database":
        """Configure a database from session settings, optionally falling back to ``in_process`` in local mode."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" in options:
            connections = int(options.pop("numPartitions", cls.connections))
            text_settings = options.pop("textKeyType", cls.text_key_type), options.pop(
                "exactText", cls.exact_text
            )
            return cls(spark, options, connections, *text_settings)
        if or_in_process and is_local(spark):
            return cls.in_process(spark)
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Create an empty in-memory database, visible only to this process, for trial runs in local mode."""
        # Stop Derby from writing its log to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, {"url": f"jdbc:derby:memory:{uuid4().hex};create=true"})

    def scan(
        self, table: str, key: str, condition: str = "1 = 1", min_rows: int = 1
    ) -> DataFrame:
        """Read the rows of a table or subquery that match a SQL condition. Spark filters are also pushed down.

        The read is range-partitioned on ``key``, a numeric, timestamp or string column. Bounds are quantiles,
        so partitions are roughly equal in size regardless of skew, with at least ``min_rows`` rows each.
        """
        bounds = self._range_limits(table, self.quoted(key), condition, min_rows)
        # Each range excludes all earlier ones, so every row is in exactly one partition regardless of collation.
        ranges = (
            [*(f"NOT ({previous})" for previous in bounds[:index]), bound]
            for index, bound in enumerate(bounds)
        )
        predicates = [" AND ".join([f"({condition})", *clauses]) for clauses in ranges]
        properties = {**_DEFAULT_OPTIONS, **self.options}
        return self.spark.read.jdbc(
            self.options["url"], table, predicates=predicates, properties=properties
        )

    def scan_after(
        self, table: str, time_col: str, watermark: datetime
    ) -> tuple[DataFrame, datetime] | None:
        """Return the rows after ``watermark`` and the new watermark, or ``None``. Filtering runs in the database."""
        is_new = f"{self.quoted(time_col)} > {_to_sql_literal(watermark)}"
        (latest,) = self._load(
            query=f"SELECT MAX({self.quoted(time_col)}) AS latest FROM {table} WHERE {is_new}"
        ).first()
        return latest and (
            self.scan(
                table,
                time_col,
                f"{is_new} AND {self.quoted(time_col)} <= {_to_sql_literal(latest)}",
            ),
            latest,
        )

    def highest(self, table: str, key: str, upper_bound: int | None = None) -> int:
        """Return the maximum of an integer key, floored at 0. The optional ``upper_bound`` is exclusive."""
        condition = (
            "1 = 1" if upper_bound is None else f"{self.quoted(key)} < {upper_bound}"
        )
        (max_key,) = self._load(
            query=f"SELECT MAX({self.quoted(key)}) AS highest FROM {table} WHERE {condition}"
        ).first()
        return max(int(max_key or 0), 0)

    def has(self, table: str) -> bool:
        """Check whether a table exists by trying to load it, since there is no portable existence check.

        Unrelated errors are suppressed here but resurface on the next statement.
        """
        try:
            self._load(dbtable=table)
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def quoted(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        ).quoteIdentifier(column)

    def read(
        self,
        table: str,
        key: str,
        columns: Sequence[str] = ("*",),
        where: Column | None = None,
    ) -> DataFrame:
        """Read selected rows and columns from a table loaded by ``append``. ``columns`` must include the key.

        Rows are deduplicated: unless the table has a primary key, a task lost right after its commit
        inserts its rows again when retried.
        """
        df = self.scan(table, key)
        return (df if where is None else df.filter(where)).select(*columns).distinct()

    def create(self, rows: DataFrame, table: str, keys: Sequence[str] = ()) -> None:
        """Create an empty table with the schema of ``rows`` and an index on ``keys``, unless the table exists."""
        if self.has(table):
            return
        column_types = ", ".join(
            f"{name} {self.text_key_type}"
            for name, dtype in rows.dtypes
            if name in keys and dtype == "string"
        )
        self._insert(
            rows.limit(0),
            table,
            **({"createTableColumnTypes": column_types} if column_types else {}),
        )
        if keys:
            self._execute(
                f"CREATE INDEX keys_{uuid4().hex[:16]} ON {table} ({', '.join(map(self.quoted, keys))})"
            )

    def append(self, rows: DataFrame, table: str, key: str) -> None:
        """Insert rows whose ``key`` is not already in the table, creating the table if necessary.

        Tasks commit independently, so a failure can leave a partial load. Rerunning inserts the remaining rows.
        """
        self.create(rows, table, [key])
        existing_keys_df = materialize(self.scan(table, key).select(key))
        self._insert(
            rows.join(existing_keys_df, key, "left_anti").repartition(
                self.connections, key
            ),
            table,
        )

    def append_once(self, rows: DataFrame, table: str, run_key: str) -> dict:
        """Insert all rows, including duplicates, once per run. Needs no table key. Reports ``rows_inserted``."""
        self.create(rows, table)
        return self.apply(table, run_key, {"rows_inserted": TableChange(rows)})

    def upsert(
        self,
        rows: DataFrame,
        table: str,
        keys: Sequence[str],
        run_key: str | None = None,
    ) -> dict:
        """Atomically upsert rows on ``keys``, which must be unique and non-null. Reports ``rows_merged``."""
        rows = materialize(rows)
        if rows.select(*keys).dropna().distinct().count() != rows.count():
            raise ValueError(
                f"the rows for {table} repeat or lack their key {list(keys)}"
            )
        self.create(rows, table, keys)
        return self.apply(
            table,
            run_key or uuid4().hex,
            {"rows_merged": TableChange(rows, {key: key for key in keys})},
        )

    def apply(
        self,
        table: str,
        run_key: str,
        changes: Mapping[str, TableChange],
        metadata: dict | None = None,
    ) -> dict:
        """Apply the changes in one transaction and return row counts by change name, merged with ``metadata``.

        If the run key has already been applied to this table, do nothing and return the stored report.
        """
        if existing_report := self.report(table, run_key):
            return existing_report
        report, statements = {}, []
        with ExitStack() as stack:
            for name, change in changes.items():
                staging_table, report[name] = stack.enter_context(self._staged(change))
                self._check_exact_matches(staging_table, table, change)
                statements.append(self._statement(staging_table, table, change))
            report |= metadata or {}
            # Record the run first so that a concurrent attempt fails on the primary key.
            insert_run = f"INSERT INTO {RUNS_TABLE} VALUES ({_run_id_literal(table, run_key)}, {_to_sql_literal(json.dumps(report))})"
            self._execute(insert_run, *statements)
        return report

    def report(self, table: str, run_key: str) -> dict | None:
        """Return a run's stored report, or ``None`` if the run has not been applied to the table."""
        if not self.has(RUNS_TABLE):
            self._execute(
                f"CREATE TABLE {RUNS_TABLE} (run_id CHAR(64) PRIMARY KEY, report VARCHAR(4000))"
            )
        with closing(self._connect()) as connection:
            query = f"SELECT report FROM {RUNS_TABLE} WHERE run_id = {_run_id_literal(table, run_key)}"
            result_set = connection.createStatement().executeQuery(query)
            return json.loads(result_set.getString(1)) if result_set.next() else None

    @contextmanager
    def _staged(self, change: TableChange) -> Iterator[tuple[str, int]]:
        """Load the rows into a new staging table, yield its name and row count, and drop it on exit.

        A task lost right after its commit stages its rows twice. The row count check detects this
        and staging is retried with a new table.
        """
        df, metrics = materialize_with_metrics(change.rows, rows=F.count("*"))
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = f"staging_{uuid4().hex[:16]}"
            self.create(df, staging_table, list(change.match.values()))
            try:
                for subset_df in _split_by_null_text_keys(df, change.match.values()):
                    self._insert(subset_df.coalesce(self.connections), staging_table)
                if (
                    self._load(
                        query=f"SELECT COUNT(*) AS staged FROM {staging_table}"
                    ).first()[0]
                    == metrics["rows"]
                ):
                    yield staging_table, metrics["rows"]
                    return
            finally:
                self._execute(f"DROP TABLE {staging_table}")
        raise RuntimeError("tasks were repeated in every attempt to stage the rows")

    def _statement(self, source: str, target: str, change: TableChange) -> str:
        columns = {name: self.quoted(name) for name in change.rows.columns}
        names = ", ".join(columns.values())
        values = ", ".join(f"s.{column}" for column in columns.values())
        if not change.match:
            return f"INSERT INTO {target} ({names}) SELECT {values} FROM {source} s"
        excluded = {*change.match.values(), *change.insert_only}
        assignments = ", ".join(
            f"{column} = s.{column}"
            for name, column in columns.items()
            if name not in excluded
        )
        update = f"WHEN MATCHED THEN UPDATE SET {assignments}" if assignments else ""
        insert = (
            f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})"
            if change.adds
            else ""
        )
        return f"MERGE INTO {target} t USING {source} s ON ({self._matching(change)}) {update} {insert}"

    def _compared(
        self, change: TableChange, only_text: bool = False
    ) -> list[tuple[str, str]]:
        dtypes = dict(change.rows.dtypes)
        return [
            (f"t.{self.quoted(target_key)}", f"s.{self.quoted(source_key)}")
            for target_key, source_key in change.match.items()
            if not only_text or dtypes[source_key] == "string"
        ]

    def _matching(self, change: TableChange) -> str:
        exact_pairs = [
            map(self.exact_text.format, pair)
            for pair in self._compared(change, only_text=True)
        ]
        return " AND ".join(
            f"{target} = {source}"
            for target, source in self._compared(change) + exact_pairs
        )

    def _check_exact_matches(
        self, source: str, target: str, change: TableChange
    ) -> None:
        for target_key, source_key in self._compared(change, only_text=True):
            query = f"SELECT {target_key} AS a, {source_key} AS b FROM {source} s JOIN {target} t ON {self._matching(change)}"
            if not self._load(query=query).filter("a != b").isEmpty():
                raise ValueError(
                    f"{target} takes different keys for equal; set {SETTINGS_PREFIX}exactText"
                )

    def _range_limits(
        self, table: str, key: str, condition: str, min_rows: int
    ) -> list[str]:
        """Return an upper-bound predicate per partition. Nulls and each hot key get their own partition."""
        count_query = f"SELECT COUNT(*) AS all_rows, COUNT({key}) AS keyed_rows FROM {table} WHERE {condition}"
        row_count, non_null_count = map(int, self._load(query=count_query).first())
        bounds = [f"{key} IS NULL"]
        num_partitions = min(
            self.connections - (row_count > non_null_count), non_null_count // min_rows
        )
        if num_partitions < 2:
            return ["1 = 1"]

        row_numbers = [
            non_null_count * index // num_partitions + 1
            for index in range(1, num_partitions)
        ]
        ordered_query = f"SELECT {key} AS cut FROM {table} WHERE ({condition}) AND {key} IS NOT NULL ORDER BY {key}"
        numbered_query = (
            f"SELECT cut, ROW_NUMBER() OVER () AS place FROM ({ordered_query}) ordered"
        )
        quantiles_df = self._load(
            query=f"SELECT place, cut FROM ({numbered_query}) numbered WHERE place IN ({str(row_numbers)[1:-1]})"
        )
        for quantile, count in Counter(
            quantile for _, quantile in sorted(quantiles_df.collect())
        ).items():
            literal = _to_sql_literal(
                _SAFE_PREFIX_PATTERN.match(quantile)[0]
                if isinstance(quantile, str)
                else quantile
            )
            bounds += [f"{key} < {literal}", f"{key} <= {literal}"][:count]
        if row_count == non_null_count:
            bounds[:2] = [f"({bounds[0]} OR {bounds[1]})"]
        return [*bounds, "1 = 1"]

    def _load(self, **options) -> DataFrame:
        return self.spark.read.load(
            format="jdbc", **{**_DEFAULT_OPTIONS, **self.options, **options}
        )

    def _insert(self, rows: DataFrame, table: str, **options: str) -> None:
        rows.write.save(
            format="jdbc",
            mode="append",
            dbtable=table,
            **{**_DEFAULT_OPTIONS, **options, **self.options},
        )

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.options["url"], properties)

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _split_by_null_text_keys(rows: DataFrame, keys: Collection[str]) -> list[DataFrame]:
    """Split rows by which string keys are null, dropping the null key columns from each subset.

    Spark binds null strings as unbounded text, which some databases reject for bounded-length columns.
    """
    subsets = [rows]
    for key in (
        name for name, dtype in rows.dtypes if name in keys and dtype == "string"
    ):
        subsets = [
            split_df
            for df in subsets
            for split_df in (df.dropna(subset=key), df.filter(F.isnull(key)).drop(key))
        ]
    return [df for df in subsets if not df.isEmpty()]


def _to_sql_literal(value: object) -> str:
    return (
        "'" + str(value).replace("'", "''") + "'"
        if isinstance(value, str | date)
        else str(value)
    )


def _run_id_literal(table: str, run_key: str) -> str:
    return _to_sql_literal(hashlib.sha256(f"{table}/{run_key}".encode()).hexdigest())
