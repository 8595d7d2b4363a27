"""Tests for JDBC reads and writes against an in-process database."""

from collections import Counter
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from stockhouse.sources.database import (
    RUNS_TABLE,
    SETTINGS_PREFIX,
    TableChange,
    Database,
)
from tests.support import day, deliver, get_executed_plan, make_df, collect_multiset

SCHEMA = "key bigint, name string, seen timestamp_ntz, is_current boolean"
ROWS = [
    (-(2**63), " หม้อ 🔥 " * 9000, datetime(2024, 3, 10, 2, 30, 0, 123456), True),
    (0, "", datetime(9999, 12, 31, 23, 59, 59), True),
    (7, None, None, False),
    (2**63 - 1, "O'Neil\n", datetime(1969, 12, 31, 17), True),
]


def test_values_round_trip_and_append_is_idempotent(spark):
    database = Database.in_process(spark)
    for batch in (ROWS[:2], ROWS):
        database.append(make_df(spark, SCHEMA, batch), "things", "key")
    assert collect_multiset(database.read("things", "key")) == Counter(ROWS)
    assert spark.read.jdbc(database.options["url"], "things").count() == len(ROWS)

    plan = get_executed_plan(
        database.read("things", "key", ["key"], where=F.col("is_current"))
    )
    assert (
        "EqualTo(is_current,true)" in plan and "ReadSchema: struct<key:bigint>" in plan
    )


def test_upsert_updates_existing_keys_and_inserts_new_keys(spark):
    database = Database.in_process(spark)
    schema = "shelf string, place bigint, name string"
    database.upsert(
        make_df(spark, schema, [("a", 1, "kept"), ("a", 2, "old")]),
        "things",
        ["shelf", "place"],
    )
    report = database.upsert(
        make_df(spark, schema, [("a", 2, None), ("ก", 2, "🔥")]),
        "things",
        ["shelf", "place"],
    )
    assert report == {"rows_merged": 2}
    assert collect_multiset(database.scan("things", "place")) == Counter(
        [("a", 1, "kept"), ("a", 2, None), ("ก", 2, "🔥")]
    )


def test_upsert_retries_staging_after_duplicate_task_write(spark, monkeypatch):
    database = Database.in_process(spark)
    original_insert = Database._insert
    staging_tables = []

    def duplicate_first_insert(self, rows, table, **options):
        if not rows.isEmpty():
            staging_tables.append(table)
        original_insert(
            self,
            rows.union(rows) if len(staging_tables) == 1 else rows,
            table,
            **options,
        )

    monkeypatch.setattr(Database, "_insert", duplicate_first_insert)
    database.upsert(make_df(spark, SCHEMA, ROWS), "things", ["key"])
    assert len(staging_tables) == 2
    assert collect_multiset(database.scan("things", "key")) == Counter(ROWS)
    tables_df = spark.read.jdbc(database.options["url"], "sys.systables").filter(
        "tabletype = 'T'"
    )
    assert collect_multiset(tables_df, "tablename") == {
        ("THINGS",): 1,
        (RUNS_TABLE.upper(),): 1,
    }


@pytest.mark.parametrize("key", [0, None])
def test_upsert_rejects_duplicate_and_null_keys(spark, key):
    with pytest.raises(ValueError, match="repeat or lack"):
        Database.in_process(spark).upsert(
            make_df(spark, SCHEMA, [*ROWS, {"key": key}]), "things", ["key"]
        )


def test_upsert_matches_string_keys_exactly_and_supports_long_keys(spark):
    database = Database(
        spark, Database.in_process(spark).options, text_key_type="VARCHAR(6000)"
    )
    schema = "key string, n int"
    database.upsert(
        make_df(spark, schema, [("a", 1), ("k" * 5000, 1)]), "things", ["key"]
    )
    database.upsert(
        make_df(spark, schema, [("a ", 2), ("A", 2), ("k" * 5000, 2)]),
        "things",
        ["key"],
    )
    assert collect_multiset(database.scan("things", "n")) == Counter(
        [("a", 1), ("a ", 2), ("A", 2), ("k" * 5000, 2)]
    )


def test_upsert_rejects_key_collision_under_case_insensitive_collation(spark):
    url = (
        Database.in_process(spark).options["url"]
        + ";territory=en_US;collation=TERRITORY_BASED:PRIMARY"
    )
    database = Database(spark, {"url": url})
    schema = "key string, n int"
    database.upsert(make_df(spark, schema, [("a", 1)]), "things", ["key"])
    with pytest.raises(ValueError, match="exactText"):
        database.upsert(make_df(spark, schema, [("A", 2)]), "things", ["key"])


def test_keyless_table_writes_are_idempotent_and_atomic(spark):
    database = Database.in_process(spark)
    alerts_df = make_df(spark, "alert_history", [(None, "North", 1, day(1))] * 2)
    assert [database.append_once(alerts_df, "alerts", "run") for _ in range(2)] == [
        {"rows_inserted": 2}
    ] * 2
    with pytest.raises(Py4JJavaError):
        database.apply(
            "alerts",
            "broken",
            {
                "good": TableChange(alerts_df),
                "bad": TableChange(alerts_df.toDF("no", "such", "column", "here")),
            },
        )
    assert (
        database.scan("alerts", "alerted_at").count() == 2
        and database.report("alerts", "broken") is None
    )


KEY_DISTRIBUTIONS = {
    "one outlier": ("bigint", [*range(799), 2**62], [100] * 8),
    "text": (
        "string",
        [f"O'Neil {number} ก\\" for number in range(1000, 1800)],
        [100] * 8,
    ),
    "times": ("timestamp_ntz", [day(1.01**number) for number in range(800)], [100] * 8),
    "nulls and a frequent value": (
        "bigint",
        [None] * 100 + [200] * 299 + [*range(401)],
        [100] * 5 + [300],
    ),
}


@pytest.mark.parametrize("spread", KEY_DISTRIBUTIONS)
def test_scan_partitions_by_quantile_and_reads_each_row_once(
    spark, spread, side_by_side, request
):
    def scan_partitions(spread: str) -> Counter:
        database, (key_type, keys, _) = (
            Database.in_process(spark),
            KEY_DISTRIBUTIONS[spread],
        )
        df = make_df(spark, f"key {key_type}", [(key,) for key in keys]).orderBy(
            F.xxhash64("key")
        )
        database.create(df, "things", ["key"])
        database.append_once(df, "things", "run")
        return collect_multiset(
            database.scan("things", "key").withColumn(
                "connection", F.spark_partition_id()
            )
        )

    scanned_rows, (_, keys, expected_sizes) = (
        side_by_side(request, scan_partitions),
        KEY_DISTRIBUTIONS[spread],
    )
    assert Counter(key for key, _ in scanned_rows.elements()) == Counter(keys)
    assert (
        sorted(
            Counter(
                partition_id for _, partition_id in scanned_rows.elements()
            ).values()
        )
        == expected_sizes
    )


def test_from_session_raises_without_jdbc_url(spark):
    with pytest.raises(RuntimeError, match="url"):
        Database.from_session(spark)


def test_from_session_reads_settings_and_repr_hides_password(spark):
    session = spark.newSession()
    # The URL and password are dummy test values.
    settings = {"url": "jdbc:postgresql://db.invalid/stock", "password": "made-up"}
    for name, value in (settings | {"numPartitions": "3"}).items():
        session.conf.set(SETTINGS_PREFIX + name, value)
    database = Database.from_session(session)
    assert (database.options, database.connections) == (settings, 3)
    assert "made-up" not in repr(database)
