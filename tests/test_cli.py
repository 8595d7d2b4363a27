"""End-to-end tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from stockhouse import cli
from stockhouse.cli import main
from stockhouse.sources.database import SETTINGS_PREFIX, Database
from stockhouse.sources.outbox import Outbox
from stockhouse.sources.warehouse import Warehouse
from tests.support import day, deliver, make_df, collect_multiset, write_rows


def test_load_sync_and_export(spark, tmp_path, capsys):
    def run_cli(*args) -> tuple[int, dict]:
        exit_code = main(
            [
                *args,
                "--warehouse",
                str(tmp_path / "w"),
                "--clock",
                "2024-02-01T07:00+07:00",
            ],
            spark,
        )
        return exit_code, json.loads(capsys.readouterr().out)

    header = "product_id,product_name,base_price\n"
    exit_code, report = run_cli(
        "load", "product", deliver(tmp_path / "p.csv", header + "007,Pen,?\n", day(1))
    )
    assert (exit_code, report["verdict"]) == (1, "refuse")
    exit_code, report = run_cli(
        "load", "product", deliver(tmp_path / "p.csv", header + "007,Pen,3\n", day(2))
    )
    assert (exit_code, report["rows_inserted"], report["clock"]) == (
        0,
        1,
        "2024-02-01T00:00:00",
    )
    run_cli("sync-search")
    run_cli("export", "product_search_index", str(tmp_path / "out"))
    exported = pq.read_table(tmp_path / "out").to_pylist()
    assert exported == [
        {"product_id": "007", "search_text": "pen  ", "last_updated": day(32)}
    ]


def test_stream_reads_from_landing_directory(spark, warehouse_with, tmp_path):
    warehouse = warehouse_with()
    write_rows(
        tmp_path / "run_events" / "a.parquet",
        "run_events",
        [("run-1", "load", "FAILURE", None, day(1))],
    )
    main(
        [
            "stream",
            "failure-alerts",
            str(tmp_path),
            "--warehouse",
            warehouse.location,
            "--recipient",
            "night",
        ],
        spark,
    )
    (message,) = warehouse.read("outbox").collect()
    assert (message.message_id, message.recipient) == ("run-1", "night")


def test_stream_resumes_from_backfill(spark, warehouse_with, tmp_path):
    cdc_table = "brz_inventory_cdc"
    warehouse = warehouse_with(
        brz_inventory_cdc=[(1, "P", "W", 4, day(1)), (2, "P", "W", 30, day(2))]
    )
    main(
        [
            "backfill",
            "current-stock",
            warehouse.source_dir,
            "--warehouse",
            warehouse.location,
        ],
        spark,
    )
    write_rows(
        tmp_path / cdc_table / "a.parquet", cdc_table, [(3, "P", "W", 25, day(3))]
    )
    main(
        ["stream", "current-stock", str(tmp_path), "--warehouse", warehouse.location],
        spark,
    )
    assert collect_multiset(
        warehouse.read("current_stock"), "stock_level", "min_level"
    ) == {(25, 4): 1}


def test_keyword_fuzzy_and_semantic_search(spark, warehouse_with, capsys):
    names = {"K": "Steel Kettle", "S": "Soap"}
    warehouse = warehouse_with(
        dim_products_history=[
            (n, key, names[key], key, None, 1, day(1), None, True)
            for n, key in enumerate(names)
        ],
        search_glossary=[("กาต้มน้ำ", "kettle")],
    )

    def run_cli(*args) -> dict:
        main(
            [
                *args,
                "--warehouse",
                warehouse.location,
                "--source",
                warehouse.source_dir,
            ],
            spark,
        )
        return json.loads(capsys.readouterr().out)

    assert run_cli("embed")["rows_embedded"] == 2
    for mode, query in (
        ("words", "kettle"),
        ("spelling", "ketle"),
        ("meaning", "กาต้มน้ำ"),
    ):
        assert [
            hit["product_id"]
            for hit in run_cli("search", query, "--by", mode, "--hits", "1")["hits"]
        ] == ["K"]


def test_failed_command_records_run_event_and_queues_alert(
    spark, warehouse_with, tmp_path
):
    warehouse = warehouse_with()
    with pytest.raises(FileNotFoundError):
        main(
            [
                "load",
                "product",
                str(tmp_path / "absent.csv"),
                "--warehouse",
                warehouse.location,
            ],
            spark,
        )
    assert collect_multiset(warehouse.read("run_events"), "job_name", "status") == {
        ("load", "FAILURE"): 1
    }
    (message,) = warehouse.read("outbox").collect()
    assert "FileNotFoundError" in message.body


def test_failed_send_does_not_fail_command(spark, warehouse_with, monkeypatch):
    warehouse = warehouse_with()
    Outbox(warehouse).post_text("hello", "run")
    # The URL and token are dummy test values.
    monkeypatch.setenv("CHAT_TOKEN", "made-up")
    monkeypatch.setattr(
        cli, "webhook_sender", lambda url, token: lambda message_id, payload: 1 / 0
    )
    command = [
        "send",
        "https://chat.invalid",
        "--token-variable",
        "CHAT_TOKEN",
        "--warehouse",
        warehouse.location,
    ]
    assert main(command, spark) == 0
    assert Outbox(warehouse).pending().count() == 1


@pytest.fixture
def connected(spark):
    """Return a Spark session configured for a new in-process database, and that database's JDBC URL."""
    session = spark.newSession()
    url = Database.in_process(spark).options["url"]
    session.conf.set(SETTINGS_PREFIX + "url", url)
    return session, url


def test_publish_is_idempotent(spark, warehouse_with, connected):
    (session, url), table = connected, "product_search_index"
    warehouse = warehouse_with(
        product_search_index=[("007", "pen", day(1)), ("7", None, day(2))]
    )
    path_args = ["--warehouse", warehouse.location, "--source", warehouse.source_dir]
    for _ in range(2):
        main(["publish", table, "--key", "product_id", *path_args], session)
    assert collect_multiset(
        spark.read.option("preferTimestampNTZ", True).jdbc(url, table)
    ) == collect_multiset(warehouse.read(table))


def test_fetch_preserves_duplicates_and_nulls(spark, tmp_path, connected):
    session, url = connected
    alerts_df = make_df(
        spark,
        "alert_history",
        [("Pen", None, quantity, day(1)) for quantity in (1, 1, 9, None)],
    )
    alerts_df.write.jdbc(url, "alert_history")
    main(
        [
            "fetch",
            "alert_history",
            "--split-by",
            "quantity",
            "--warehouse",
            str(tmp_path),
        ],
        session,
    )
    assert collect_multiset(
        Warehouse(spark, str(tmp_path)).read("alert_history")
    ) == collect_multiset(alerts_df)


def test_watch_once_loads_file_into_database(spark, tmp_path, connected):
    (session, url), table = connected, "dim_warehouses"
    make_df(spark, table, []).write.jdbc(url, table)
    path = deliver(
        tmp_path / "stg_inventory.csv", "warehouse_id,warehouse_name\nW,North\n", day(1)
    )
    assert (
        main(
            [
                "watch",
                "inventory",
                path,
                "--in-database",
                "--warehouse",
                str(tmp_path / "w"),
            ],
            session,
        )
        == 0
    )
    assert collect_multiset(
        spark.read.jdbc(url, table), "warehouse_id_pk", "warehouse_name"
    ) == {(1, "North"): 1}


def test_named_query_writes_output(spark, awkward_dir, tmp_path):
    main(
        ["query", "shared_names", awkward_dir, "--output", str(tmp_path / "out")], spark
    )
    assert pq.read_table(tmp_path / "out").num_rows
