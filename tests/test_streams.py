"""Streams produce the same results regardless of micro-batch boundaries or crashes at any commit."""

from collections import Counter
from datetime import timedelta

import pytest

from stockhouse.jobs.low_stock import check_low_stock
from stockhouse.operators.joins import NARROW_ABOVE_BYTES
from stockhouse.sources.warehouse import Warehouse
from stockhouse.streaming import count_checks, keyed_state, stock_alerts, stock_levels
from stockhouse.streaming.backfill import backfill
from stockhouse.streaming.runner import read_stream
from tests.outages import PowerCutError, retry_until_done
from tests.support import day, make_df, collect_multiset, write_rows

LOG = "brz_inventory_cdc"
FACT = "fct_inventory_history"


def test_crash_between_state_read_and_update_does_not_change_alerts(
    spark, warehouse_with, monkeypatch
):
    warehouse = warehouse_with()
    publish = keyed_state._publish
    crashed_targets = set()

    def publish_then_crash_once(df, target, staging_path):
        publish(df, target, staging_path)
        if str(target) not in crashed_targets:
            crashed_targets.add(str(target))
            raise PowerCutError

    def process_batch(first_id: int, *levels: int) -> None:
        cdc_df = make_df(
            spark,
            LOG,
            [(n, "P", "W", level, day(n)) for n, level in enumerate(levels, first_id)],
        )
        retry_until_done(
            lambda: stock_alerts.ShortageMonitor(warehouse).check(cdc_df, str(first_id))
        )

    process_batch(1, 5)
    with monkeypatch.context() as patch:
        patch.setattr(keyed_state, "_publish", publish_then_crash_once)
        process_batch(2, 15, 4, 20, 3, 25)
    process_batch(7, 2)
    assert len(crashed_targets) == 2
    assert collect_multiset(
        warehouse.read("shortage_alerts"), "cdc_id", "alert_no"
    ) == Counter([(1, 1), (5, 2), (7, 3)])


def test_running_stream_counts_late_rows_and_ignores_duplicates(
    spark, warehouse_with, tmp_path
):
    warehouse = warehouse_with()
    landing_dir = tmp_path / "landing"
    redelivered_row = (1, "P", "W", 4, day(-20))
    write_rows(
        landing_dir / "a.parquet", LOG, [redelivered_row, (2, "P", "W", 30, day(3))]
    )
    write_rows(
        tmp_path / "b.parquet", LOG, [redelivered_row, (3, None, "W", None, day(-20))]
    )
    query = stock_levels.track_activity(
        warehouse, read_stream(spark, str(landing_dir), LOG), every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "b.parquet").rename(landing_dir / "b.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    hourly_activity = collect_multiset(warehouse.read("hourly_stock_activity"))
    assert hourly_activity == Counter(
        [("W", day(-20), 2, 1, 4), ("W", day(3), 1, 0, 30)]
    )


def test_small_batch_joins_only_matching_rows_of_large_product_dimension(
    spark, warehouse_with
):
    tables = {
        FACT: [(key, 1, 5, True, day(2), None) for key in (7, None)],
        "dim_products_history": [
            {"pk_id": key, "product_name": f"Pen {key}"} for key in range(100_000)
        ],
        "dim_warehouses": [{"warehouse_id_pk": 1, "warehouse_name": "North"}],
    }
    session = spark.newSession()
    session.conf.set(NARROW_ABOVE_BYTES, 0)
    warehouse = Warehouse.temporary(session, warehouse_with(**tables).source_dir)
    enriched_df = stock_alerts.get_low_stock_by_minute(*map(warehouse.read, tables))
    assert collect_multiset(enriched_df, "product_name") == Counter(
        [("Pen 7",), (None,)]
    )
    assert not [file for file in enriched_df.inputFiles() if "dim_products" in file]


def test_alert_stream_reuses_stateful_query_and_deduplicates_against_other_jobs(
    spark, warehouse_with, tmp_path
):
    warehouse = warehouse_with(
        fct_inventory_history=[(2, 1, 5, True, day(1), None)],
        dim_products_history=[
            {"pk_id": key, "product_name": f"Pen {key}"} for key in range(4)
        ],
        dim_warehouses=[{"warehouse_id_pk": 1, "warehouse_name": "North"}],
        alert_history=[("Pen 0", "North", 1, day(0))],
    )
    (landing_dir := tmp_path / "landing").mkdir()
    dedup = stock_alerts.AlertDeduplicator(warehouse)
    query = dedup.follow(
        "alerts",
        read_stream(spark, str(landing_dir), FACT),
        dedup.check,
        every="200 milliseconds",
    )

    def process_batch(day_number: int, num_keys: int) -> list:
        write_rows(
            tmp_path / "draft",
            FACT,
            [(key, 1, 5, True, day(day_number), None) for key in range(num_keys)],
        )
        (tmp_path / "draft").rename(landing_dir / f"{day_number}.parquet")
        query.processAllAvailable()
        return list(dedup._running.values())

    try:
        (stateful_query,) = process_batch(1, num_keys=2)
        check_low_stock(warehouse, day(2))
        assert (
            process_batch(3, num_keys=4) == [stateful_query] and stateful_query.isActive
        )
    finally:
        query.stop()
    assert not stateful_query.isActive
    alerts = collect_multiset(
        warehouse.read("alert_history").selectExpr("product_name", "day(alerted_at)")
    )
    assert alerts == Counter([("Pen 0", 31), ("Pen 1", 1), ("Pen 2", 2), ("Pen 3", 3)])


def test_stock_count_stays_pending_while_cdc_stream_lags(spark, warehouse_with):
    warehouse = warehouse_with()
    hour = timedelta(hours=1)
    batches = [
        (
            [day(2), day(5)],
            [(1, day(2) - hour - timedelta(microseconds=1)), (2, day(2) - hour)],
        ),
        ([day(5)], [(3, day(2))]),
        ([], [(3, day(2)), (4, day(2)), (5, day(3))]),
    ]
    output_row_counts = []
    for batch_id, (check_times, changes) in enumerate(batches):
        counts_df = make_df(
            spark,
            "stg_inventory",
            [("P", "W", None, 7, time, None) for time in check_times],
        )
        cdc_df = make_df(
            spark, LOG, [(cdc_id, "P", "W", 5, time) for cdc_id, time in changes]
        )
        count_checks.settle_increment(
            warehouse, count_checks.to_backlog_events(counts_df, cdc_df), str(batch_id)
        )
        output_row_counts.append(warehouse.read("count_checks").count())
    count_checks.flush_pending_counts(warehouse)
    assert output_row_counts == [0, 0, 3]
    matches = collect_multiset(
        warehouse.read("count_checks"), "last_stock_check", "cdc_id"
    )
    assert matches == Counter([(day(2), 2), (day(2), 3), (day(2), 4), (day(5), None)])


def test_count_is_finalized_without_later_count_and_buffered_changes_are_not_rewritten(
    spark, warehouse_with
):
    warehouse = warehouse_with()
    for batch_id in range(3):
        counts_df = make_df(
            spark,
            "stg_inventory",
            [] if batch_id else [("P", "W", None, 7, day(1.5), None)],
        )
        cdc_df = make_df(
            spark,
            LOG,
            [
                (10 * batch_id + n, "P", "W", 5, day(1.5 + batch_id + n / 100))
                for n in range(10)
            ],
        )
        count_checks.settle_increment(
            warehouse, count_checks.to_backlog_events(counts_df, cdc_df), str(batch_id)
        )
        assert collect_multiset(warehouse.read("count_checks"), "cdc_id") == {(0,): 1}
        assert (
            warehouse.table("recent_changes").report(str(batch_id))["rows_written"]
            == 10
        )
