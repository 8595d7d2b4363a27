"""Incremental I/O scales with the number of changed rows, not the table size, and a no-op batch writes nothing."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockhouse.dimensions import PRODUCT
from stockhouse.sources.feeds import parse
from stockhouse.sources.footers import read_max_from_footers, get_max_key
from stockhouse.sources.warehouse import Warehouse
from stockhouse.streaming.catalog import STREAMS
from stockhouse.streaming.profiles import ProfileLoader
from stockhouse.streaming.stock_alerts import ShortageMonitor
from tests.support import (
    day,
    deliver,
    get_executed_plan,
    make_df,
    collect_multiset,
    corrupt_data_pages,
    write_rows,
)

KEYS, CHANGED = 1600, 100
FACT_TABLE = "fct_inventory_history"
HEADER = "product_id,product_name,update_at"


def _make_cdc_rows(key: int, at: int) -> list:
    return [
        (2 * (at * KEYS + key) + step, str(key), "W", level, day(at))
        for step, level in enumerate([50, 5])
    ]


# Stream name -> (target table, function that builds the rows for a key and day, no-op row).
CASES = {
    "user-history": (
        "dim_user_history",
        lambda key, at: [{"user_id": key, "upload_date": day(at)}] * (3 - at),
        {"upload_date": day(9)},
    ),
    "stock-alerts": (
        "alert_history",
        lambda key, at: [
            (key, warehouse_key, 5, True, day(at), None) for warehouse_key in range(at)
        ],
        {"stock_level": 50},
    ),
    "shortage-alerts": ("shortage_alerts", _make_cdc_rows, (0, None, "W", 5, day(9))),
    "failure-alerts": (
        "failure_alerts",
        lambda key, at: [
            (f"{n}/{key}", "load", "FAILURE", "", day(at)) for n in range(at)
        ],
        {"status": "SUCCESS"},
    ),
}


def _run_micro_batch(
    warehouse: Warehouse, name: str, landing_dir: Path, batch_id: int, rows: list
) -> None:
    (source,) = STREAMS[name].orders
    write_rows(landing_dir / source / f"{batch_id}.parquet", source, rows)
    STREAMS[name].follow(warehouse, str(landing_dir)).awaitTermination()


@pytest.mark.parametrize("name", CASES)
def test_micro_batch_writes_only_changed_keys_without_reading_history(
    name, spark, tmp_path_factory, side_by_side, request
):
    root = tmp_path_factory.mktemp("increments")
    write_rows(
        root / f"{PRODUCT.table}.parquet",
        PRODUCT.table,
        [{"pk_id": key, "product_name": str(key)} for key in range(KEYS)],
    )
    write_rows(
        root / "dim_warehouses.parquet",
        "dim_warehouses",
        [{"warehouse_id_pk": n, "warehouse_name": str(n)} for n in (0, 1)],
    )

    def measure_rows_written(name: str) -> list[int]:
        (table, make_rows, noop_row), landing_dir = CASES[name], root / name / "landing"
        warehouse = Warehouse(spark, str(root / name), str(root), writer="test")
        _run_micro_batch(
            warehouse,
            name,
            landing_dir,
            1,
            [row for key in range(KEYS) for row in make_rows(key, 1)],
        )
        for output_table in (table, "outbox"):
            corrupt_data_pages(root / name / output_table)
        _run_micro_batch(
            warehouse,
            name,
            landing_dir,
            2,
            [
                row
                for key in range(0, KEYS, KEYS // CHANGED)
                for row in make_rows(key, 2)
            ],
        )
        _run_micro_batch(warehouse, name, landing_dir, 3, [noop_row])
        return [
            report["rows_written"]
            for report in warehouse.table(table).reports_by("test", since=0)
        ]

    assert side_by_side(request, measure_rows_written) == [KEYS, CHANGED]


def test_changed_user_updates_one_state_row_without_affecting_adjacent_ids(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    user_ids = [-(2**63), *range(-KEYS // 2, KEYS // 2 - 2), 2**63 - 1]
    loader = ProfileLoader(warehouse)
    changed_ids = user_ids[:: KEYS // CHANGED]
    for batch_id, batch_user_ids in enumerate([user_ids, changed_ids], start=1):
        uploads = [
            {"user_id": user_id, "upload_date": day(batch_id)}
            for user_id in batch_user_ids
        ]
        loader.load_increment(make_df(spark, "stg_userprofile", uploads), str(batch_id))

    (query,) = loader._running.values()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == CHANGED
    current_versions = collect_multiset(
        warehouse.read("dim_user_history").filter("is_current"), "user_id", "start_date"
    )
    assert current_versions == Counter(
        (user_id, day(1 + (user_id in changed_ids))) for user_id in user_ids
    )


def _state_updates(query) -> list[tuple[str, int]]:
    """Return (state operator name, rows updated) per non-empty batch. Built-in aggregations use ``stateStoreSave``."""
    operators = [
        progress.stateOperators[0]
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    return [(operator.operatorName, operator.numRowsUpdated) for operator in operators]


def test_shortage_monitor_updates_state_with_builtin_aggregation(spark, tmp_path):
    monitor = ShortageMonitor(warehouse := Warehouse(spark, str(tmp_path)))
    still_low_rows = [_make_cdc_rows(key, 2)[1] for key in range(CHANGED, 2 * CHANGED)]
    for batch_id, (num_keys, extra_rows) in enumerate(
        [(KEYS, []), (CHANGED, still_low_rows)], start=1
    ):
        changes = [
            row for key in range(num_keys) for row in _make_cdc_rows(key, batch_id)
        ]
        monitor.check(
            make_df(spark, "brz_inventory_cdc", changes + extra_rows), str(batch_id)
        )

    assert _state_updates(*monitor._running.values()) == [
        ("stateStoreSave", 2 * CHANGED),
        ("stateStoreSave", CHANGED),
    ]
    assert collect_multiset(warehouse.read("shortage_alerts"), "alert_no") == {
        (1,): KEYS,
        (2,): CHANGED,
    }


def test_current_stock_upserts_only_the_changed_pair(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), writer="test")
    initial_rows = [row for key in range(KEYS) for row in _make_cdc_rows(key, 1)]
    for batch_id, rows in enumerate(
        [initial_rows, _make_cdc_rows(7, 2), [(0, None, "W", 5, day(9))]]
    ):
        _run_micro_batch(
            warehouse, "current-stock", tmp_path / "landing", batch_id, rows
        )
    reports = warehouse.table("current_stock").reports_by("test", since=0)
    assert [
        (report["pairs_upserted"], report["rows_written"]) for report in reports
    ] == [(KEYS, 0), (1, 0)]
    assert collect_multiset(warehouse.read("current_stock"), "changed_at") == {
        (day(1),): KEYS - 1,
        (day(2),): 1,
    }


def _shuffled_scans(plan: str) -> dict[str, bool]:
    """Map each FileScan in the plan to whether it has an Exchange ancestor."""
    scans, ancestors = {}, {}
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = {
            level: node for level, node in ancestors.items() if level < depth
        } | {depth: line}
        if "FileScan" in line:
            scans[line] = any("Exchange" in node for node in ancestors.values())
    return scans


def test_get_max_key_handles_placeholders_and_missing_statistics(spark, tmp_path):
    def write_keys(name: str, *keys, **options) -> str:
        pq.write_table(
            pa.table({"key": pa.array(keys, pa.int64())}), tmp_path / name, **options
        )
        return str(tmp_path / name)

    base_file = write_keys("plain", 3, 8)
    assert "PushedAggregation: [MAX(key)]" in get_executed_plan(
        read_max_from_footers(spark, [base_file], "key")
    )
    edge_cases = [
        write_keys("empty"),
        write_keys("null", None),
        write_keys("placeholder", 9, 2**62),
        write_keys("bare", 10, write_statistics=False),
    ]
    assert [
        get_max_key(spark, [base_file, path], "key", at_least=5, below=100)
        for path in edge_cases
    ] == [8, 8, 9, 10]
    assert (
        get_max_key(spark, [base_file], "key", at_least=20)
        == get_max_key(spark, [], "key", at_least=20)
        == 20
    )
