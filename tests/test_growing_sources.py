"""Tests that rows appended upstream after a maintenance run reach every subsequent job exactly once."""

from collections import Counter
from pathlib import Path

import pytest

from stockhouse.jobs import stock_upkeep
from stockhouse.jobs.low_stock import check_low_stock
from stockhouse.plans.statements import load_sql
from stockhouse.plans.upkeep.queries import FIRST_RUN_DATE, warehouse_upkeep_job
from stockhouse.schemas import OPEN_END_DATE
from stockhouse.sources.outbox import Outbox
from stockhouse.sources.sections import CURRENT
from stockhouse.sources.seeds import SourceChangedError
from stockhouse.sources.warehouse import Warehouse
from tests.outages import FlakyWarehouse, PowerCutError, retry_until_done
from tests.support import (
    assert_same_table,
    day,
    connect_duckdb,
    make_df,
    collect_multiset,
    corrupt_data_pages,
    write_rows,
)

LOG = "brz_inventory_cdc"
FACT = "fct_inventory_history"


def _write_source_file(
    warehouse: Warehouse, table: str, file_stem: str, rows: list
) -> None:
    write_rows(
        Path(warehouse.source_dir, f"{table}.parquet", f"{file_stem}.parquet"),
        table,
        rows,
    )


def _make_seeded_warehouse(spark, base_dir: Path, warehouse_cls=Warehouse) -> Warehouse:
    warehouse = warehouse_cls(
        spark, str(base_dir / "warehouse"), str(base_dir / "the source")
    )
    products = [
        (key, name, name, None, None, 1, day(0), None, True)
        for key, name in enumerate(["Pen", "Ink"])
    ]
    _write_source_file(warehouse, "dim_products_history", "first", products)
    _write_source_file(
        warehouse,
        "dim_warehouses",
        "first",
        [(1, "W", "North", day(0), OPEN_END_DATE, True)],
    )
    _write_source_file(warehouse, FACT, "first", [(0, 1, 50, True, day(1), None)])
    _write_source_file(
        warehouse,
        LOG,
        "first",
        [
            (1, "Pen", "W", 50, day(1)),
            (2, "Pen", "W", 40, day(2)),
            (3, None, "W", 1, day(2)),
        ],
    )
    return warehouse


@pytest.mark.parametrize(
    "job", ["repoint_keys", "merge_changes", "remap_dropped_keys", "rebuild_fact"]
)
def test_new_fact_file_triggers_alert_after_rewrite(
    job, spark, tmp_path_factory, side_by_side, request
):
    base_dir = tmp_path_factory.mktemp("rewrites")

    def run_scenario(job: str) -> tuple:
        warehouse = _make_seeded_warehouse(spark, base_dir / job)
        getattr(stock_upkeep, job)(warehouse, "run")
        count_before = warehouse.read(FACT).count()
        _write_source_file(warehouse, FACT, "second", [(1, 1, 3, True, day(3), None)])
        return (
            collect_multiset(check_low_stock(warehouse, day(4)), "product_name"),
            warehouse.read(FACT).count() - count_before,
        )

    assert side_by_side(request, run_scenario) == ({("Ink",): 1}, 1)


def test_cdc_rows_arriving_during_outage_are_not_lost_or_duplicated(spark, tmp_path):
    warehouse = _make_seeded_warehouse(spark, tmp_path, FlakyWarehouse)
    with pytest.raises(PowerCutError):
        stock_upkeep.run_nightly_upkeep(warehouse, day(9), "first night")
    _write_source_file(
        warehouse,
        LOG,
        "second",
        [(4, "Ink", "W", 7, day(3)), (5, "Ink", "W", None, day(3))],
    )
    report = retry_until_done(
        lambda: stock_upkeep.run_nightly_upkeep(warehouse, day(9), "first night")
    )
    assert report == {
        LOG: {"rows_before": 3, "rows_after": 3},
        FACT: {"rows_before": 1, "rows_after": 3},
    }

    retry_until_done(
        lambda: stock_upkeep.compact_log(warehouse, day(9), "second night")
    )
    assert collect_multiset(warehouse.read(LOG), "cdc_id") == Counter([(2,), (4,)])
    assert collect_multiset(warehouse.read("rejected_changes"), "cdc_id") == Counter(
        [(3,), (5,)]
    )

    _write_source_file(warehouse, LOG, "first", [])
    with pytest.raises(SourceChangedError):
        warehouse.read(LOG)


def test_source_file_can_be_deleted_after_all_its_rows_are_rewritten(spark, tmp_path):
    warehouse = _make_seeded_warehouse(spark, tmp_path)
    warehouse.table(LOG).compact("tidy")
    _write_source_file(warehouse, LOG, "second", [(4, "Ink", "W", 7, day(3))])
    Path(warehouse.source_dir, f"{LOG}.parquet", "first.parquet").unlink()
    warehouse.table(LOG).compact("tidy again")
    assert collect_multiset(warehouse.read(LOG), "cdc_id") == Counter(
        [(1,), (2,), (3,), (4,)]
    )


def test_interrupted_maintenance_resumes_after_log_compaction(spark, tmp_path):
    warehouse = _make_seeded_warehouse(spark, tmp_path, FlakyWarehouse)
    with pytest.raises(PowerCutError):
        stock_upkeep.run_nightly_upkeep(warehouse, day(9), "night")
    warehouse.table(LOG).compact("tidy")
    report = retry_until_done(
        lambda: stock_upkeep.run_nightly_upkeep(warehouse, day(9), "night")
    )
    assert report == {
        LOG: {"rows_before": 3, "rows_after": 1},
        FACT: {"rows_before": 1, "rows_after": 2},
    }
    assert collect_multiset(warehouse.read("rejected_changes"), "cdc_id") == {(3,): 1}


def test_maintenance_does_not_rescan_output_to_count_rows(spark, tmp_path, monkeypatch):
    warehouse = _make_seeded_warehouse(spark, tmp_path)
    dataframe_cls = type(spark.range(0))
    counted_files = []
    original_count = dataframe_cls.count
    monkeypatch.setattr(
        dataframe_cls,
        "count",
        lambda df: counted_files.extend(df.inputFiles()) or original_count(df),
    )
    reports = [
        stock_upkeep.run_nightly_upkeep(warehouse, day(9), run_id)
        for run_id in ("first", "second")
    ]
    assert reports[1] == {
        LOG: {"rows_before": 1, "rows_after": 1},
        FACT: {"rows_before": 2, "rows_after": 2},
    }
    assert not [
        file
        for file in counted_files
        if f"/warehouse/{LOG}/" in file or "=current/" in file
    ]


def test_stored_count_tracks_appends_partial_rewrites_and_new_files(spark, tmp_path):
    warehouse = _make_seeded_warehouse(spark, tmp_path)
    edge_case_rows = [
        (None, None, None, None, None, None),
        *[(1, 1, 3, True, day(3), None)] * 2,
    ]
    steps = [
        lambda fact: fact.append(make_df(spark, FACT, edge_case_rows), "append"),
        lambda fact: fact.rewrite(
            make_df(spark, FACT, edge_case_rows), "replace", [CURRENT]
        ),
        lambda fact: _write_source_file(warehouse, FACT, "second", edge_case_rows),
        lambda fact: fact.append(make_df(spark, FACT, edge_case_rows), "append again"),
        lambda fact: fact.rewrite(make_df(spark, FACT, []), "clear", [CURRENT]),
        lambda fact: fact.compact("tidy"),
    ]
    for step, expected_count in zip(steps, [4, 4, 7, 10, 4, 4], strict=True):
        step(warehouse.table(FACT))
        assert (
            warehouse.table(FACT).count_stored()
            == warehouse.read(FACT).count()
            == expected_count
        )
    assert warehouse.table("rejected_changes").count_stored() == 0


def test_merge_resolves_fact_keys_once_and_keeps_unmatched_rows(spark, tmp_path):
    warehouse = _make_seeded_warehouse(spark, tmp_path)
    _write_source_file(
        warehouse,
        FACT,
        "second",
        [(key, 1, 50, True, day(1), None) for key in (0, 99, None)],
    )
    merged_df = stock_upkeep.apply_latest_changes(
        *map(warehouse.read, [FACT, LOG, "dim_products_history", "dim_warehouses"])
    )
    corrupt_data_pages(Path(warehouse.source_dir))
    expected_actions = {
        (0, "closed"): 2,
        (0, "inserted"): 1,
        (99, "kept"): 1,
        (None, "kept"): 1,
    }
    assert collect_multiset(merged_df, "fk_product_id", "action") == expected_actions


def test_message_file_arriving_after_outbox_drain_is_sent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path / "source"))
    for name in ("first", "second"):
        # The messages are synthetic test data.
        _write_source_file(warehouse, "outbox", name, [(name, "desk", "hello", "{}")])
        assert Outbox(warehouse).deliver(lambda *_: (200, ""))["sent"] == 1
    assert Outbox(warehouse).pending().isEmpty()


def test_two_nightly_runs_match_sequential_reference_queries(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    connection = connect_duckdb(data_dir)
    for table in (LOG, FACT):
        connection.execute(
            f"ALTER VIEW {table} RENAME TO all_{table}; CREATE TABLE {table} AS FROM all_{table} LIMIT 0"
        )
    for predicate in ("IS TRUE", "IS NOT TRUE"):
        for table, time_col in ((LOG, "changed_at"), (FACT, "start_date")):
            connection.execute(
                f"INSERT INTO {table} BY NAME FROM all_{table} WHERE ({time_col} < '{FIRST_RUN_DATE}') {predicate}"
            )
        connection.execute(f"""
            CREATE OR REPLACE TABLE {LOG} AS SELECT * EXCLUDE (reason) FROM ({load_sql("compact_change_log")});
            CREATE OR REPLACE TABLE {FACT} AS SELECT * EXCLUDE (action) FROM ({load_sql("merge_changes_into_fact")});
            CREATE OR REPLACE TABLE moves AS SELECT DISTINCT COLUMNS('_key') FROM ({load_sql("repoint_fact_keys")});
            UPDATE {FACT} SET fk_product_id = new_product_key, fk_warehouse_id = new_warehouse_key FROM moves
            WHERE is_current AND fk_product_id IS NOT DISTINCT FROM old_product_key
                AND fk_warehouse_id IS NOT DISTINCT FROM old_warehouse_key
        """)
    assert_same_table(
        warehouse_upkeep_job(spark, data_dir).toArrow(),
        connection.table(FACT).to_arrow_table(),
    )
