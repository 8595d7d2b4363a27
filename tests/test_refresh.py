"""Test failure handling and idempotency of the refresh, search sync and maintenance jobs."""

from collections import Counter

import pytest

from stockhouse.jobs import history_upkeep, stock_upkeep
from stockhouse.jobs.refresh import Refresh
from stockhouse.jobs.search_sync import sync_search_index
from stockhouse.sources.warehouse import Warehouse
from tests.support import day, deliver, make_df, collect_multiset


def _make_product_version(pk_id, product_id, name="Pen", category=None, brand=None):
    return (pk_id, product_id, name, category, brand, 1, day(1), None, True)


def test_failed_job_cancels_only_downstream_jobs_and_rerun_resumes(
    warehouse_with, tmp_path
):
    warehouse = warehouse_with(fct_inventory_history=[(1, 1, 5, True, day(1), None)])
    path = deliver(
        tmp_path / "products.csv",
        "product_id,product_name,base_price\nP,Pen,free\n",
        day(7),
    )
    refresh = Refresh(warehouse, day(9), product_path=path)
    jobs = ["product_load", "search_sync", "low_stock"]

    assert refresh.run(jobs) == {
        "product_load": "FAILURE",
        "search_sync": "CANCELED",
        "low_stock": "SUCCESS",
    }
    assert "1 of 1 records bad" in warehouse.read("failure_alerts").first().message

    deliver(
        tmp_path / "products.csv",
        "product_id,product_name,base_price\nP,Pen,3\n",
        day(8),
    )
    assert refresh.run(jobs) == dict.fromkeys(jobs, "SUCCESS")
    assert collect_multiset(
        warehouse.read("run_events"), "job_name", "status"
    ) == Counter(
        [
            ("product_load", "FAILURE"),
            ("search_sync", "CANCELED"),
            *((job, "SUCCESS") for job in jobs),
        ]
    )
    assert warehouse.read("outbox").count() == 2
    assert warehouse.read("dim_products_history").first().pk_id != 1
    loaded_tables = {
        row.table_name
        for row in refresh.account().collect()
        if (row.rows_before, row.rows_after) == (0, 1)
    }
    assert loaded_tables == {
        "stg_products",
        "dim_products_history",
        "product_search_index",
        "alert_history",
    }


def test_row_count_audit_uses_initial_counts_and_excludes_other_jobs(
    spark, warehouse_with
):
    warehouse = warehouse_with(
        fct_inventory_history=[(1, 1, 5, True, day(1), None)],
        alert_history=[{"quantity": 1}] * 4,
    )
    refresh = Refresh(warehouse, day(9))
    refresh.run(["low_stock"])
    warehouse.table("alert_history").rewrite(
        make_df(spark, "alert_history", [{"quantity": 1}] * 2), "a job that loses rows"
    )
    warehouse.table("alert_history").compact("tidy")
    assert ("alert_history", 4, 1, 0, 2) in collect_multiset(refresh.account())


def test_unknown_job_raises(warehouse_with):
    with pytest.raises(ValueError, match="unknown jobs"):
        Refresh(warehouse_with(), day(9)).run(["typo"])


def test_search_sync_preserves_spaces_and_fails_on_conflicts_unless_quarantined(
    warehouse_with,
):
    versions = [
        _make_product_version(1, "full", category="Office", brand="Acme"),
        _make_product_version(2, "no brand", category="Office"),
        _make_product_version(3, "bare"),
        _make_product_version(4, "unnamed", name=None, brand="Acme"),
        _make_product_version(5, "twice"),
        _make_product_version(6, "twice"),
    ]
    warehouse = warehouse_with(dim_products_history=versions)
    assert sync_search_index(warehouse, day(8)) == {
        "ok": False,
        "rows_synced": 0,
        "conflicts": 1,
    }
    assert warehouse.table("product_search_index").version() == 0

    report = sync_search_index(warehouse, day(9), set_conflicts_aside=True)
    texts = {
        row.product_id: row.search_text
        for row in warehouse.read("product_search_index").collect()
    }
    assert texts == {
        "full": "pen acme office",
        "no brand": "pen  office",
        "bare": "pen  ",
        "unnamed": None,
    }
    assert (report["rows_synced"], report["conflicts"]) == (4, 1)
    assert collect_multiset(warehouse.read("search_conflicts")) == {
        ("twice", 2, day(8)): 1,
        ("twice", 2, day(9)): 1,
    }


def test_empty_listing_expires_no_products(spark, warehouse_with):
    warehouse = warehouse_with(dim_products_history=[_make_product_version(1, "P")])
    result_df = history_upkeep.expire_unlisted(
        warehouse, make_df(spark, "product_id string", [(None,)]), day(9)
    )
    assert collect_multiset(result_df, "is_current", "action") == {(True, "kept"): 1}


def test_repair_maps_dropped_keys_to_surviving_key(warehouse_with):
    warehouse = warehouse_with(
        dim_products_history=[
            _make_product_version(key, product) for key, product in enumerate("PPPQ")
        ]
    )
    history_upkeep.repair_products(warehouse, "run")
    assert collect_multiset(warehouse.read("product_key_map")) == Counter(
        [(0, 2), (1, 2)]
    )


def test_invalid_rows_are_quarantined(warehouse_with):
    invalid_row = (1, "P", None, 5, day(1))
    warehouse = warehouse_with(
        brz_inventory_cdc=[invalid_row],
        stg_userprofile=[{"user_id": 1, "loaded_at": day(1)}],
    )
    assert stock_upkeep.compact_log(warehouse, day(1), "run").isEmpty()
    assert history_upkeep.backfill_users(warehouse, "run").isEmpty()
    assert collect_multiset(warehouse.read("rejected_changes")) == {invalid_row: 1}
    assert collect_multiset(
        warehouse.read("rejected_profiles"), "user_id", "source"
    ) == {(1, "upload"): 1}


MAINTENANCE_JOBS = {
    "repair": (history_upkeep.repair_products, "dim_products_history"),
    "backfill": (history_upkeep.backfill_users, "dim_user_history"),
    "compact users": (history_upkeep.compact_users, "dim_user_history"),
    "merge": (stock_upkeep.merge_changes, "fct_inventory_history"),
    "repoint": (stock_upkeep.repoint_keys, "fct_inventory_history"),
    "compact log": (
        lambda warehouse, run_key: stock_upkeep.compact_log(warehouse, day(1), run_key),
        "brz_inventory_cdc",
    ),
}


@pytest.mark.parametrize("name", MAINTENANCE_JOBS)
def test_maintenance_job_updates_table_and_is_idempotent(
    name, spark, awkward_dir, side_by_side, request
):
    def collect_snapshots(name: str) -> list[Counter]:
        (job, table), warehouse = MAINTENANCE_JOBS[name], Warehouse.temporary(
            spark, awkward_dir
        )
        snapshots = [collect_multiset(warehouse.read(table))]
        for run_key in ("first", "second"):
            job(warehouse, run_key)
            snapshots.append(collect_multiset(warehouse.read(table)))
        return snapshots

    original, after_first_run, after_second_run = side_by_side(
        request, collect_snapshots
    )
    assert original != after_first_run == after_second_run
