"""Test stock levels as of each product visit, computed in one sorted pass over the change log."""

from collections import Counter

import pytest

from stockhouse.analytics.shoppers import demand_by_availability, visits_with_stock
from tests.support import day, make_df, collect_multiset, corrupt_data_pages

LOG = "brz_inventory_cdc"
SEARCHES = "product_searches"


def test_change_log_is_materialized_once_with_only_timestamps_relevant_to_visits(
    spark, warehouse_with, tmp_path
):
    changes = [(n, "P", "WX"[n % 2], n, day(n // 2)) for n in range(60)]
    warehouse = warehouse_with(
        **{LOG: changes, SEARCHES: [(1, day(20), None, "P"), (2, day(22), None, "P")]}
    )
    visits_df = visits_with_stock(warehouse.read(SEARCHES), warehouse.read(LOG))
    corrupt_data_pages(tmp_path / "source")
    assert collect_multiset(visits_df, "moment", "stock") == Counter(
        [(day(20), 40 + 41), (day(22), 44 + 45)]
    )
    assert spark.read.parquet(*visits_df.inputFiles()).count() == 3


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_handles_nulls_duplicates_and_changes_outside_visit_range(session, request):
    spark = request.getfixturevalue(session)
    changes = [
        (1, "P", "W", 4, None),
        (2, "P", "W", 30, day(1)),
        *[(3, "P", "X", 7, day(2))] * 2,
        (4, "P", "W", -5, day(4)),
        (5, "P", "X", 99, day(5)),
        (6, "P", None, 50, day(1)),
        (7, "P", "X", None, day(3)),
        (8, None, "W", 50, day(1)),
        (9, "late", "W", 8, day(9)),
        (10, "undated", "W", 0, None),
        (11, "undated", "W", 6, day(1)),
        (12, "unseen", "W", 1, day(1)),
    ]
    visits = [(None, "P"), *[(day(3), "P")] * 2, (day(4), "P"), (None, "undated")]
    visits += [(day(3), product) for product in ("late", "unlogged", None)]
    searches_df = make_df(
        spark,
        SEARCHES,
        [(n, time, None, product) for n, (time, product) in enumerate(visits)],
    )
    assert collect_multiset(
        visits_with_stock(searches_df, make_df(spark, LOG, changes))
    ) == Counter(
        [
            ("P", None, 1, 4),
            ("P", day(3), 2, 37),
            ("P", day(4), 1, 7),
            ("undated", None, 1, 0),
            ("late", day(3), 1, None),
            ("unlogged", day(3), 1, None),
        ]
    )


def test_empty_tables(spark):
    changes_df = make_df(spark, LOG, [(1, "P", "W", 4, day(1))])
    searches_df = make_df(spark, SEARCHES, [(1, day(2), None, "P")])
    assert demand_by_availability(make_df(spark, SEARCHES, []), changes_df).isEmpty()
    assert collect_multiset(
        demand_by_availability(searches_df, make_df(spark, LOG, [])), "unknown_visits"
    ) == {(1,): 1}
