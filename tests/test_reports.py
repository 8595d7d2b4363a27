"""Test reports on small datasets with hand-computed expected results."""

from collections import Counter

from stockhouse.plans.quality.queries import change_log_health
from stockhouse.plans.reconciliation.queries import discrepancy_causes
from stockhouse.plans.stock.queries import idle_stock, overdue_stock_counts
from stockhouse.plans.upkeep.queries import remap_fact_keys
from stockhouse.schemas import OPEN_END_DATE
from tests.support import day, collect_multiset


def _make_priced_products(prices: dict[str, int]) -> list:
    return [
        (key, name, name, None, None, prices[name], day(-99), None, True)
        for key, name in enumerate(prices)
    ]


def _log(levels: dict[str, dict[float, int]]) -> list:
    changes = [
        (product, "W", level, day(day_num))
        for product in levels
        for day_num, level in levels[product].items()
    ]
    return [(cdc_id, *change) for cdc_id, change in enumerate(changes)]


def test_discrepancy_needs_review_only_if_not_older_than_change_log(warehouse_with):
    products = ["agreed", "old count", "miscounted", "misbooked"]
    counts = {"agreed": (7, 11), "old count": (9, 9), "miscounted": (9, 10)}
    warehouse = warehouse_with(
        dim_products_history=_make_priced_products(dict.fromkeys(products, 1)),
        dim_warehouses=[(1, "W", "North", day(-99), OPEN_END_DATE, True)],
        brz_inventory_cdc=_log(dict.fromkeys(products, {2: 50, 10: 7})),
        stg_inventory=[
            (product, "W", "North", level, day(day_num), day(day_num))
            for product, (level, day_num) in counts.items()
        ],
        fct_inventory_history=[
            (key, 1, level, True, day(day_num), None)
            for key, (level, day_num) in enumerate([(7, 10), (7, 10), (50, 2), (8, 12)])
        ],
    )
    causes_df = discrepancy_causes(warehouse.spark, warehouse.source_dir)
    assert collect_multiset(
        causes_df, "product_id", "count_cause", "fact_cause", "needs_review"
    ) == Counter(
        [
            ("old count", "outdated", "agrees", False),
            ("miscounted", "conflicting", "outdated", True),
            ("misbooked", "missing", "conflicting", True),
        ]
    )


def test_duplicate_invalid_and_late_changes_are_counted_by_event_date(warehouse_with):
    duplicate_row = (2, "P", "W", 5, day(2.5))
    changes = [
        (1, "P", "W", 5, day(1)),
        *[duplicate_row] * 3,
        (3, None, "W", 5, day(1.5)),
        (4, "P", "W", None, day(2.5)),
    ]
    warehouse = warehouse_with(brz_inventory_cdc=changes)
    assert collect_multiset(
        change_log_health(warehouse.spark, warehouse.source_dir)
    ) == Counter([(day(1).date(), 2, 0, 1, 1, 86_400), (day(2).date(), 4, 2, 1, 0, 0)])


def test_high_value_products_are_due_for_stock_count_sooner(warehouse_with):
    counted_at = {"dear": day(17), "middling": day(17), "cheap": day(-29)}
    warehouse = warehouse_with(
        dim_products_history=_make_priced_products(
            {"dear": 85, "middling": 11, "cheap": 4}
        ),
        brz_inventory_cdc=_log(
            dict.fromkeys([*counted_at, "never counted"], {1: 30, 2: 20})
        ),
        stg_inventory=[
            (product, "W", "North", 20, time, time)
            for product, time in counted_at.items()
        ],
    )
    assert collect_multiset(
        overdue_stock_counts(warehouse.spark, warehouse.source_dir),
        "product_id",
        "abc_class",
        "due_at",
    ) == Counter(
        [("dear", "A", day(31)), ("cheap", "C", day(31)), ("never counted", "C", None)]
    )


def test_stock_is_idle_after_four_weeks_on_hand_without_outflow(warehouse_with):
    levels = {
        "untouched": {1: 9, 3: 5},
        "only refilled": {1: 5, 20: 8},
        "issued": {1: 9, 4: 8},
        "new": {5: 9},
        "sold out": {1: 0},
    }
    warehouse = warehouse_with(
        dim_products_history=_make_priced_products(dict.fromkeys(levels, 10)),
        brz_inventory_cdc=_log(levels),
    )
    assert collect_multiset(
        idle_stock(warehouse.spark, warehouse.source_dir)
    ) == Counter([("untouched", "W", 5, 0, 50), ("only refilled", "W", 8, 3, 80)])


def test_fact_keys_are_remapped_when_repair_drops_a_version(warehouse_with):
    warehouse = warehouse_with(
        dim_products_history=[
            (key, "P", "Pen", None, None, 1, day(start), None, True)
            for key, start in ((1, 1), (2, 1), (3, 5))
        ],
        fct_inventory_history=[
            (key, 1, level, level > 10, day(2), None)
            for key, level in ((1, 10), (1, 11), (3, 12), (9, 13))
        ],
    )
    remapped_df = remap_fact_keys(warehouse.spark, warehouse.source_dir)
    assert collect_multiset(
        remapped_df, "stock_level", "fk_product_id", "dropped_pk_id"
    ) == Counter([(10, 2, 1), (11, 2, 1), (12, 3, None), (13, 9, None)])
