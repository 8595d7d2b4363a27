"""Tests for low-stock alerts, the reconciliation digest and outbox message delivery."""

import io
import json
import urllib.request
from collections import Counter
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest

from stockhouse.functions.messages import MATCH, MISMATCH, MISSING_DATA
from stockhouse.jobs.low_stock import check_low_stock, send_shortage_digests
from stockhouse.jobs.reconciliation import (
    SOURCE_TABLES,
    Reconciliation,
    reconcile,
    send_digest,
)
from stockhouse.schemas import OPEN_END_DATE
from stockhouse.sources.outbox import Outbox, webhook_sender
from stockhouse.sources.warehouse import read_tables
from tests.outages import FlakyWarehouse, PowerCutError, retry_until_done
from tests.support import (
    assert_same_table,
    day,
    make_df,
    collect_multiset,
    corrupt_data_pages,
    run_reference_query,
    write_rows,
)

NORTH_WAREHOUSE_ROWS = [(1, "W", "North", day(1), OPEN_END_DATE, True)]


def _make_products(*ids_and_names):
    return [
        (key, *id_and_name, None, None, 1, day(1), None, True)
        for key, id_and_name in enumerate(ids_and_names)
    ]


def _make_fact_rows(*keys_and_levels, is_current=True):
    return [(key, 1, level, is_current, day(1), None) for key, level in keys_and_levels]


def test_low_stock_alerts_only_on_current_unalerted_rows(warehouse_with):
    warehouse = warehouse_with(
        dim_warehouses=NORTH_WAREHOUSE_ROWS,
        dim_products_history=_make_products(
            ("A", "new"), ("B", "alerted long ago"), ("C", "untimed alert")
        ),
        fct_inventory_history=[
            *_make_fact_rows(
                (0, 9), (0, -1), (0, 10), (0, None), (1, 1), (2, 1), (99, 1)
            ),
            *_make_fact_rows((0, 1), is_current=False),
        ],
        alert_history=[
            ("alerted long ago", "North", 1, day(-900)),
            ("untimed alert", "North", 1, None),
            (None, "North", 1, day(1)),
        ],
    )
    initial_alerts = collect_multiset(
        check_low_stock(warehouse, day(9)), "product_name", "stock_level"
    )
    assert initial_alerts == Counter(
        [("new", 9), ("new", -1), ("untimed alert", 1), (None, 1)]
    )
    (repeated_alert,) = check_low_stock(warehouse, day(10)).collect()
    separator = "-" * 20
    expected_lines = [
        "⚠️ ALARM: Low Stock!",
        separator,
        "📦 Product: None",
        "🏭 Warehouse: North",
        "📉 Qty: 1",
        separator,
        "",
    ]
    assert repeated_alert.message.split("\n") == expected_lines
    assert len(collect_multiset(warehouse.read("outbox"), "message_id")) == 5


def test_low_stock_check_writes_nothing_without_alerts(warehouse_with, tmp_path):
    warehouse = warehouse_with(fct_inventory_history=_make_fact_rows((0, 5)))
    assert check_low_stock(warehouse, day(9), threshold=5).isEmpty()
    assert not (tmp_path / "warehouse").exists()


def test_restart_records_queued_alerts_even_if_stock_changed(warehouse_with, tmp_path):
    warehouse = warehouse_with(
        FlakyWarehouse, fct_inventory_history=_make_fact_rows((0, 5), (0, 5))
    )
    with pytest.raises(PowerCutError):
        check_low_stock(warehouse, day(9))
    assert (
        warehouse.read("outbox").count(),
        warehouse.read("alert_history").count(),
    ) == (2, 0)
    write_rows(
        tmp_path / "source" / "fct_inventory_history.parquet",
        "fct_inventory_history",
        _make_fact_rows((0, 3)),
    )
    retry_until_done(lambda: check_low_stock(warehouse, day(9)))
    assert collect_multiset(
        warehouse.read("alert_history"), "quantity", "alerted_at"
    ) == {(5, day(9)): 2}
    assert warehouse.read("outbox").count() == 2


def test_shortage_digest_lists_lowest_stock_products_per_warehouse(warehouse_with):
    products = _make_products(("A", "a"), ("B", "b"), ("C", "c"))
    fact = _make_fact_rows((0, 4), (1, 0), (1, 7), (2, 8))
    warehouse = warehouse_with(
        dim_warehouses=NORTH_WAREHOUSE_ROWS,
        dim_products_history=products,
        fct_inventory_history=fact,
    )
    send_shortage_digests(warehouse, day(9), length=2)
    (message,) = warehouse.read("outbox").collect()
    assert (
        message.body == "Low stock in W: 3 products, 1 of them empty\n1. B: 0\n2. A: 4"
    )


def _make_stock_tables(products, staged, logged, fact):
    return {
        "dim_warehouses": NORTH_WAREHOUSE_ROWS,
        "dim_products_history": _make_products(*products),
        "stg_inventory": [
            (product, "W", "unused", level, day(1), None) for product, level in staged
        ],
        "brz_inventory_cdc": [
            (n, product, "W", level, day(n))
            for n, (product, level) in enumerate(logged)
        ],
        "fct_inventory_history": _make_fact_rows(*fact),
    }


def test_reconcile_joins_on_names(warehouse_with):
    tables = _make_stock_tables(
        products=[
            ("A", "two checks"),
            ("B", "restocked"),
            ("C", "unlogged"),
            ("D", "old"),
            ("D", "new"),
            ("D", "new"),
        ],
        staged=[("A", 9), ("A", 5), ("B", 20), ("C", 5), ("D", 5), ("unknown", 5)],
        logged=[("A", 9), ("A", 5), ("B", 5), ("B", 20), ("D", 5), ("unknown", 5)],
        fact=[(0, 5), (1, 20), (2, 7), (5, 5), (99, 5)],
    )
    result = reconcile(warehouse_with(**tables))
    assert collect_multiset(result.rows().drop("warehouse_name")) == {
        ("two checks", 9, 5, 5, MISMATCH): 1,
        ("two checks", 5, 5, 5, MATCH): 1,
        ("restocked", 20, 5, 20, MISMATCH): 1,
        ("unlogged", 5, None, 7, MISSING_DATA): 1,
        ("old", 5, 5, None, MISSING_DATA): 1,
        ("new", 5, 5, 5, MATCH): 2,
        (None, 5, None, None, MISSING_DATA): 1,
        (None, None, 5, None, MISSING_DATA): 1,
        (None, None, None, 5, MISSING_DATA): 1,
    }
    assert result.counts == {"total_count": 10, "match_count": 3, "error_count": 7}


def test_reconciliation_with_skewed_keys_matches_reference_query(spark, awkward_dir):
    result = Reconciliation.of(
        *read_tables(spark, awkward_dir, *SOURCE_TABLES), crowd=20
    )
    assert 0 < result.crowded_pairs < result.pairs.count()
    assert_same_table(
        result.rows().toArrow(),
        run_reference_query("reconcile_inventory_job", awkward_dir),
    )


@pytest.mark.parametrize("errors", [0, 10, 12])
def test_digest_shows_ten_errors_and_omitted_count(warehouse_with, errors):
    staged = [("A", level) for level in range(errors + 1)]
    warehouse = warehouse_with(
        **_make_stock_tables([("A", "")], staged, [("A", 0)], [(0, 0)])
    )
    for _ in range(2):
        send_digest(warehouse, day(9))
    bodies = [row.body for row in warehouse.read("outbox").collect()]
    assert [body.count("📦 Unknown (North)") for body in bodies] == (
        [10] if errors else []
    )
    assert any(body.endswith("Not shown: 2 more") for body in bodies) == (errors == 12)


def test_digest_avoids_join_explosion_on_skewed_key(warehouse_with):
    levels = range(100_000)
    tables = _make_stock_tables(
        [("A", "a")],
        [("A", level) for level in levels],
        [("A", 0)],
        [(0, level) for level in levels],
    )
    first_row = (
        send_digest(warehouse_with(**tables), day(9)).orderBy("position").first()
    )
    assert (first_row.total_count, first_row.match_count) == (10**10, 1)
    assert "STG: 0 | BRZ: 0 | FCT: 1" in first_row.detail


def test_outbox_retries_failed_messages_and_skips_sent_messages(spark, warehouse_with):
    outbox = Outbox(warehouse_with())
    schema = "message_id string, body string"
    special_chars = 'quote " backslash \\ break \n tab \t ก🔥'
    outbox.offer(
        make_df(spark, schema, [("a", special_chars), ("b", "unlucky")]), "first"
    )
    outbox.offer(make_df(spark, schema, [("a", "ignored"), ("c", "")]), "second")

    def flaky_sender(message_id, payload):
        if "unlucky" in payload:
            raise ConnectionError
        return 200, ""

    reports = [
        outbox.deliver(sender, connections=2)
        for sender in (flaky_sender, lambda *_: (200, ""), flaky_sender)
    ]
    assert [(report["sent"], report["failed"]) for report in reports] == [
        (2, 1),
        (1, 0),
        (0, 0),
    ]
    assert outbox.receipts.version() == 2
    assert not any("/outbox/" in file for file in outbox.pending().inputFiles())
    payload = json.loads(
        outbox.messages.read().filter("message_id = 'a'").first().payload
    )
    assert payload == {
        "to": "ops-desk",
        "messages": [{"type": "text", "text": special_chars}],
    }


def _reject_one_message(message_id: str, payload: str) -> tuple[int, str]:
    return (400, "never") if message_id == "unlucky" else (200, "")


def test_outbox_drain_reads_only_new_and_failed_messages(warehouse_with, tmp_path):
    outbox = Outbox(warehouse_with())
    for message_id in ("old", "unlucky"):
        outbox.post_text("hello", message_id)
    outbox.deliver(_reject_one_message)
    for table in ("outbox", "outbox_receipts"):
        corrupt_data_pages(tmp_path / "warehouse" / table)
    outbox.post_text("hello", "new")
    assert outbox.deliver(_reject_one_message) == {
        "rows_written": 2,
        "sent": 1,
        "failed": 1,
    }


def test_crashes_and_compaction_do_not_lose_or_resend_messages(spark, warehouse_with):
    warehouse = warehouse_with()
    outbox = Outbox(warehouse)
    flaky_outbox = Outbox(FlakyWarehouse(spark, warehouse.location))
    for message_id in ("first", "second"):
        outbox.post_text("hello", message_id)
        outbox.messages.compact(f"tidy after {message_id}")
        retry_until_done(lambda: flaky_outbox.deliver(_reject_one_message))
    assert collect_multiset(
        outbox.receipts.read(), "message_id", "drain_no"
    ) == Counter([("first", 1), ("second", 2)])


def test_webhook_sender_posts_json_with_bearer_token_and_returns_response(monkeypatch):
    http_error = HTTPError("", 429, "", {}, io.BytesIO("ช้าลง".encode()))
    monkeypatch.setattr(
        urllib.request, "urlopen", mock_urlopen := Mock(side_effect=http_error)
    )
    # The URL and token are dummy test values.
    response = webhook_sender("https://chat.invalid/push", "made-up-token")(
        "id", '{"to": "ก"}'
    )
    assert response == (429, "ช้าลง")
    (request,) = mock_urlopen.call_args.args
    assert (request.get_method(), request.data.decode()) == ("POST", '{"to": "ก"}')
    assert request.get_header("Authorization") == "Bearer made-up-token"
