"""Tests for loading feed files into staging and the SCD Type 2 product and warehouse dimensions."""

from collections import Counter
from itertools import groupby

import pytest

from stockhouse.dimensions import PRODUCT, WAREHOUSE
from stockhouse.jobs.versioning import changed_warehouses, build_new_product_versions
from stockhouse.schemas import OPEN_END_DATE
from tests.support import day, deliver, make_df, collect_multiset

PEN_VERSION = (5, "P", "Pen", "Office", "Acme", 10, day(1), None, True)
HEADER = "product_id,product_name,base_price,update_at\n"


def test_only_name_or_price_change_creates_product_version(spark):
    existing_ids = ["same", "rebranded", "repriced", "fraction", "twice", "absent"]
    history_df = make_df(
        spark,
        PRODUCT.table,
        [(key, product, *PEN_VERSION[2:]) for key, product in enumerate(existing_ids)],
    )
    incoming_rows = [
        ("same", "Acme", 10.0),
        ("rebranded", "Other", 10.0),
        ("repriced", "Other", 12.0),
        ("fraction", "Acme", 10.75),
        ("twice", "Acme", 11.0),
        ("twice", "Acme", 12.0),
        (None, "Acme", 1.0),
    ]
    staging_df = make_df(
        spark,
        "stg_products",
        [(key, "Pen", None, brand, price, None) for key, brand, price in incoming_rows],
    )
    result_df = PRODUCT.advance(
        history_df, build_new_product_versions(staging_df, history_df), day(9)
    )
    assert collect_multiset(
        result_df, "product_id", "brand", "base_price", "end_date", "action"
    ) == Counter(
        [
            (product, "Acme", 10, None, "kept")
            for product in ("same", "rebranded", "absent")
        ]
        + [
            (product, "Acme", 10, day(9), "closed")
            for product in ("repriced", "fraction", "twice")
        ]
        + [
            (product, brand, int(price), None, "inserted")
            for product, brand, price in incoming_rows[2:6]
        ]
    )


def test_each_distinct_changed_name_creates_warehouse_version(spark):
    existing_rows = [
        ("W1", "North"),
        ("W2", "South"),
        ("W4", "West"),
        ("W5", "A"),
        ("W7", None),
    ]
    history_df = make_df(
        spark,
        WAREHOUSE.table,
        [
            (key, *row, day(1), OPEN_END_DATE, True)
            for key, row in enumerate(existing_rows)
        ],
    )
    new_versions = [
        ("W2", "Coast"),
        ("W3", "East"),
        ("W5", "B"),
        ("W6", "A"),
        ("W6", "B"),
        ("W7", None),
    ]
    incoming_rows = [
        ("W1", "North"),
        (None, "Ghost"),
        ("W5", "A"),
        *new_versions,
        *new_versions,
    ]
    staging_df = make_df(
        spark, "warehouse_id string, warehouse_name string", incoming_rows
    )
    assert collect_multiset(changed_warehouses(staging_df, history_df)) == Counter(
        new_versions
    )


def _expected_new_products(records: list[dict], current_rows: list[dict]):
    if any(record["base_price"] is None for record in records):
        return
    for record in records:
        versions = [
            row for row in current_rows if row["product_id"] == record["product_id"]
        ]
        versions.sort(
            key=lambda row: (
                row["start_date"],
                row["product_name"] is not None,
                row["product_name"],
                row["base_price"],
            )
        )
        if record["product_id"] and not (
            versions
            and all(
                versions[0][column] == record[column]
                for column in ("product_name", "base_price")
            )
        ):
            yield record | {"base_price": int(record["base_price"]), "end_date": None}


def _expected_new_warehouses(records: list[dict], current_rows: list[dict]):
    for key, name in {
        (record["warehouse_id"], record["warehouse_name"]) for record in records
    }:
        for old_name in [
            row["warehouse_name"] for row in current_rows if row["warehouse_id"] == key
        ] or [None]:
            if key and (name is None or name != old_name):
                yield {
                    "warehouse_id": key,
                    "warehouse_name": name,
                    "end_date": OPEN_END_DATE,
                }


def _collect_with_end_timestamp(df) -> Counter:
    return collect_multiset(
        df.withColumn("end_date", df["end_date"].cast("timestamp_ntz"))
    )
