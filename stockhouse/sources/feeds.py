"""CSV feed schemas and parsing of raw records into typed rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse.functions.cells import (
    COUNT,
    MISSING_TOKENS,
    PRICE,
    TEXT,
    TIME,
    CellType,
    cell_text,
    split_cells,
)
from stockhouse.functions.columns import (
    alias_columns,
    all_not_null,
    with_columns_evaluated_once,
)
from stockhouse.functions.run_keys import delivery_run_key

LOAD = "load"
STAGE_ONLY = "stage_only"
REFUSE = "refuse"
STALE = "stale"


@dataclass(frozen=True)
class Feed:
    """A file that an upstream system repeatedly overwrites. Each version of the file is one *delivery*."""

    name: str
    staging: str
    columns: Mapping[str, CellType]
    keys: tuple[str, ...]
    insert_only: tuple[str, ...] = ()
    needed_for_history: tuple[str, ...] = ()
    missing_tokens: tuple[str, ...] = MISSING_TOKENS

    @property
    def file_name(self) -> str:
        return f"{self.staging}.csv"

    @property
    def archive(self) -> str:
        """The table that holds the raw records of past deliveries."""
        return f"{self.name}_feed"

    @property
    def run_key_prefix(self) -> str:
        return f"{self.name}_{self.file_name}_"

    def run_key(self, modified_at: datetime, file_name: str | None = None) -> str:
        """Build a delivery's run key from its modification time and file name, which defaults to the feed's."""
        return f"{self.name}_{file_name or self.file_name}_{modified_at.replace(tzinfo=UTC).isoformat()}"

    def describe_header(self, header: str) -> dict[str, str]:
        """Return a delivery's header line with its missing and unknown columns relative to the feed schema."""
        header_columns = set(header.replace('"', "").split(",")) if header else set()
        return {
            "columns_found": header,
            "missing_columns": ",".join(sorted(self.columns.keys() - header_columns)),
            "unknown_columns": ",".join(sorted(header_columns - self.columns.keys())),
        }


PRODUCT_FEED = Feed(
    name="product",
    staging="stg_products",
    columns={
        "product_id": TEXT,
        "product_name": TEXT,
        "category": TEXT,
        "brand": TEXT,
        "base_price": PRICE,
        "update_at": TIME,
    },
    keys=("product_id", "update_at"),
    needed_for_history=("base_price",),
)
INVENTORY_FEED = Feed(
    name="inventory",
    staging="stg_inventory",
    columns={
        "product_id": TEXT,
        "warehouse_id": TEXT,
        "warehouse_name": TEXT,
        "stock_level": COUNT,
        "last_stock_check": TIME,
        "update_at": TIME,
    },
    keys=("product_id", "warehouse_id", "last_stock_check"),
    insert_only=("update_at",),
)
FEEDS = {feed.name: feed for feed in (PRODUCT_FEED, INVENTORY_FEED)}


def header_names() -> Column:
    """Split a raw record's header into an array of column names."""
    return F.split(F.replace("header", F.lit('"')), ",")


def with_parsed_cells(raw_df: DataFrame) -> DataFrame:
    """Add the header's ``names`` and the record's ``cells``. ``cells`` is null for malformed records."""
    split_df = raw_df.withColumns(
        {"names": header_names(), "cells": split_cells(F.col("line"))}
    )
    valid_cells = F.when(F.size("cells") <= F.size("names"), F.col("cells"))
    return with_columns_evaluated_once(
        split_df, {"names": F.col("names"), "cells": valid_cells}
    )


def parse(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns, resolved by header name, and a ``problem`` column with any parse error.

    ``problem`` is ``shape`` for malformed quoting or extra cells, otherwise the error for the first
    unparseable cell in schema order, otherwise null. All typed columns are null for invalid records.
    Missing columns and cells become null, unknown columns are ignored and whitespace is not trimmed.
    """
    cells = {
        name: F.get("cells", F.array_position("names", name).cast("int") - 1)
        for name in feed.columns
    }
    cells_df = with_parsed_cells(raw_df).withColumns(cells)
    text_df = with_columns_evaluated_once(
        cells_df,
        {name: cell_text(F.col(name), feed.missing_tokens) for name in feed.columns},
    )
    typed_df = with_columns_evaluated_once(
        text_df,
        {
            f"typed_{name}": cell_type.read(F.col(name))
            for name, cell_type in feed.columns.items()
        },
    )

    parse_error = F.when(F.isnull("cells"), "shape")
    for name, cell_type in feed.columns.items():
        if cell_type.problem:
            parse_error = parse_error.when(
                F.isnotnull(name) & F.isnull(f"typed_{name}"), cell_type.problem
            )
    values = {
        name: F.when(F.isnull("problem"), F.col(f"typed_{name}"))
        for name in feed.columns
    }
    return (
        typed_df.withColumn("problem", parse_error)
        .withColumns(values)
        .select(*raw_df.columns, *values, "problem")
    )


def delivery_checks(feed: Feed) -> dict[str, Column]:
    """Return aggregate expressions for the record counts and validation verdict of one parsed delivery."""
    invalid_count = F.count("problem")
    incomplete_count = F.count_if(~all_not_null(feed.needed_for_history))
    return {
        "records": F.count("*"),
        "bad_records": invalid_count,
        "null_key_records": F.count_if(
            F.col("problem").isNull() & ~all_not_null(feed.keys)
        ),
        "verdict": F.when(invalid_count > 0, REFUSE)
        .when(incomplete_count > 0, STAGE_ONLY)
        .otherwise(LOAD),
    }


def check_deliveries(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one ledger row per delivery with its run key, record counts and validation verdict."""
    checks = delivery_checks(feed)
    return (
        parsed_df.groupBy("modified_at")
        .agg(*alias_columns(checks))
        .select(
            F.lit(feed.name).alias("feed"),
            "modified_at",
            delivery_run_key(feed.run_key_prefix, F.col("modified_at")).alias(
                "run_key"
            ),
            *checks,
        )
    )
