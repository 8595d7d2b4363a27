"""Queries that run the feed loads on archived deliveries."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from stockhouse.jobs.refresh import Refresh
from stockhouse.plans.dates import RUN_TIME, PROFILES_DUE
from stockhouse.session import run_concurrently
from stockhouse.sources.archive import get_latest_delivery, replay_deliveries, restore
from stockhouse.sources.feeds import (
    INVENTORY_FEED,
    PRODUCT_FEED,
    Feed,
    check_deliveries,
    parse,
)
from stockhouse.sources.overwritten_file import OverwrittenFileSource
from stockhouse.sources.scratch import create_scratch_folder
from stockhouse.sources.warehouse import Warehouse, read_table


def feed_delivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run key, counts and validation result for each product and inventory delivery."""
    products_df, inventory_df = (
        check_deliveries(parse(read_table(spark, data_dir, feed.archive), feed), feed)
        for feed in (PRODUCT_FEED, INVENTORY_FEED)
    )
    return products_df.union(inventory_df)


def warehouse_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the row count changes for each table."""
    warehouse = Warehouse.temporary(spark, data_dir)
    paths = run_concurrently(
        spark,
        lambda: _redeliver_latest(warehouse, PRODUCT_FEED),
        lambda: _redeliver_latest(warehouse, INVENTORY_FEED),
    )
    refresh = Refresh(warehouse, RUN_TIME, *paths, PROFILES_DUE)
    refresh.run()
    return refresh.account()


class FlakyFile(OverwrittenFileSource):
    """A fault-injection source that fails the first poll of each delivery."""

    _failed_for: datetime | None = None

    def look(self) -> datetime | None:
        modified_at = super().look()
        if modified_at and modified_at != self._failed_for:
            self._failed_for = modified_at
            raise OSError("drill: the store does not answer")
        return modified_at


def _redeliver_latest(warehouse: Warehouse, feed: Feed) -> str | None:
    return next(
        replay_deliveries(
            get_latest_delivery(warehouse.read(feed.archive)), feed.file_name
        ),
        None,
    )


def _read_product_history(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("dim_products_history").drop("pk_id")
