"""Table maintenance jobs, each returning the data it wrote."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockhouse.dimensions import PRODUCT, WAREHOUSE
from stockhouse.functions.times import moment
from stockhouse.jobs import history_upkeep, stock_upkeep
from stockhouse.plans.dates import RUN_TIME, NEW_YEAR
from stockhouse.schemas import PRODUCT_ATTRIBUTES
from stockhouse.sources.feeds import PRODUCT_FEED, parse
from stockhouse.sources.scratch import create_scratch_folder
from stockhouse.sources.warehouse import Warehouse, read_table

_RUN_KEY = f"upkeep/{RUN_TIME.isoformat()}"

# Date of the first of two nightly maintenance runs, and the write timestamp column of each externally written table.
FIRST_RUN_DATE = datetime(2024, 1, 29)
_WRITE_TIME_COLUMNS = {
    "brz_inventory_cdc": "changed_at",
    "fct_inventory_history": "start_date",
}


def expire_unlisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product history after expiring products that appear in no delivery."""
    warehouse = Warehouse.temporary(spark, data_dir)
    feed_records = parse(warehouse.read(PRODUCT_FEED.archive), PRODUCT_FEED)
    return history_upkeep.expire_unlisted(warehouse, feed_records, RUN_TIME).drop(
        *PRODUCT_ATTRIBUTES
    )


def repair_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the product history so that each product has one consistent SCD2 version sequence."""
    return history_upkeep.repair_products(
        Warehouse.temporary(spark, data_dir), _RUN_KEY
    ).drop(*PRODUCT_ATTRIBUTES)


def remap_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the product history and return the fact table with foreign keys to dropped versions remapped."""
    warehouse = Warehouse.temporary(spark, data_dir)
    history_upkeep.repair_products(warehouse, _RUN_KEY)
    return stock_upkeep.remap_dropped_keys(warehouse, _RUN_KEY)


def rebuild_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product history from staging records, using source timestamps."""
    return history_upkeep.rebuild_products(
        Warehouse.temporary(spark, data_dir), _RUN_KEY
    )


def rebuild_inventory_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full stock history from the CDC log."""
    return stock_upkeep.rebuild_fact(Warehouse.temporary(spark, data_dir), _RUN_KEY)


def merge_changes_into_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest CDC stock level of each product-warehouse pair into the fact table."""
    return stock_upkeep.merge_changes(Warehouse.temporary(spark, data_dir), _RUN_KEY)


def repoint_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repoint current fact rows from superseded to current dimension versions and return the updated rows."""
    return stock_upkeep.repoint_keys(Warehouse.temporary(spark, data_dir), _RUN_KEY)


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CDC log after compacting the previous year's records."""
    return stock_upkeep.compact_log(
        Warehouse.temporary(spark, data_dir), NEW_YEAR, _RUN_KEY
    )


def warehouse_upkeep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after two nightly maintenance runs, with external fact and CDC appends in between."""
    source_dir = str(create_scratch_folder(spark, "source"))
    warehouse = Warehouse.temporary(spark, source_dir)
    for name in (PRODUCT.table, WAREHOUSE.table):
        read_table(spark, data_dir, name).write.parquet(f"{source_dir}/{name}.parquet")
    for run_time in (FIRST_RUN_DATE, RUN_TIME):
        for name, time_column in _WRITE_TIME_COLUMNS.items():
            in_first_batch = (F.col(time_column) < moment(FIRST_RUN_DATE)).eqNullSafe(
                True
            )
            batch = read_table(spark, data_dir, name).filter(
                in_first_batch if run_time == FIRST_RUN_DATE else ~in_first_batch
            )
            batch.write.parquet(f"{source_dir}/{name}.parquet", mode="append")
        stock_upkeep.run_nightly_upkeep(
            warehouse, NEW_YEAR, f"upkeep/{run_time.isoformat()}"
        )
    return warehouse.read("fct_inventory_history")
