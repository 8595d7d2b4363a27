"""Loads that run against the session's database, or an in-process database if none is configured."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockhouse.functions.times import moment, parse_utc
from stockhouse.plans.dates import NEW_YEAR, PROFILES_DUE
from stockhouse.sources.archive import restore_deliveries
from stockhouse.sources.database import Database
from stockhouse.sources.feeds import INVENTORY_FEED, PRODUCT_FEED, Feed
from stockhouse.sources.scratch import create_scratch_folder
from stockhouse.sources.warehouse import Warehouse, read_table, read_tables

# The profile table is fetched at these times, and once more at the end.
FETCH_TIMES = (datetime(2024, 1, 12), datetime(2024, 1, 20))


def database_table_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product history to a database in two batches and read back the current versions."""
    database = Database.from_session(spark, or_in_process=True)
    history_df = read_table(spark, data_dir, "dim_products_history")
    starts_before_cutoff = F.col("start_date") < moment(NEW_YEAR)
    for batch_df in (
        history_df.filter(starts_before_cutoff),
        history_df.filter(~starts_before_cutoff),
    ):
        database.append(batch_df, "dim_products_history", key="pk_id")
    columns = ["pk_id", "product_id", "product_name", "base_price", "start_date"]
    return database.read(
        "dim_products_history", "pk_id", columns, where=F.col("is_current")
    )
