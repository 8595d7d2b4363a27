"""A preview of the search sync. Nothing is persisted."""

from pyspark.sql import DataFrame, SparkSession

from stockhouse.dimensions import PRODUCT
from stockhouse.jobs.search_sync import with_search_text
from stockhouse.sources.warehouse import read_table


def search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search text of each current and historical product version."""
    return with_search_text(read_table(spark, data_dir, PRODUCT.table)).select(
        "pk_id", "product_id", "search_text"
    )
