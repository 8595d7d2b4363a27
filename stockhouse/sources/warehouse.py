"""Access to warehouse tables by name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockhouse.schemas import TABLES
from stockhouse.sources.files import SharedPath
from stockhouse.sources.scratch import create_scratch_folder
from stockhouse.sources.sections import ByCurrentFlag, ByPeriod, SectionSpec
from stockhouse.sources.streamed_table import STREAMS_FOLDER, StreamedTable
from stockhouse.sources.tables import Table

EXTERNALLY_WRITTEN_TABLES = {
    "product_feed",
    "inventory_feed",
    "stg_userprofile",
    "brz_inventory_cdc",
    "fct_inventory_history",
}

# Tables whose current rows may be kept in a stream's state store.
STREAMED_TABLES = {"dim_user_history", "current_stock"}

# Partition the large tables so that a load or micro-batch reads and rewrites only the affected partitions.
SECTION_SPECS = {
    "stg_products": ByPeriod("update_at", unit="month"),
    "stg_inventory": ByPeriod("last_stock_check", unit="week"),
    "hourly_stock_activity": ByPeriod("hour_start", unit="week"),
    "count_checks": ByPeriod("last_stock_check", unit="week"),
    "recent_changes": ByPeriod("moment", unit="day"),
    "waiting_counts": ByPeriod("moment", unit="day"),
    "dim_products_history": ByCurrentFlag(),
    "dim_warehouses": ByCurrentFlag(),
    "fct_inventory_history": ByCurrentFlag(),
    "failure_bursts": ByCurrentFlag(),
    "dim_user_history": ByCurrentFlag(),
    "watched_runs": SectionSpec("state"),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` from a folder with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read each named table with ``read_table``."""
    return [read_table(spark, folder, name) for name in names]


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``location``.

    Each table is seeded from ``NAME.parquet`` in the read-only ``source_dir``. If that file is missing,
    a table populated by the jobs starts empty, while reading an externally written table raises an
    error, so that a wrong path is not mistaken for empty input. Messages are sent to ``recipient``, and
    ``writer`` is recorded in each commit.
    """

    spark: SparkSession
    location: str
    source_dir: str | None = None
    recipient: str = "ops-desk"
    writer: str | None = None

    @classmethod
    def temporary(
        cls, spark: SparkSession, source_dir: str | None = None
    ) -> "Warehouse":
        """Create a warehouse for dry runs. Its changes are discarded when the application exits."""
        return cls(spark, str(create_scratch_folder(spark, "warehouse")), source_dir)

    def table(self, name: str) -> Table:
        table_cls = StreamedTable if name in STREAMED_TABLES else Table
        location = f"{self.location}/{name}"
        return table_cls(
            self.spark,
            location,
            TABLES[name],
            self._seed(name),
            SECTION_SPECS.get(name),
            self.writer,
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def stream_folder(self, name: str) -> str:
        """Return the checkpoint folder that stores the named stream's offsets and state."""
        return f"{self.location}/{STREAMS_FOLDER}/{name}"

    def _seed(self, name: str) -> str | None:
        if self.source_dir is None:
            return None
        path = f"{self.source_dir}/{name}.parquet"
        return (
            path
            if name in EXTERNALLY_WRITTEN_TABLES
            or SharedPath(self.spark, path).exists()
            else None
        )
