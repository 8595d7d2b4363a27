"""Bucketed Parquet storage, which lets a table be joined on its keys without a shuffle.

Spark reads bucketing metadata only from its catalog, so each write and scan registers its folders
as an external table for the duration of the job. Dropping the table leaves the files in place.
"""

import math
from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockhouse.sources.files import SharedPath

# Session setting: the target maximum bytes of Parquet joined by one upsert task.
BUCKET_BYTES_CONF = "spark.stockhouse.bucketBytes"
_DEFAULT_BUCKET_BYTES = 32 * 2**20

# The largest power of two within Spark's default bucket limit.
_MAX_BUCKETS = 2**16

# Rows with duplicate keys compress to almost nothing in Parquet, but each takes about this much in a join buffer.
_BYTES_PER_BUFFERED_ROW = 128
_SAMPLED_ROWS_PER_HEAVY_KEY = 100


class Buckets:
    """Hash bucketing of rows by ``keys``. Use it as a context manager around the job."""

    def __init__(self, spark: SparkSession, keys: Sequence[str], count: int):
        self.spark = spark
        self.keys = list(keys)
        self.count = count
        self._listed: list[str] = []

    @classmethod
    def holding(
        cls,
        spark: SparkSession,
        keys: Sequence[str],
        size_bytes: int,
        min_buckets: int = 1,
    ) -> "Buckets":
        """Create enough buckets for ``size_bytes``, using a power of two so a growing table is rarely rebucketed."""
        required_buckets = math.ceil(size_bytes / _get_bucket_bytes(spark))
        return cls(
            spark,
            keys,
            min(
                2 ** (max(required_buckets, min_buckets) - 1).bit_length(), _MAX_BUCKETS
            ),
        )

    def __enter__(self) -> "Buckets":
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._listed:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._listed.pop()}")

    @property
    def suffix(self) -> str:
        """The folder name suffix that records the bucket count."""
        return f"-in{self.count}"

    def hold(self, df: DataFrame) -> bool:
        """Return whether all input files of ``df`` were written with this bucket count."""
        return all(f"{self.suffix}/" in file for file in df.inputFiles())

    def heavy_keys(self, df: DataFrame) -> DataFrame:
        """Sample ``df`` to find skewed keys whose rows alone would overload a bucket's task. Nulls count as values."""
        max_rows = max(_get_bucket_bytes(self.spark) // _BYTES_PER_BUFFERED_ROW, 1)
        fraction = min(_SAMPLED_ROWS_PER_HEAVY_KEY / max_rows, 1.0)
        sampled_counts = (
            df.select(*self.keys)
            .sample(fraction=fraction, seed=0)
            .groupBy(*self.keys)
            .count()
        )
        return sampled_counts.filter(F.col("count") > fraction * max_rows).drop("count")

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket."""
        return df.repartition(self.count, *self.keys)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that each partition has few buckets, while skewed buckets span many partitions."""
        bucketed = df.withColumn(
            "_bucket", F.pmod(F.hash(*self.keys), F.lit(self.count))
        )
        return bucketed.hint("rebalance", "_bucket").drop("_bucket")

    def write(self, writer: DataFrameWriter, folder: str) -> None:
        """Write bucketed Parquet to a new folder, with each file sorted by the keys."""
        bucketed_writer = writer.bucketBy(self.count, *self.keys).sortBy(*self.keys)
        bucketed_writer.saveAsTable(
            self._new_name(), "parquet", path=SharedPath(self.spark, folder).qualified()
        )

    def scan(
        self,
        schema: StructType,
        folders: Sequence[str],
        unbucketed_dfs: Sequence[DataFrame],
    ) -> DataFrame:
        """Union bucketed ``folders`` with ``unbucketed_dfs``, partitioned by bucket. Only the latter are shuffled."""
        dfs = [reduce(DataFrame.union, unbucketed_dfs)] if unbucketed_dfs else []
        if self.count > 1:
            dfs = list(map(self.dealt, dfs))
        if folders:
            dfs.append(self._listed_table(schema, folders))
        combined = reduce(DataFrame.union, dfs)
        return combined if self.count > 1 else combined.coalesce(1)

    def _listed_table(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        table_name = self._new_name()
        keys = ", ".join(self.keys)
        locations = [
            _quote_sql_string(SharedPath(self.spark, folder).qualified())
            for folder in folders
        ]
        self.spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}, folder_no int) USING parquet PARTITIONED BY (folder_no) "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.count} BUCKETS LOCATION {locations[0]}"
        )
        partitions = (
            f"PARTITION (folder_no = {index}) LOCATION {location}"
            for index, location in enumerate(locations)
        )
        self.spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partitions)}")
        # Spark only computes size statistics from the files when there is a partition filter.
        return self.spark.table(table_name).filter("folder_no >= 0").drop("folder_no")

    def _new_name(self) -> str:
        self._listed.append(f"stockhouse_buckets_{uuid4().hex}")
        return self._listed[-1]


def _get_bucket_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_BYTES_CONF, str(_DEFAULT_BUCKET_BYTES)))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
