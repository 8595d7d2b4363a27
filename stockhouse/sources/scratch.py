"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stockhouse.functions.columns import alias_columns
from stockhouse.session import is_local, get_shuffle_partitions, with_settings
from stockhouse.sources.files import SharedPath, TemporaryFolder

# Session setting for the target rows per partition in ``materialize_in_small_partitions``.
SMALL_TASK_ROWS_CONF = "spark.stockhouse.smallTaskRows"
_DEFAULT_SMALL_TASK_ROWS = 25_000
# Approximate compressed bytes per row, used to convert that target to a partition size for later stages.
_BYTES_PER_ROW = 160

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_folders")


def create_scratch_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """Create a directory accessible to all executors. It is deleted when the scope or application ends."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    folder = TemporaryFolder(spark, root, f"stockhouse-{purpose}")
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this context on exit. Required for long-running processes."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to shared Parquet files and read it back, by default in its own session.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics,
    so the result is broadcast only when it is safe to do so.
    """
    spark = spark or rows.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/data"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with aggregate metrics collected in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *alias_columns(aggregates)))
    return materialized_df, observation.get


def materialize_in_small_partitions(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize the inputs of a step that explodes or widens rows, so that parallelism scales with input size.

    Spark sizes scan tasks by input bytes, regardless of output size, and uses a fixed shuffle partition count.
    The results belong to a cloned session whose scan, shuffle and skew join settings are tuned for inputs
    of this size. Those settings apply to every plan that starts from one of the results.
    """
    spark = dfs[0].sparkSession
    target_rows = int(
        spark.conf.get(SMALL_TASK_ROWS_CONF, str(_DEFAULT_SMALL_TASK_ROWS))
    )
    partition_counts = [df.count() // target_rows + 1 for df in dfs]
    target_bytes = target_rows * _BYTES_PER_ROW
    settings = {
        "spark.sql.shuffle.partitions": max(
            sum(partition_counts), get_shuffle_partitions(spark)
        ),
        "spark.sql.files.maxPartitionBytes": target_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": target_bytes // 16,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2 * target_bytes,
    }
    session = with_settings(
        spark, {name: str(value) for name, value in settings.items()}
    )
    return [
        materialize(df.repartition(num_partitions), session)
        for df, num_partitions in zip(dfs, partition_counts)
    ]
