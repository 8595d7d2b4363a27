"""Shared streaming helpers for incremental table reads and exactly-once micro-batch processing."""

import json
import logging
import time
from collections.abc import Callable
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockhouse.schemas import TABLES
from stockhouse.sources.files import SharedPath, is_storage_error
from stockhouse.sources.scratch import scratch_scope
from stockhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, str], object]

# Trigger interval for a long-running stream that processes each micro-batch as soon as data is available.
IMMEDIATE_TRIGGER = "0 seconds"

# An ``availableNow`` stream stops retrying storage errors after this many attempts.
_MAX_ATTEMPTS_PER_RUN = 3
_MAX_BACKOFF_SECONDS = 30


def read_stream(
    spark: SparkSession, folder: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in a directory, using the table's declared schema."""
    reader = spark.readStream.schema(TABLES[table]).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
    retry_storage_errors: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, run_key)`` for each micro-batch.

    After a crash, Spark replays the batch with the same run key, and table writes are idempotent per run key.
    ``every`` is a trigger interval such as ``"1 minute"``; without it the stream processes the available
    data and stops. The checkpoint is stored in the warehouse under ``name``.

    With ``retry_storage_errors``, storage errors in ``handler`` are logged and the batch is retried until the
    stream is stopped. Without ``every`` it fails after a few attempts, and the next start replays the batch.
    """
    spark = stream.sparkSession
    checkpoint = warehouse.stream_folder(name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so the run key also includes the checkpoint's query ID.
        query_id = json.loads(SharedPath(spark, f"{checkpoint}/metadata").read_text())[
            "id"
        ]
        for attempt in count(1):
            try:
                with scratch_scope():
                    handler(batch_df, f"{name}/{query_id}/{batch_id}")
                return
            except Exception as error:
                can_retry = (
                    _is_running(spark, query_id)
                    if every
                    else attempt < _MAX_ATTEMPTS_PER_RUN
                )
                if not (
                    retry_storage_errors
                    and can_retry
                    and is_storage_error(spark, error)
                ):
                    raise
                _back_off(error, name, attempt)

    return start_with_checkpoint(checkpoint, stream, process_batch, every, output_mode)


def parse_batch_id(run_key: str) -> int:
    """Extract the batch ID from a run key generated by ``start``."""
    return int(run_key.rpartition("/")[2])


def start_with_checkpoint(
    checkpoint: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, batch_id)`` for each micro-batch, using the given checkpoint."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def run_with_restarts(
    spark: SparkSession, start_stream: Callable[[], StreamingQuery]
) -> None:
    """Run a stream until it terminates, restarting it on storage errors in Spark's file listing or checkpointing."""
    for attempt in count(1):
        try:
            start_stream().awaitTermination()
            return
        except StreamingQueryException as error:
            if not is_storage_error(spark, error):
                raise
            _back_off(error, "the stream", attempt)


def _is_running(spark: SparkSession, query_id: str) -> bool:
    return any(
        query.id == query_id and query.isActive for query in spark.streams.active
    )


def _back_off(error: Exception, name: str, attempt: int) -> None:
    log.warning(
        "%s failed in attempt %d, and will try again: %s: %s",
        name,
        attempt,
        type(error).__name__,
        error,
    )
    time.sleep(min(attempt**2 / 4, _MAX_BACKOFF_SECONDS))
