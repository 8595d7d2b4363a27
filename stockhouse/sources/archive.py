"""Restore archived raw records as CSV deliveries for reprocessing."""

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockhouse.functions.times import EPOCH, epoch_micros
from stockhouse.session import get_shuffle_partitions
from stockhouse.sources.csv_files import DELIVERY_MARKER, archived_header, archived_line
from stockhouse.sources.files import SharedPath
from stockhouse.sources.scratch import create_scratch_folder

# Target record count per restored file. Files grow larger if a task would otherwise write too many.
RECORDS_PER_FILE = 30_000
_MAX_FILES_PER_TASK = 4


def get_latest_delivery(archive: DataFrame) -> DataFrame:
    """Return the raw records with the latest modification time."""
    return archive.filter(
        F.col("modified_at") == archive.agg(F.max("modified_at")).scalar()
    )


def restore(archive: DataFrame, records_per_file: int = RECORDS_PER_FILE) -> SharedPath:
    """Write raw records as CSV files to a new scratch folder, partitioned by delivery."""
    spark = archive.sparkSession
    folder = create_scratch_folder(spark, "deliveries") / "restored"
    num_files = min(
        archive.count() // records_per_file + 1,
        _MAX_FILES_PER_TASK * get_shuffle_partitions(spark),
    )
    with_partition_cols = archive.withColumns(
        {
            "delivery": epoch_micros(F.col("modified_at")),
            "file": F.pmod(F.xxhash64("record_id"), F.lit(num_files)),
        }
    )
    is_first_in_file = (
        F.row_number().over(Window.partitionBy("delivery", "file").orderBy("record_id"))
        == 1
    )
    text = F.concat_ws(
        "\n",
        F.when(is_first_in_file, archived_header(F.col("header"))),
        archived_line(F.col("record_id"), F.col("modified_at"), F.col("line")),
    )
    (
        with_partition_cols.withColumn("text", text)
        .sortWithinPartitions("delivery", "file", "record_id")
        .select("delivery", "file", "text")
        .write.partitionBy("delivery", "file")
        .option("maxRecordsPerFile", 0)
        .text(str(folder), lineSep="\n")
    )
    return folder


def restore_deliveries(archive: DataFrame) -> list[SharedPath]:
    """Restore each delivery as a CSV folder marked complete, and return the folders oldest first."""
    root = restore(archive)
    folder_names = sorted(root.names(), key=_parse_delivery_time)
    for name in folder_names:
        (root / name).publish_text(
            DELIVERY_MARKER, _parse_delivery_time(name).isoformat()
        )
    return [root / name for name in folder_names]


def replay_deliveries(
    archive: DataFrame, file_name: str, num_delayed: int = 0
) -> Iterator[str]:
    """Replay archived deliveries one at a time at the same path, oldest first, as originally sent.

    Yields that path once per delivery. The oldest ``num_delayed`` come last to simulate late arrivals.
    """
    deliveries = restore_deliveries(archive)
    inbox = create_scratch_folder(archive.sparkSession, "inbox") / file_name
    for delivery in deliveries[num_delayed:] + deliveries[:num_delayed]:
        delivery.move_to(inbox)
        yield str(inbox)
        inbox.move_to(delivery)


def _parse_delivery_time(folder_name: str) -> datetime:
    return EPOCH + timedelta(microseconds=int(folder_name.removeprefix("delivery=")))
