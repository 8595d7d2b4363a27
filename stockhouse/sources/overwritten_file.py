"""A streaming source for deliveries that are overwritten in place.

Spark's file source tracks paths, so it does not detect overwritten files. This source uses the
delivery's modification time as its offset instead. No micro-batch starts while that time is unchanged
or the delivery is missing. When it changes, the entire delivery is read in parallel.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from stockhouse.functions.times import EPOCH, parse_utc
from stockhouse.session import add_package_to_worker_path
from stockhouse.sources.arrow_files import ArrowFiles
from stockhouse.sources.csv_files import (
    COMPRESSED,
    DELIVERY_MARKER,
    IDS_PER_FILE,
    WHOLE_FILE_BYTES,
)
from stockhouse.sources.files import SharedPath

log = logging.getLogger(__name__)

_BLOCK_SCHEMA = (
    "delivered_at string, file string, modified_at timestamp_ntz, first_id bigint, block bigint, "
    "is_whole boolean, text binary"
)
_S3_OPTION_PREFIX = "s3."
_NEWLINE_SCAN_BYTES = 2**16


@dataclass
class _Block(InputPartition):
    delivered_at: str
    file: str
    modified_at: datetime
    first_id: int
    start: int
    end: int
    file_bytes: int


class OverwrittenFileSource(DataSource):
    """Streams a CSV file, or a directory of CSV files with a delivery marker, as one row per line-aligned block.

    A block's ``text`` is null if this source cannot read it, for example when the file is compressed.
    ``records_of_blocks`` converts the rows to raw records.
    """

    @classmethod
    def stream(
        cls, spark: SparkSession, path: str, block_bytes: int = WHOLE_FILE_BYTES
    ) -> DataFrame:
        add_package_to_worker_path(spark)
        spark.dataSource.register(cls)
        options = {
            _S3_OPTION_PREFIX + name: value
            for name, value in ArrowFiles.of(spark).s3_options.items()
        }
        return spark.readStream.load(
            SharedPath(spark, path).qualified(),
            cls.name(),
            block_bytes=block_bytes,
            **options,
        )

    def schema(self) -> str:
        return _BLOCK_SCHEMA

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _BlockReader(self)

    def locate(self) -> tuple[fs.FileSystem, str]:
        options = {
            name.removeprefix(_S3_OPTION_PREFIX): value
            for name, value in self.options.items()
            if name.startswith(_S3_OPTION_PREFIX)
        }
        return ArrowFiles(options).locate(self.options["path"])

    def look(self) -> datetime | None:
        """Return the delivery's timestamp, or ``None`` if the delivery is missing or incomplete."""
        filesystem, path = self.locate()
        file_info = filesystem.get_file_info(path)
        if file_info.type == fs.FileType.Directory:
            file_info = filesystem.get_file_info(f"{path}/{DELIVERY_MARKER}")
            if file_info.is_file:
                with filesystem.open_input_file(file_info.path) as marker:
                    if marker_timestamp := marker.read().decode().strip():
                        return parse_utc(marker_timestamp)
        return _get_modification_time(file_info) if file_info.is_file else None

    def files(self) -> list[fs.FileInfo]:
        """List the delivery's files sorted by path, excluding hidden and empty files."""
        filesystem, path = self.locate()
        file_infos = [filesystem.get_file_info(path)]
        if file_infos[0].type == fs.FileType.Directory:
            file_infos = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        visible = (
            file
            for file in file_infos
            if not any(prefix in file.path[len(path) :] for prefix in ("/.", "/_"))
        )
        return sorted(
            (file for file in visible if file.is_file and file.size),
            key=lambda file: file.path,
        )


class _BlockReader(DataSourceStreamReader):
    def __init__(self, source: OverwrittenFileSource):
        self._source, self._offset = source, self.initialOffset()

    def initialOffset(self) -> dict:
        return {"modified_at": None}

    def latestOffset(self) -> dict:
        try:
            if modified_at := self._source.look():
                self._offset = {"modified_at": modified_at.isoformat()}
        except OSError as error:
            log.warning(
                "polling %s failed, and the next poll will try again: %r",
                self._source.options["path"],
                error,
            )
        return self._offset

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Split the delivery at offset ``end`` into blocks. Return none if it was overwritten or cannot be listed."""
        delivered_at, block_bytes, files = (
            end["modified_at"],
            int(self._source.options["block_bytes"]),
            [],
        )
        try:
            if (
                modified_at := self._source.look()
            ) and modified_at.isoformat() == delivered_at:
                files = self._source.files()
        except OSError as error:
            log.warning(
                "%s could not be listed: %r", self._source.options["path"], error
            )
        return [
            _Block(
                delivered_at,
                file.path,
                _get_modification_time(file),
                index * IDS_PER_FILE,
                offset,
                offset + block_bytes,
                file.size,
            )
            for index, file in enumerate(files)
            for offset in range(0, file.size, block_bytes)
        ]

    def read(self, partition: _Block) -> Iterator[tuple]:
        block, text = partition, None
        is_whole_file = block.start == 0 and block.end >= block.file_bytes
        try:
            if not block.file.endswith(COMPRESSED):
                with self._source.locate()[0].open_input_file(block.file) as file:
                    start = _find_line_start(file, block.start)
                    end = _find_line_start(file, block.end)
                    text = file.read_at(end - start, start)
        except OSError as error:
            log.warning("%s could not be streamed: %r", block.file, error)
        if text != b"":
            yield block.delivered_at, block.file, block.modified_at, block.first_id, block.start, is_whole_file, text


def _get_modification_time(file: fs.FileInfo) -> datetime:
    """Return the modification time, truncated to milliseconds to match Hadoop."""
    return EPOCH + timedelta(milliseconds=file.mtime_ns // 10**6)


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the position of the first line starting at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    for position in range(offset - 1, file.size(), _NEWLINE_SCAN_BYTES):
        if (
            newline_index := file.read_at(_NEWLINE_SCAN_BYTES, position).find(b"\n")
        ) >= 0:
            return position + newline_index + 1
    return file.size()
