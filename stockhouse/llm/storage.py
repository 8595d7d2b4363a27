"""Read and write custom-format files from Spark tasks, in a folder shared by all executors."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockhouse.sources.arrow_files import ArrowFiles
from stockhouse.sources.files import SharedPath

_MANIFEST = "manifest.parquet"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified URI. Raise rather than overwrite a non-empty folder."""
    path = SharedPath(spark, folder)
    if path.names():
        raise FileExistsError(f"{folder} is not empty")
    path.make_folder()
    return path.qualified()


def commit_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write ``files`` and save the manifest. A folder without a manifest is incomplete."""
    files.write.parquet(f"{folder}/{_MANIFEST}")
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def has_manifest(spark: SparkSession, folder: str) -> bool:
    path = SharedPath(spark, folder)
    return path.exists() and path.is_folder() and (path / _MANIFEST).exists()


@contextmanager
def publishing(store: ArrowFiles, uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename on success, so a failed or retried task never publishes a partial file."""
    filesystem, path = store.locate(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(store: ArrowFiles, uri: str) -> pa.NativeFile:
    filesystem, path = store.locate(uri)
    return filesystem.open_input_file(path)
