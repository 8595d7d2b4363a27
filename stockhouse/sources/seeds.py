"""Seed Parquet files that provide a table's initial data. External systems may keep adding files.

A rewrite replaces rows only in the files that existed when it read the table. It records those files
as a *batch*: their names, their total size and the ``replaced`` partitions (``None`` for all). Files
added later belong to no batch, so they are read in full.
"""

from collections.abc import Collection, Iterator
from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockhouse.session import estimate_size_bytes
from stockhouse.sources.files import SharedPath


class SourceChangedError(RuntimeError):
    """Source files were modified or deleted after a rewrite ingested them, so new rows cannot be identified."""


class SeedSnapshot:
    """A point-in-time listing of the seed files."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._all_rows = spark.read.schema(schema).parquet(path)

    @cached_property
    def files(self) -> frozenset[str]:
        """File paths relative to the seed path, so that the source folder can be moved."""
        root = urlsplit(
            SharedPath(self._spark, self._path).qualified(), allow_fragments=False
        ).path
        return frozenset(
            unquote(urlsplit(uri).path).removeprefix(root)
            for uri in self._all_rows.inputFiles()
        )

    def remaining(
        self, batches: list[dict], among: Collection[str] | None = None
    ) -> Iterator[tuple[DataFrame, list]]:
        """Yield a DataFrame and the partitions to exclude for each batch still in use, then for the new files.

        If ``among`` is given, only the new files listed in it are included.
        """
        if not batches and among is None:
            yield self._all_rows, []
            return
        for batch in batches:
            is_complete = self.files.issuperset(batch["files"])
            # Fully replaced files are no longer needed, so the source system may delete them.
            if batch["replaced"] is None and not is_complete:
                continue
            if (
                not is_complete
                or estimate_size_bytes(batch_df := self._rows(batch["files"]))
                != batch["bytes"]
            ):
                raise SourceChangedError(
                    f"{self._path} may only gain files, but earlier ones have changed"
                )
            if batch["replaced"] is not None:
                yield batch_df, batch["replaced"]
        if new_files := self._later(batches).intersection(
            self.files if among is None else among
        ):
            yield self._rows(new_files), []

    def after_rewrite(
        self, batches: list[dict], sections: Collection[str] | None
    ) -> list[dict]:
        """Return the batches with ``sections`` (``None`` for all) marked as replaced in every file of this snapshot."""
        batches = [] if sections is None else batches
        if new_files := self._later(batches):
            batches = [
                *batches,
                {
                    "files": sorted(new_files),
                    "bytes": estimate_size_bytes(self._rows(new_files)),
                    "replaced": [],
                },
            ]
        return [
            batch
            | {
                "replaced": (
                    None
                    if None in (sections, batch["replaced"])
                    else sorted({*batch["replaced"], *sections})
                )
            }
            for batch in batches
        ]

    def _later(self, batches: list[dict]) -> frozenset[str]:
        return self.files.difference(*(batch["files"] for batch in batches))

    def _rows(self, files: Collection[str]) -> DataFrame:
        if len(files) == len(self.files):
            return self._all_rows
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*(self._path + name for name in files))
        )
