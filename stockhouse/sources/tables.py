"""Parquet tables with atomic writes that are idempotent per run key.

Plain Parquet cannot be updated in place, so each write goes to a new folder and becomes visible when
a small commit file referencing it is published. A partial write leaves no commit and is never read.
Files are never overwritten, so previously read DataFrames stay valid.
"""

import hashlib
import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache, reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockhouse.functions.columns import alias_columns
from stockhouse.sources.buckets import Buckets
from stockhouse.sources.files import SharedPath
from stockhouse.sources.sections import WHOLE, SectionSpec, includes_section
from stockhouse.sources.seeds import SeedSnapshot

_SECTION_COLUMN = "section"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed between reading and rewriting a table. The job is safe to retry."""


class _Commit(NamedTuple):
    version: str
    mode: str
    run_digest: str
    attempt: str

    @property
    def name(self) -> str:
        return "-".join(self)


class _TableSnapshot(NamedTuple):
    """The active folders and their partition labels, the ingested seed batches, and the partition specs used."""

    folders: dict[str, str]
    batches: list[dict]
    divisions: set[str]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:32]


@lru_cache(maxsize=4096)
def _read_commit_text(spark: SparkSession, path: str) -> str:
    """Read a commit file. Commit files are immutable, so they are cached to avoid repeated reads in streams."""
    return SharedPath(spark, path).read_text()


class Table:
    """A Parquet table with a commit log. Supports concurrent appends, but only one rewrite at a time.

    ``seed`` is the path to the table's initial Parquet data. It is never modified, and files added to
    it become part of the table. ``section`` defines the partitions (sections), so a rewrite can replace
    some without touching the files of the others. ``writer`` is recorded in each commit for ``reports_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        seed: str | None = None,
        section: SectionSpec | str | None = None,
        writer: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema)
        self.seed = seed
        self._sections = (
            SectionSpec(section)
            if isinstance(section, str)
            else section or SectionSpec()
        )
        self._division = repr(self._sections)
        self._writer = writer
        self._log = SharedPath(spark, f"{location}/_commits")
        self._last_read: list[_Commit] | None = None
        self._seeds_read: list[SeedSnapshot] = []

    @property
    def section(self) -> Column:
        """The column expression for a row's partition label."""
        return self._sections.label()

    def labels(self) -> set[str]:
        """Return the labels of the partitions that contain committed rows."""
        return set(self._state(self._commits()).folders.values())

    def paths(self) -> list[str]:
        """Return all Parquet files and folders backing the table. They may also contain replaced rows."""
        folders = [
            f"{self.location}/{path}" for path in self._state(self._commits()).folders
        ]
        return (
            [self.seed, *folders]
            if self.seed and SharedPath(self.spark, self.seed).exists()
            else folders
        )

    def read(
        self, sections: Collection[str] | None = None, buckets: Buckets | None = None
    ) -> DataFrame:
        """Read the latest snapshot, optionally pruned to ``sections`` and bucketed by ``buckets``."""
        self._last_read, seed = self._commits(), self._list_seed()
        self._seeds_read[1:] = [seed] if seed else []
        return self._read(self._state(self._last_read), seed, sections, buckets=buckets)

    def count_stored(self) -> int:
        """Return the number of rows currently stored in files.

        The last rewrite and subsequent appends recorded their row counts, so their output is not scanned.
        """
        commits, row_counts = self._commits(), {}
        for commit in reversed(commits):
            run = self._open(commit)
            row_counts[run["folder"]] = run["report"]["rows_written"]
            if commit.mode == "rewrite":
                break
        snapshot = self._state(commits)
        older_folders = {
            path: label
            for path, label in snapshot.folders.items()
            if path.partition("/")[0] not in row_counts
        }
        uncounted_df = self._read(
            snapshot._replace(folders=older_folders), self._list_seed()
        )
        return sum(row_counts.values()) + (
            uncounted_df.count() if uncounted_df.inputFiles() else 0
        )

    @contextmanager
    def unchanged(self) -> Iterator[None]:
        """Raise if another writer commits during the block. A rewrite alone detects only commits since its last read."""
        initial_commits = self._commits()
        yield
        if self._commits() != initial_commits:
            raise ConcurrentWriteError(self.location)

    def row(self, **values: object) -> DataFrame:
        """Build a single-row DataFrame with the table's schema from literals or columns. Omitted columns are null."""
        columns = (
            F.lit(values.get(field.name)).cast(field.dataType).alias(field.name)
            for field in self.schema
        )
        return self.spark.range(1, numPartitions=1).select(*columns)

    def append(
        self,
        df: DataFrame,
        run_key: str,
        counts: Mapping[str, Column] | None = None,
        notes: dict | None = None,
    ) -> dict:
        """Append rows without modifying existing data. See ``rewrite`` for the other arguments."""
        return self._write("append", df, run_key, (), counts, notes)

    def rewrite(
        self,
        df: DataFrame,
        run_key: str,
        sections: Collection[str] | None = None,
        counts: Mapping[str, Column] | None = None,
        notes: dict | None = None,
        buckets: Buckets | None = None,
    ) -> dict:
        """Overwrite the whole table or the given partitions. Rows belonging to other partitions are appended.

        Returns the run report: ``rows_written``, the ``counts`` aggregates observed during the write,
        and ``notes``. If the run key is already committed, nothing is written and the stored report
        is returned.
        """
        return self._write(
            "rewrite", df, run_key, sections, counts, notes, buckets=buckets
        )

    def report(self, run_key: str) -> dict | None:
        """Return the report of a committed run, or ``None``."""
        run = self._find(self._commits(), run_key)
        return run and run["report"]

    def latest_note(self, key: str) -> object | None:
        """Return the value of ``key`` from the latest report containing it. Streams store their cursors this way."""
        return self._note(self._commits(), key)

    def version(self) -> int:
        """Return the table version, which increases as commits are added."""
        return self._next_version(self._commits())

    def revision(self) -> int:
        """Return a counter that increases with both commits and externally added seed files."""
        seed = self._list_seed(if_present=True)
        return self.version() + (len(seed.files) if seed else 0)

    def reports_by(self, writer: str, since: int) -> list[dict]:
        """Return the reports that ``writer`` committed after the table reached version ``since``."""
        commits = self._commits()
        runs = [
            self._open(commit) for commit in commits if int(commit.version) >= since
        ]
        if commits and int(commits[0].version) > since:
            runs += map(self._retired, (self._log / "_retired").names())
        return [run["report"] for run in runs if run["writer"] == writer]

    def written(self, run_key: str) -> DataFrame:
        """Read the rows written by a committed run, including columns outside the table schema."""
        run = self._committed(run_key)
        reader = self.spark.read.schema(StructType.fromJson(run["columns"]))
        return reader.parquet(
            f"{self.location}/{run['folder']}", recursiveFileLookup=True
        )

    def untouched(self, run_key: str) -> DataFrame:
        """Read the rows that a committed rewrite did not replace."""
        run = self._committed(run_key)
        older_folders = {
            path: label
            for path, label in run["folders"].items()
            if not path.startswith(run["folder"])
        }
        return self._read(
            _TableSnapshot(older_folders, run["batches"], set()),
            self._list_seed(),
            among=(),
        )

    def compact(self, run_key: str) -> dict:
        """Compact the small files left by frequent appends, and archive the earlier commits.

        Archived commits are no longer listed in the log, but can still be looked up by run key.
        """
        notes = {}
        for run in map(self._open, self._commits()):
            notes |= run["earlier_notes"] | run["report"]
        rebalanced_df = Table.read(self).hint("rebalance")
        report = self._write(
            "rewrite", rebalanced_df, run_key, None, None, {"rows_inserted": 0}, notes
        )
        commits = self._commits()
        archive_dir = self._log / "_retired"
        digests = [commit.run_digest for commit in commits]
        if _digest(run_key) in digests:
            archive_dir.make_folder()
            for commit in self._taken_in(
                commits[: digests.index(_digest(run_key)) + 1]
            ):
                (self._log / commit.name).move_to(archive_dir / commit.run_digest)
        return report

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or aborted writes. They are safe to delete while no job is running."""
        active_folders = {
            path.partition("/")[0] for path in self._state(self._commits()).folders
        }
        names = SharedPath(self.spark, self.location).names()
        return [
            f"{self.location}/{name}" for name in names if name not in active_folders
        ]

    def _read(
        self,
        snapshot: _TableSnapshot,
        seed: SeedSnapshot | None,
        sections: Collection[str] | None = None,
        among: Collection[str] | None = None,
        buckets: Buckets | None = None,
    ) -> DataFrame:
        if sections is not None and snapshot.divisions - {self._division}:
            raise ValueError(
                f"{self.location} was divided in another way; compact it first"
            )
        dfs = []
        for seed_df, replaced in (
            seed.remaining(snapshot.batches, among) if seed else ()
        ):
            if sections is not None and all(
                includes_section(replaced, label) for label in sections
            ):
                continue
            if replaced:
                seed_df = seed_df.filter(~self.section.isin(replaced))
            if sections is not None:
                seed_df = seed_df.filter(
                    self._sections.may_hold(sections)
                    & self.section.isin(list(sections))
                )
            dfs.append(seed_df)
        unbucketed_paths, bucketed_paths = [], []
        for path, label in snapshot.folders.items():
            if includes_section(sections, label):
                is_bucketed = buckets and path.partition("/")[0].endswith(
                    buckets.suffix
                )
                (bucketed_paths if is_bucketed else unbucketed_paths).append(
                    f"{self.location}/{path}"
                )
        if unbucketed_paths:
            dfs.append(self.spark.read.schema(self.schema).parquet(*unbucketed_paths))
        if not (dfs or bucketed_paths):
            return self._empty()
        return (
            buckets.scan(self.schema, bucketed_paths, dfs)
            if buckets
            else reduce(DataFrame.union, dfs)
        )

    def _write(
        self,
        mode: str,
        df: DataFrame,
        run_key: str,
        sections: Collection[str] | None,
        counts: Mapping[str, Column] | None,
        notes: dict | None,
        earlier_notes: dict | None = None,
        buckets: Buckets | None = None,
    ) -> dict:
        commits = self._commits()
        base_commits = commits if self._last_read is None else self._last_read
        seeds = self._seeds_read
        self._last_read, self._seeds_read = None, []
        if existing_run := self._find(commits, run_key):
            return existing_run["report"]
        self._check_columns(df)
        attempt_id = uuid4().hex[:8]
        folder = f"{_digest(run_key)}-{attempt_id}{buckets.suffix if buckets else ''}"
        metrics = self._write_files(
            df, folder, {"rows_written": F.count("*"), **(counts or {})}, buckets
        )
        run = {
            "run_key": run_key,
            "writer": self._writer,
            "report": metrics | (notes or {}),
            "earlier_notes": earlier_notes or {},
            "columns": df.schema.jsonValue(),
            "division": self._division,
            "folder": folder,
            "folders": self._sections_in(folder) if metrics["rows_written"] else {},
        }

        # Assign the version after writing, so a slow append is ordered after any rewrite committed in the meantime.
        commits = self._commits()
        if existing_run := self._find(commits, run_key):
            return existing_run["report"]
        if mode == "rewrite":
            if commits != base_commits or (seeds and seeds[0].files != seeds[-1].files):
                raise ConcurrentWriteError(self.location)
            snapshot = self._state(commits)
            seed = seeds[-1] if seeds else self._list_seed(if_present=True)
            run["folders"] |= {
                path: label
                for path, label in snapshot.folders.items()
                if not includes_section(sections, label)
            }
            run["batches"] = (
                seed.after_rewrite(snapshot.batches, sections)
                if seed
                else snapshot.batches
            )
            run["appends_seen"] = [
                commit.attempt for commit in commits if commit.mode == "append"
            ]
        commit = _Commit(
            f"{self._next_version(commits):012d}", mode, _digest(run_key), attempt_id
        )
        self._log.publish_text(commit.name, json.dumps(run))
        return run["report"]

    def _write_files(
        self,
        df: DataFrame,
        folder: str,
        counts: Mapping[str, Column],
        buckets: Buckets | None,
    ) -> dict:
        observation = Observation()
        is_partitioned = self._sections != SectionSpec()
        if is_partitioned:
            df = df.withColumn(_SECTION_COLUMN, self.section)
        if self._sections.are_many and not buckets:
            df = df.hint("rebalance", _SECTION_COLUMN)
        writer = df.observe(observation, *alias_columns(counts)).write.partitionBy(
            [_SECTION_COLUMN] if is_partitioned else []
        )
        if buckets:
            buckets.write(writer, f"{self.location}/{folder}")
        else:
            writer.parquet(f"{self.location}/{folder}")
        return observation.get

    def _state(self, commits: list[_Commit]) -> _TableSnapshot:
        last_rewrite = max(
            (index for index, commit in enumerate(commits) if commit.mode == "rewrite"),
            default=None,
        )
        superseded = (
            set()
            if last_rewrite is None
            else set(self._taken_in(commits[: last_rewrite + 1]))
        )
        runs = [self._open(commit) for commit in commits if commit not in superseded]
        folders = {
            path: label for run in runs for path, label in run["folders"].items()
        }
        batches = [batch for run in runs for batch in run.get("batches", ())]
        return _TableSnapshot(folders, batches, {run["division"] for run in runs})

    def _taken_in(self, commits: list[_Commit]) -> list[_Commit]:
        """Return the commits superseded by the rewrite at the end of ``commits``.

        An append that the rewrite did not see stays active, even if it sorts earlier.
        """
        *prior_commits, rewrite = commits
        seen_appends = set(self._open(rewrite)["appends_seen"])
        return [
            commit
            for commit in prior_commits
            if commit.mode == "rewrite" or commit.attempt in seen_appends
        ]

    def _note(self, commits: list[_Commit], key: str) -> object | None:
        reports = (
            run["earlier_notes"] | run["report"]
            for run in map(self._open, reversed(commits))
        )
        return next((report[key] for report in reports if key in report), None)

    def _list_seed(self, if_present: bool = False) -> SeedSnapshot | None:
        if self.seed is None or (
            if_present and not SharedPath(self.spark, self.seed).exists()
        ):
            return None
        return SeedSnapshot(self.spark, self.seed, self.schema)

    def _sections_in(self, folder: str) -> dict[str, str]:
        if self._sections == SectionSpec():
            return {folder: WHOLE}
        names = SharedPath(self.spark, f"{self.location}/{folder}").names()
        return {
            f"{folder}/{name}": name.removeprefix(f"{_SECTION_COLUMN}=")
            for name in names
        }

    def _commits(self) -> list[_Commit]:
        """List commits by version, with rewrites before appends on ties. Keep only the first attempt of each run."""
        commits = (_Commit(*name.split("-")) for name in self._log.names())
        first_attempts = {}
        for commit in sorted(
            commits, key=lambda commit: (commit.version, commit.mode == "append")
        ):
            first_attempts.setdefault(commit.run_digest, commit)
        return list(first_attempts.values())

    @staticmethod
    def _next_version(commits: list[_Commit]) -> int:
        return int(commits[-1].version) + 1 if commits else 0

    def _open(self, commit: _Commit) -> dict:
        return json.loads(_read_commit_text(self.spark, f"{self._log}/{commit.name}"))

    def _retired(self, run_digest: str) -> dict | None:
        file = self._log / f"_retired/{run_digest}"
        return json.loads(file.read_text()) if file.exists() else None

    def _find(self, commits: list[_Commit], run_key: str) -> dict | None:
        digest = _digest(run_key)
        if matches := [commit for commit in commits if commit.run_digest == digest]:
            return self._open(matches[0])
        return self._retired(digest) if commits and int(commits[-1].version) else None

    def _committed(self, run_key: str) -> dict:
        if run := self._find(self._commits(), run_key):
            return run
        raise KeyError(f"{self.location} has no run {run_key!r}")

    def _empty(self) -> DataFrame:
        return self.spark.sql(
            f"SELECT inline(CAST(array() AS array<{self.schema.simpleString()}>)) LIMIT 0"
        )

    def _check_columns(self, df: DataFrame) -> None:
        expected = {
            (field.name, field.dataType.simpleString()) for field in self.schema
        }
        if missing := expected - set(df.dtypes):
            raise ValueError(
                f"rows for {self.location} lack the columns {sorted(missing)}"
            )
