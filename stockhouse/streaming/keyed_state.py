"""Per-key state in Spark's state store, where the cost of a micro-batch depends only on the keys it touches.

A stateful operator receives all rows for a key in one task, and a stream cannot sort, aggregate or re-read
a dimension upstream of it, so this module chains two streams. The upstream one preprocesses each micro-batch
with regular batch plans, which distribute skewed keys, and stages a few *requests* per key in a directory.
The stateful one applies those requests to the state and commits the responses with the micro-batch's rows.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stockhouse.session import (
    STATE_STORE_SETTINGS,
    add_package_to_worker_path,
    with_settings,
)
from stockhouse.sources.files import NewFolder, SharedPath
from stockhouse.sources.scratch import materialize, scratch_scope
from stockhouse.sources.warehouse import Warehouse
from stockhouse.streaming import runner

# Flag column: true for the marker rows added by ``with_first_seen_markers``, false for all other rows.
IS_FIRST_SEEN = "is_sighting"

_INBOX = "inbox"
_WAITING = "inbox/waiting"
_ABOUT = "_increment.json"

# SQL expressions over Spark's state reader that select the non-empty keys of a ``KeyedValueState`` and their values.
STATE_VALUE_EXPRS = ["key.*", "inline(array_compact(array(value.max.held)))"]

# A long-running stream uses changelog checkpointing, since Spark has time to take snapshots between batches.
_LONG_RUNNING_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.pollingDelay": "100ms",
}


@dataclass(frozen=True)
class StagedBatch:
    """A micro-batch that is staged in storage until the stateful stream has processed it."""

    run_key: str
    rows: DataFrame
    row_count: int
    requests: DataFrame
    notes: dict


class KeyedState(ABC):
    """Base class for the stateful stream. Subclasses define the stateful operator and the commit logic.

    A batch is submitted by renaming its requests directory to the single path the stream watches. A batch left
    there by a crash is replayed from the same files and the same state, so it produces the same responses.
    """

    _output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._every: str | None = None
        self._running: dict[str, StreamingQuery] = {}

    @abstractmethod
    def name(self) -> str:
        """Return the name of the directory that stores the state and the pending batch."""

    @abstractmethod
    def answer(self, requests: DataFrame) -> DataFrame:
        """Apply the stateful operator to the request stream."""

    @abstractmethod
    def commit(self, batch: StagedBatch, responses: DataFrame, batch_id: int) -> None:
        """Write the results under the batch's run key. Called again after a crash."""

    def confirm(self, notes: dict) -> None:
        """Raise if a concurrent job invalidated the batch with these notes while it was being prepared."""

    def checkpoint(self) -> str:
        """Return the checkpoint name that Spark's state reader uses to locate the state."""
        return f"{self.name()}/checkpoint"

    def follow(
        self,
        name: str,
        stream: DataFrame,
        handler: runner.BatchHandler,
        every: str | None,
    ) -> StreamingQuery:
        """Start the upstream stream. If it is long-running, the stateful one also stays up with its state loaded."""
        self._every = every and runner.IMMEDIATE_TRIGGER
        return _ChainedQuery(
            runner.start(self.warehouse, name, stream, handler, every), self.stop
        )

    def hand_over(
        self,
        run_key: str,
        rows: DataFrame,
        build_requests: Callable[[DataFrame], DataFrame],
        notes: dict,
    ) -> None:
        """Stage the rows and the requests built from them, then block until the results are committed.

        Nothing is committed if there are neither rows nor requests.
        """
        self.catch_up()
        spark, root = self.warehouse.spark, self._root()
        folder = NewFolder(spark, f"{root}/increments", "increment")
        row_count = _write_and_count(rows, f"{folder}/rows")
        requests = build_requests(
            spark.read.schema(rows.schema).parquet(f"{folder}/rows")
        )
        if _write_and_count(requests, f"{folder}/requests") or row_count:
            metadata = {
                "folder": folder.name,
                "run_key": run_key,
                "row_count": row_count,
                "notes": notes,
            }
            schemas = {
                "rows": rows.schema.jsonValue(),
                "requests": requests.schema.jsonValue(),
            }
            (folder / "requests").publish_text(_ABOUT, json.dumps(metadata | schemas))
            (root / _INBOX).make_folder()
            self.confirm(notes)
            (folder / "requests").move_to(root / _WAITING)
            self._finish(root)
        folder.discard()

    def catch_up(self) -> None:
        """Process the pending batch left by a previous run, if any."""
        if ((root := self._root()) / _WAITING).exists():
            self._finish(root)

    def stop(self) -> None:
        while self._running:
            self._running.popitem()[1].stop()

    def _root(self) -> SharedPath:
        return SharedPath(
            self.warehouse.spark, self.warehouse.stream_folder(self.name())
        )

    def _finish(self, root: SharedPath) -> None:
        query = self._running.get(str(root))
        if not (query and query.isActive):
            self.stop()
            query = self._running[str(root)] = self._start(root)
        query.processAllAvailable()
        if not query.isActive:
            raise RuntimeError(
                f"the stream of {root} was stopped before its increment was done"
            )
        if not self._every:
            query.stop()
        (root / _WAITING).move_to(
            root / f"increments/{_read_pending_metadata(root)['folder']}/requests"
        )

    def _start(self, root: SharedPath) -> StreamingQuery:
        spark = self.warehouse.spark

        def process_batch(responses: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self._take(root, responses, batch_id)

        add_package_to_worker_path(spark)
        session = with_settings(
            spark,
            STATE_STORE_SETTINGS | (_LONG_RUNNING_SETTINGS if self._every else {}),
        )
        reader = session.readStream.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        requests = reader.schema(
            self._inbox_schema(_read_pending_batch(spark, root).requests)
        ).parquet(str(root / _INBOX))
        checkpoint = self.warehouse.stream_folder(self.checkpoint())
        return runner.start_with_checkpoint(
            checkpoint,
            self.answer(requests),
            process_batch,
            runner.IMMEDIATE_TRIGGER,
            self._output_mode,
        )

    def _inbox_schema(self, requests: DataFrame) -> StructType:
        return requests.schema

    def _take(self, root: SharedPath, responses: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        # Spark commits the state when the responses are evaluated, so evaluate them exactly once.
        self.commit(
            _read_pending_batch(spark, root), materialize(responses, spark), batch_id
        )


class KeyedValueState(KeyedState):
    """State with one row of ``values`` per key, read and updated by regular batch plans.

    A built-in aggregation keeps the latest values for each key, which avoids a Python call per key.
    An aggregation emits only its updated result, so each staged batch takes two micro-batches. The first
    carries no values and looks up the current state of the requested keys. The second writes the
    ``replacements``, then ``commit`` receives the previous values of the keys that had any as its responses.
    """

    _output_mode = "update"

    def __init__(self, warehouse: Warehouse, keys: Sequence[str], values: StructType):
        super().__init__(warehouse)
        self._keys, self._values = keys, values

    @abstractmethod
    def replacements(self, requests: DataFrame, previous_state: DataFrame) -> DataFrame:
        """Return one row per changed key, with its new values in the ``held`` struct, or null to clear them."""

    def answer(self, requests: DataFrame) -> DataFrame:
        return requests.groupBy(*self._keys).agg(F.max("entry").alias("entry"))

    def _inbox_schema(self, requests: DataFrame) -> StructType:
        entry_schema = StructType().add("batch_id", "long").add("held", self._values)
        return StructType([requests.schema[key] for key in self._keys]).add(
            "entry", entry_schema
        )

    def _take(self, root: SharedPath, responses: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        batch = _read_pending_batch(self.warehouse.spark, root)
        folder = root / f"increments/{_read_pending_metadata(root)['folder']}"
        state_rows = responses.filter(F.isnotnull("entry.held")).select(
            *self._keys, "entry.held.*"
        )

        def read_previous_state() -> DataFrame:
            return spark.read.schema(state_rows.schema).parquet(f"{folder}/held")

        # Spark commits the state when the responses are evaluated, so each micro-batch evaluates them exactly once.
        if (root / f"{_WAITING}/for_batch_{batch_id}").exists():
            responses.write.save(format="noop", mode="append")
            self.commit(batch, read_previous_state(), batch_id)
        else:
            _publish(
                state_rows, folder / "held", NewFolder(spark, str(folder), "draft")
            )
            values = F.col("held").cast(self._values)
            entry = F.struct(
                F.lit(batch_id).cast("long").alias("batch_id"), values.alias("held")
            )
            entries = self.replacements(batch.requests, read_previous_state()).select(
                *self._keys, entry.alias("entry")
            )
            _publish(
                entries,
                root / f"{_WAITING}/for_batch_{batch_id + 1}",
                NewFolder(spark, str(folder), "draft"),
            )


def with_first_seen_markers(
    events: DataFrame, keys: Sequence[str], counts: Column | None = None
) -> DataFrame:
    """Add a key-only marker row, flagged ``IS_FIRST_SEEN``, to the micro-batch in which each key first appears.

    Only events matching the ``counts`` predicate produce markers. No second stream is needed, and the handler
    can still choose among a new key's events. The handler must evaluate each micro-batch exactly once.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    event_keys = (events if counts is None else events.filter(counts)).select(*keys)
    # Streaming deduplication runs only after the shuffle, so deduplicate locally first to reduce skew from hot keys.
    markers = (
        event_keys.mapInArrow(deduplicate_batches, event_keys.schema)
        .dropDuplicates()
        .withColumn(IS_FIRST_SEEN, F.lit(True))
    )
    return events.withColumn(IS_FIRST_SEEN, F.lit(False)).unionByName(
        markers, allowMissingColumns=True
    )


def _write_and_count(rows: DataFrame, folder: str) -> int:
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.parquet(folder)
    return observation.get["rows"]


def _publish(rows: DataFrame, target: SharedPath, draft: NewFolder) -> None:
    """Evaluate the rows, then publish them atomically unless an attempt before a crash already did."""
    rows.write.parquet(f"{draft}/rows")
    if not target.exists():
        (draft / "rows").move_to(target)
    draft.discard()


def _read_pending_metadata(root: SharedPath) -> dict:
    return json.loads((root / _WAITING / _ABOUT).read_text())


def _read_pending_batch(spark: SparkSession, root: SharedPath) -> StagedBatch:
    fields = _read_pending_metadata(root)
    folders = {
        "rows": f"{root}/increments/{fields.pop('folder')}/rows",
        "requests": f"{root}/{_WAITING}",
    }
    for field_name, folder in folders.items():
        fields[field_name] = spark.read.schema(
            StructType.fromJson(fields[field_name])
        ).parquet(folder)
    return StagedBatch(**fields)


class _ChainedQuery(StreamingQuery):
    """Wraps the upstream query so that the downstream stateful query stops when it terminates."""

    def __init__(self, first: StreamingQuery, stop_downstream: Callable[[], None]):
        super().__init__(first._jsq)
        self._stop_second = stop_downstream

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        try:
            return super().awaitTermination(timeout)
        finally:
            if not self.isActive:
                self._stop_second()

    def stop(self) -> None:
        super().stop()
        self._stop_second()
