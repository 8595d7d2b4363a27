"""Incrementally load profile uploads into the user history, by streaming or by polling the staging table.

Each user's open version is kept in Spark's keyed state and appended to the stored history only once it
is closed, so a micro-batch's I/O scales with its changes rather than with the number of users. Both modes
track a cursor, the latest upload timestamp loaded so far. The cursor is part of the history's commit, so
the two advance atomically.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stockhouse.functions.columns import alias_columns
from stockhouse.functions.run_keys import INITIAL_CURSOR, cursor_text, profile_run_key
from stockhouse.functions.times import moment, parse_utc
from stockhouse.jobs.user_history import (
    close_superseded_versions,
    first_uploads,
    find_unloaded_versions,
    build_upload_versions,
    uploads_between,
)
from stockhouse.operators.changes import CLOSED, INSERTED, KEPT, with_action
from stockhouse.operators.groups import last_per_key
from stockhouse.operators.joins import anti_join
from stockhouse.schemas import OPEN_END_DATE, USER_ATTRIBUTES
from stockhouse.sources.sections import CURRENT
from stockhouse.sources.streamed_table import held_by
from stockhouse.sources.tables import ConcurrentWriteError
from stockhouse.sources.warehouse import Warehouse
from stockhouse.streaming.keyed_state import (
    STATE_VALUE_EXPRS,
    StagedBatch,
    KeyedValueState,
)

log = logging.getLogger(__name__)

# Per-user state operations, in order: bootstrap from a stored version, close it at a timestamp, open a new one.
_ADOPT, _CLOSE, _OPEN = range(3)
_STATE_COLUMNS = [*USER_ATTRIBUTES, "start_date"]
_STATE_TO_VERSION_EXPRS = [
    *STATE_VALUE_EXPRS,
    f"TIMESTAMP_NTZ '{OPEN_END_DATE}' AS end_date",
    "true AS is_current",
]


class ProfileLoader(KeyedValueState):
    """Loads uploads after the cursor with the same semantics as ``load_user_history``.

    The first load bootstraps the state from every user with exactly one current version. Versions with a null
    user ID and extra current versions in a corrupt history stay in files, which are rewritten only if one closes.
    """

    def __init__(self, warehouse: Warehouse, initial: datetime = INITIAL_CURSOR):
        self._history = warehouse.table("dim_user_history")
        self._initial = initial
        super().__init__(
            warehouse,
            ["user_id"],
            StructType([self._history.schema[name] for name in _STATE_COLUMNS]),
        )

    def cursor(self) -> datetime:
        """Finish any pending load and return the current cursor."""
        self.catch_up()
        return self._stored_cursor(self._initial)

    def poll(self) -> dict:
        """Load all ``stg_userprofile`` rows timestamped after the cursor. Write nothing if there are none."""
        uploads = self.warehouse.read("stg_userprofile")
        cursor = self.cursor()
        summary = summarize_pending_uploads(uploads, cursor)
        metrics = (
            summary.withColumn("run_key", profile_run_key(F.col("cursor")))
            .first()
            .asDict()
        )
        return (
            self._load(uploads, cursor, metrics["run_key"], metrics)
            if metrics["new_rows"]
            else {"new_rows": 0}
        )

    def load_increment(self, uploads: DataFrame, run_key: str) -> dict:
        """Load any uploads with a non-null user ID and a timestamp after the cursor. Count the rest as skipped."""
        cursor = self.cursor()
        if existing_report := self._history.report(run_key):
            return existing_report
        is_new = F.col("user_id").isNotNull() & (F.col("upload_date") > moment(cursor))
        metrics = (
            uploads.agg(
                F.count_if(is_new).alias("new_rows"),
                (F.count("*") - F.count_if(is_new)).alias("skipped_rows"),
                cursor_text(
                    F.coalesce(
                        F.max(F.when(is_new, F.col("upload_date"))), moment(cursor)
                    )
                ).alias("cursor"),
            )
            .first()
            .asDict()
        )
        log.info("%s: %s", run_key, metrics)
        return (
            self._load(uploads.dropna(subset="user_id"), cursor, run_key, metrics)
            if metrics["new_rows"]
            else metrics
        )

    def name(self) -> str:
        """Return the state name. The state resets under a new name whenever another job takes over the open versions."""
        owner = self._history.holder()
        return (
            owner.partition("/")[0]
            if owner
            else f"open_versions_since_{self._history.version()}"
        )

    def confirm(self, notes: dict) -> None:
        expected_cursor = parse_utc(notes["after"])
        if (
            self._stored_cursor(expected_cursor) != expected_cursor
            or self.name() != notes["state"]
        ):
            raise ConcurrentWriteError(self._history.location)

    def replacements(self, requests: DataFrame, previous_state: DataFrame) -> DataFrame:
        still_open_version = F.when(F.isnull("closed_at"), F.col("before"))
        return _compute_version_changes(requests, previous_state).withColumn(
            "held", F.coalesce("opened", still_open_version)
        )

    def commit(self, batch: StagedBatch, responses: DataFrame, batch_id: int) -> None:
        if self._history.report(batch.run_key):
            return
        self.confirm(batch.notes)
        step = F.col("step")
        closed_at = F.col("closed_at")
        is_first_load = not self._history.holder()
        is_evicted = F.isnotnull("before") & (
            closed_at.isNotNull() | F.isnotnull("opened")
        )
        version_changes = _compute_version_changes(batch.requests, responses).filter(
            is_evicted
        )
        evicted_versions = version_changes.select(
            "user_id", "before.*", closed_at
        ).withColumns(
            {
                "end_date": F.coalesce(closed_at, moment(OPEN_END_DATE)),
                "is_current": closed_at.isNull(),
                "action": F.when(closed_at.isNull(), KEPT).otherwise(CLOSED),
            }
        )
        rows = with_action(
            batch.rows.filter(~_belongs_in_state()), INSERTED
        ).unionByName(evicted_versions.drop("closed_at"))

        stored_versions = self._history.stored([CURRENT])
        needs_rewrite = False
        if stored_versions.inputFiles():
            if is_first_load:
                bootstrap_requests = batch.requests.filter(step == _ADOPT)
                stored_versions = anti_join(
                    stored_versions, bootstrap_requests, ["user_id", "start_date"]
                )
            close_requests = batch.requests.filter(step == _CLOSE).withColumnRenamed(
                "start_date", "upload_date"
            )
            stored_versions = close_superseded_versions(stored_versions, close_requests)
            needs_rewrite = (
                is_first_load
                or not stored_versions.filter(F.col("action") == CLOSED).isEmpty()
            )

        counts = dict.fromkeys(
            ["rows_closed", "rows_updated"], F.count_if(F.col("action") == CLOSED)
        )
        state_ref = held_by(self.checkpoint(), batch_id, _STATE_TO_VERSION_EXPRS)
        notes = batch.notes | state_ref | {"rows_inserted": batch.row_count}
        if needs_rewrite:
            self._history.rewrite(
                rows.unionByName(stored_versions),
                batch.run_key,
                [CURRENT],
                counts,
                notes,
            )
        else:
            self._history.append(rows, batch.run_key, counts, notes)

    def _load(
        self, uploads: DataFrame, cursor: datetime, run_key: str, metrics: dict
    ) -> dict:
        next_cursor = parse_utc(metrics["cursor"])
        is_first_load = not self._history.holder()
        state_name = self.name()
        new_uploads = uploads_between(uploads, cursor, next_cursor)
        latest_start = (
            self._newest_start()
            if is_first_load
            else self._history.latest_note("newest_start")
        )
        # These uploads can already be in the history only if other loads have advanced it past the cursor.
        if parse_utc(latest_start) > cursor:
            versions = find_unloaded_versions(
                uploads, self._history.read(), cursor, next_cursor
            )
        else:
            versions = build_upload_versions(new_uploads, metrics["new_rows"])

        def build_requests(staged_versions: DataFrame) -> DataFrame:
            close_requests = (
                first_uploads(new_uploads)
                .toDF("user_id", "start_date")
                .withColumn("step", F.lit(_CLOSE))
            )
            upsert_requests = _to_state_requests(
                staged_versions.filter(_belongs_in_state()), _OPEN
            )
            if is_first_load:
                upsert_requests = upsert_requests.union(
                    _to_state_requests(self._sole_current_versions(), _ADOPT)
                )
            return upsert_requests.unionByName(close_requests, allowMissingColumns=True)

        notes = metrics | {
            "after": cursor.isoformat(),
            "state": state_name,
            "newest_start": latest_start,
        }
        self.hand_over(run_key, versions, build_requests, notes)
        report = self._history.report(run_key)
        log.info("profile uploads loaded: %s", report)
        return report

    def _stored_cursor(self, initial: datetime) -> datetime:
        stored = self._history.latest_note("cursor")
        return parse_utc(stored) if stored else initial

    def _newest_start(self) -> str:
        stored_versions = self._history.stored()
        latest_start = (
            stored_versions.agg(F.max("start_date")).first()[0]
            if stored_versions.inputFiles()
            else None
        )
        return (latest_start or datetime.min).isoformat()

    def _sole_current_versions(self) -> DataFrame:
        current_versions = self._history.stored([CURRENT]).dropna(
            subset=["user_id", "start_date"]
        )
        is_single_open_version = (F.count("*") == 1) & F.bool_and(
            F.col("end_date") == moment(OPEN_END_DATE)
        )
        return last_per_key(
            current_versions,
            ["user_id"],
            _STATE_COLUMNS,
            is_sole=is_single_open_version,
        ).filter("is_sole")


def summarize_pending_uploads(
    uploads: DataFrame, cursor: datetime, **extra_aggs: Column
) -> DataFrame:
    """Return one row with the count of ``new_rows`` after the cursor, the next ``cursor`` and any ``extra_aggs``.

    The filter is pushed down to the scan, which skips files that contain only older timestamps.
    """
    next_cursor = cursor_text(F.coalesce(F.max("upload_date"), moment(cursor)))
    pending_uploads = uploads.filter(F.col("upload_date") > moment(cursor))
    return pending_uploads.agg(
        F.count("*").alias("new_rows"),
        next_cursor.alias("cursor"),
        *alias_columns(extra_aggs),
    )


def poll_uploads(warehouse: Warehouse, initial: datetime = INITIAL_CURSOR) -> dict:
    """Poll ``stg_userprofile`` once, using the ``initial`` cursor if none has been stored yet."""
    return ProfileLoader(warehouse, initial).poll()


def follow_profiles(
    warehouse: Warehouse, uploads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the stream that loads ``stg_userprofile`` rows into the user history."""
    loader = ProfileLoader(warehouse)
    return loader.follow("user_history", uploads, loader.load_increment, every)


def _belongs_in_state() -> Column:
    return F.col("is_current") & F.col("user_id").isNotNull()


def _to_state_requests(versions: DataFrame, step: int) -> DataFrame:
    return versions.select("user_id", *_STATE_COLUMNS, F.lit(step).alias("step"))


def _compute_version_changes(
    requests: DataFrame, previous_state: DataFrame
) -> DataFrame:
    """Return each user's previous open version (``before``), its ``closed_at`` time and the newly ``opened`` version.

    Each is null where it does not apply. Only an empty state is bootstrapped, so no user has both a
    bootstrapped version and one already in the state.
    """

    def get_step_value(step: int, value: Column) -> Column:
        return F.max(F.when(F.col("step") == step, value))

    version = F.struct(*_STATE_COLUMNS)
    close_time = get_step_value(_CLOSE, F.col("start_date"))
    previous_version = get_step_value(_ADOPT, version)
    return (
        requests.unionByName(_to_state_requests(previous_state, _ADOPT))
        .groupBy("user_id")
        .agg(
            previous_version.alias("before"),
            F.when(previous_version["start_date"] < close_time, close_time).alias(
                "closed_at"
            ),
            get_step_value(_OPEN, version).alias("opened"),
        )
    )
