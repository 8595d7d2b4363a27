"""Streaming low-stock alerts.

Alert state never expires, so it is kept in keyed state without a watermark. Each micro-batch is
pre-aggregated to one request per key, so even a hot product-warehouse pair is spread across many tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stockhouse import change_log
from stockhouse.change_log import LEVEL, ORDER_COLUMNS
from stockhouse.dimensions import PRODUCT, WAREHOUSE, with_names
from stockhouse.functions import messages
from stockhouse.functions.columns import all_not_null
from stockhouse.functions.times import interval, truncate_to_minute
from stockhouse.jobs.low_stock import low_stock, record_alerts
from stockhouse.operators.joins import lookup_join, prefilter_by_keys
from stockhouse.operators.timeline import Timeline, running_sum
from stockhouse.schemas import (
    LOW_STOCK_THRESHOLD,
    NAME_COLUMNS,
    INVENTORY_KEYS,
    RESTOCKED_THRESHOLD,
)
from stockhouse.sources.files import SharedPath
from stockhouse.sources.outbox import Outbox
from stockhouse.sources.warehouse import Warehouse
from stockhouse.streaming.keyed_state import StagedBatch, KeyedState, KeyedValueState


def get_low_stock_by_minute(
    fact: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    threshold: int = LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Return low-stock rows as candidate alerts, timestamped at the end of their minute, before any suppression."""
    low_stock_rows = low_stock(fact, threshold).dropna(subset="start_date")
    products = prefilter_by_keys(
        products,
        low_stock_rows.select(F.col(PRODUCT.fact_key).alias(PRODUCT.surrogate_key)),
    )
    checked_at = truncate_to_minute(F.col("start_date")) + interval(
        timedelta(minutes=1)
    )
    enriched_rows = with_names(low_stock_rows, products, warehouses)
    return enriched_rows.select(
        *NAME_COLUMNS,
        F.col("stock_level").alias("quantity"),
        checked_at.alias("alerted_at"),
    )


class AlertDeduplicator(KeyedState):
    """Alerts only in the first low-stock minute of each product-warehouse name pair. Rows with a null name always alert.

    The state is bootstrapped from ``alert_history``, which is re-read only after another job modifies it.
    """

    def __init__(self, warehouse: Warehouse, threshold: int = LOW_STOCK_THRESHOLD):
        super().__init__(warehouse)
        self._threshold = threshold

    def check(self, fact: DataFrame, run_key: str) -> None:
        """Queue and record the alerts for a micro-batch of fact rows."""
        self.catch_up()
        history = self.warehouse.table("alert_history")
        if history.report(run_key):
            return
        revision = history.revision()

        def build_requests(candidate_alerts: DataFrame) -> DataFrame:
            alerts = candidate_alerts.withColumn("is_alerted", F.lit(False))
            if not self._mark_of(revision).exists():
                alerts = alerts.unionByName(
                    history.read().withColumn("is_alerted", F.lit(True))
                )
            first_check = F.when(~F.bool_or("is_alerted"), F.min("alerted_at"))
            return (
                alerts.dropna(subset=[*NAME_COLUMNS, "alerted_at"])
                .groupBy(*NAME_COLUMNS)
                .agg(first_check.alias("first_check"))
            )

        dimensions = self.warehouse.read(PRODUCT.table), self.warehouse.read(
            WAREHOUSE.table
        )
        self.hand_over(
            run_key,
            get_low_stock_by_minute(fact, *dimensions, self._threshold),
            build_requests,
            {"revision": revision},
        )

    def name(self) -> str:
        return "alerted_names"

    def answer(self, requests: DataFrame) -> DataFrame:
        return requests.dropDuplicates(NAME_COLUMNS)

    def commit(self, batch: StagedBatch, responses: DataFrame, batch_id: int) -> None:
        should_alert = (F.col("alerted_at") == F.col("first_check")) | ~all_not_null(
            NAME_COLUMNS
        )
        new_alerts = (
            lookup_join(batch.rows, responses.dropna(), NAME_COLUMNS)
            .filter(should_alert)
            .drop("first_check")
        )
        record_alerts(self.warehouse, new_alerts, batch.run_key)
        own_commit_count = (
            1 if self.warehouse.table("alert_history").report(batch.run_key) else 0
        )
        self._mark_of(batch.notes["revision"] + own_commit_count).make_folder()

    def _mark_of(self, revision: int) -> SharedPath:
        """Return the path of the marker that exists once the state contains all names in the history at this revision."""
        return self._root() / f"in_step_with/{revision}"


def alert_once(
    warehouse: Warehouse,
    fact: DataFrame,
    every: str | None = None,
    threshold: int = LOW_STOCK_THRESHOLD,
) -> StreamingQuery:
    """Start the stream over fact rows that alerts once per product and warehouse name."""
    deduplicator = AlertDeduplicator(warehouse, threshold)
    return deduplicator.follow(
        "stock_alerts", low_stock(fact, threshold), deduplicator.check, every
    )


def find_shortage_transitions(
    log: DataFrame,
    threshold: int = LOW_STOCK_THRESHOLD,
    rearm_at: int = RESTOCKED_THRESHOLD,
) -> DataFrame:
    """Return each inventory key's transitions to low or restocked, with ``is_low`` and a running ``shortages`` count.

    Levels between the two thresholds do not change the status (hysteresis), so they are dropped. The rest form
    alternating runs of low and restocked levels, and the first change in each run is a transition. A transition's
    sequence number therefore determines the shortage count and whether the key ``starts_low``.
    """
    is_low = F.col(LEVEL) < threshold
    timeline = Timeline.fit(log, INVENTORY_KEYS, ORDER_COLUMNS, read_once=True)
    low_or_restocked = change_log.filter_valid_changes(log).filter(
        is_low | (F.col(LEVEL) >= rearm_at)
    )
    transitions = change_log.sequence_changes(timeline, low_or_restocked).filter(
        ~is_low.eqNullSafe(F.col("previous_level") < threshold)
    )
    return timeline.scan(transitions, turn=running_sum(F.lit(1))).select(
        *INVENTORY_KEYS,
        *ORDER_COLUMNS,
        LEVEL,
        is_low.alias("is_low"),
        F.floor((F.col("turn") + is_low.cast("int")) / 2).alias("shortages"),
        (is_low == (F.col("turn") % 2 == 1)).alias("starts_low"),
    )


class ShortageMonitor(KeyedValueState):
    """Alerts on each new shortage for an inventory key, suppressing repeat alerts for an ongoing one.

    The state stores each key's low-stock flag and alert count.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        threshold: int = LOW_STOCK_THRESHOLD,
        rearm_at: int = RESTOCKED_THRESHOLD,
    ):
        super().__init__(
            warehouse,
            INVENTORY_KEYS,
            StructType().add("is_low", "boolean").add("alerts", "long"),
        )
        self._limits = threshold, rearm_at

    def check(self, log: DataFrame, run_key: str) -> None:
        """Store and queue the alerts for a micro-batch of changes."""

        def build_requests(transitions: DataFrame) -> DataFrame:
            # Transitions alternate, so their counts determine the first and last status without another sort.
            starts_low = F.min("shortages") > 0
            return transitions.groupBy(*INVENTORY_KEYS).agg(
                starts_low.alias("starts_low"),
                (starts_low == (F.count("*") % 2 == 1)).alias("ends_low"),
                F.max("shortages").alias("shortages"),
            )

        self.catch_up()
        if not self.warehouse.table("shortage_alerts").report(run_key):
            self.hand_over(
                run_key,
                find_shortage_transitions(log, *self._limits),
                build_requests,
                {},
            )

    def name(self) -> str:
        return "armed_pairs"

    def replacements(self, requests: DataFrame, previous_state: DataFrame) -> DataFrame:
        alert_count = F.col("numbered_from") + F.col("shortages")
        is_changed = (F.col("ends_low") != F.col("was_low")) | (
            alert_count != F.col("alerts_before")
        )
        return (
            _with_previous_state(requests, previous_state)
            .filter(is_changed)
            .withColumn("held", F.struct("ends_low", alert_count))
        )

    def commit(self, batch: StagedBatch, responses: DataFrame, batch_id: int) -> None:
        alert_number = F.col("numbered_from") + F.col("shortages")
        alerts_table = self.warehouse.table("shortage_alerts")
        low_transitions = batch.rows.filter("is_low").drop("is_low")
        new_shortages = _with_previous_state(low_transitions, responses).filter(
            alert_number > F.col("alerts_before")
        )
        new_alerts = new_shortages.withColumnsRenamed(
            {LEVEL: "stock_level", "changed_at": "alerted_at"}
        )
        rows = new_alerts.withColumn("alert_no", alert_number.cast("int")).select(
            *alerts_table.schema.names
        )
        if alerts_table.append(rows, batch.run_key)["rows_written"]:
            notifications = alerts_table.written(batch.run_key).select(
                F.format_string("shortage/%s", "cdc_id").alias("message_id"),
                messages.format_stock_alert(
                    *map(F.col, (*INVENTORY_KEYS, "stock_level"))
                ).alias("body"),
            )
            Outbox(self.warehouse).post(notifications, batch.run_key)


def alert_every_shortage(
    warehouse: Warehouse,
    log: DataFrame,
    every: str | None = None,
    threshold: int = LOW_STOCK_THRESHOLD,
    rearm_at: int = RESTOCKED_THRESHOLD,
) -> StreamingQuery:
    """Start the alert stream over time-ordered changes. A key alerts again only after its stock reaches ``rearm_at``."""
    monitor = ShortageMonitor(warehouse, threshold, rearm_at)
    return monitor.follow("shortage_alerts", log, monitor.check, every)


def _with_previous_state(df: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Add each key's previous state (``was_low``, ``alerts_before``) and alert number offset (``numbered_from``)."""
    was_low = F.coalesce("is_low", F.lit(False))
    alert_count = F.coalesce("alerts", F.lit(0))
    alert_offset = alert_count - (was_low & F.col("starts_low")).cast("int")
    state_columns = {
        "was_low": was_low,
        "alerts_before": alert_count,
        "numbered_from": alert_offset,
    }
    return (
        lookup_join(df, previous_state, INVENTORY_KEYS)
        .withColumns(state_columns)
        .drop("is_low", "alerts")
    )
