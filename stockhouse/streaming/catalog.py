"""Registry of the streaming jobs that consume table rows, keyed by name."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from stockhouse.sources.warehouse import Warehouse
from stockhouse.streaming import (
    count_checks,
    profiles,
    run_watch,
    stock_alerts,
    stock_levels,
)
from stockhouse.streaming.backfill import NUM_MICRO_BATCHES, backfill
from stockhouse.streaming.runner import IMMEDIATE_TRIGGER, read_stream


@dataclass(frozen=True)
class StreamSpec:
    """A stream's start function and, for each source table, the SQL expression defining its required arrival order."""

    start: Callable[..., StreamingQuery]
    orders: Mapping[str, str]

    def follow(
        self,
        warehouse: Warehouse,
        landing_dir: str,
        every: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Stream Parquet files from ``landing_dir/TABLE``, reading at most ``max_files`` per micro-batch."""
        source_dfs = (
            read_stream(warehouse.spark, f"{landing_dir}/{table}", table, max_files)
            for table in self.orders
        )
        return self.start(warehouse, *source_dfs, every=every)

    def backfill(
        self,
        warehouse: Warehouse,
        source_dir: str,
        num_batches: int = NUM_MICRO_BATCHES,
    ) -> Warehouse:
        """Replay the historical data in ``source_dir`` through the stream and return the populated warehouse."""
        backfill(
            warehouse.spark,
            source_dir,
            self.orders,
            partial(self.start, warehouse, every=IMMEDIATE_TRIGGER),
            num_batches,
        )
        return warehouse


_LOG_BY_TIME = {"brz_inventory_cdc": "changed_at"}
_LOG_BY_POSITION = {"brz_inventory_cdc": "cdc_id"}
_EVENTS_BY_TIME = {"run_events": "event_time"}
_FACT_BY_MINUTE = {
    "fct_inventory_history": "(start_date - TIMESTAMP_NTZ '0001-01-01') div INTERVAL 1 MINUTE"
}

STREAMS = {
    "user-history": StreamSpec(
        profiles.follow_profiles, {"stg_userprofile": "upload_date"}
    ),
    "stock-alerts": StreamSpec(stock_alerts.alert_once, _FACT_BY_MINUTE),
    "shortage-alerts": StreamSpec(stock_alerts.alert_every_shortage, _LOG_BY_TIME),
    "current-stock": StreamSpec(stock_levels.track_current_stock, _LOG_BY_POSITION),
    "stock-activity": StreamSpec(stock_levels.track_activity, _LOG_BY_POSITION),
    "count-checks": StreamSpec(
        count_checks.check_counts, {"stg_inventory": "last_stock_check", **_LOG_BY_TIME}
    ),
    "failure-alerts": StreamSpec(run_watch.alert_on_failures, _EVENTS_BY_TIME),
    "failure-bursts": StreamSpec(run_watch.alert_on_bursts, _EVENTS_BY_TIME),
    "stuck-runs": StreamSpec(run_watch.alert_on_stuck_runs, _EVENTS_BY_TIME),
}
