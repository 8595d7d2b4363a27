"""Single entry point for orchestrating a warehouse-wide refresh."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse.functions.messages import format_delivery_failure
from stockhouse.jobs.deliveries import load_delivery
from stockhouse.jobs.failures import record_run, report_failure
from stockhouse.jobs.low_stock import check_low_stock
from stockhouse.jobs.reconciliation import send_digest
from stockhouse.jobs.search_sync import sync_search_index
from stockhouse.jobs.user_history import load_user_history
from stockhouse.session import run_concurrently
from stockhouse.sources.feeds import INVENTORY_FEED, LOAD, PRODUCT_FEED, Feed
from stockhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Load chains run concurrently, followed by the check chains. Each job in a chain depends on the previous one.
LOAD_CHAINS = [["product_load", "search_sync"], ["inventory_load"], ["user_history"]]
CHECK_CHAINS = [["low_stock"], ["reconciliation"]]
JOBS = [job for chain in LOAD_CHAINS + CHECK_CHAINS for job in chain]

CHANGED_TABLES = [
    "stg_products",
    "stg_inventory",
    "dim_products_history",
    "dim_warehouses",
    "dim_user_history",
    "product_search_index",
    "alert_history",
]


class DeliveryNotLoadedError(RuntimeError):
    """Raised when a delivery is rejected, or is staged but cannot be versioned."""


@dataclass(frozen=True)
class Refresh:
    """A refresh run, identified by its ``clock`` timestamp. Rerunning it resumes where it stopped.

    ``profile_range`` holds the bounds for ``load_user_history``. A load with no input is a no-op.
    """

    warehouse: Warehouse
    clock: datetime
    product_path: str | None = None
    inventory_path: str | None = None
    profile_range: Sequence[str] | None = None

    def run(self, jobs: Collection[str] = JOBS) -> dict[str, str]:
        """Run the selected jobs in dependency order and return the status of each.

        A failed job queues a notification and cancels only its downstream jobs in the same chain.
        """
        if unknown := set(jobs) - set(JOBS):
            raise ValueError(f"unknown jobs {sorted(unknown)}; choose from {JOBS}")
        self._start()
        statuses = {}
        for stage in (LOAD_CHAINS, CHECK_CHAINS):
            tasks = (
                partial(self._run_chain, [job for job in chain if job in jobs])
                for chain in stage
            )
            for chain_statuses in run_concurrently(self.warehouse.spark, *tasks):
                statuses |= chain_statuses
        return statuses

    def account(self) -> DataFrame:
        """Return a row count audit for each refreshed table: rows before, inserted, closed and after.

        The counts reconcile unless rows were lost or another job modified the table in the meantime.
        """
        baseline = self._start()

        def audit_table(name: str) -> DataFrame:
            table = self.warehouse.table(name)
            reports = table.reports_by(
                self._own.writer, since=baseline["versions"][name]
            )
            metrics = {
                "rows_before": baseline["rows"].get(name, 0),
                "rows_inserted": sum(
                    report.get("rows_inserted", report["rows_written"])
                    for report in reports
                ),
                "rows_closed": sum(report.get("rows_closed", 0) for report in reports),
            }
            metric_cols = (
                F.lit(value).cast("bigint").alias(metric)
                for metric, value in metrics.items()
            )
            return table.read().agg(
                F.lit(name).alias("table_name"),
                *metric_cols,
                F.count("*").alias("rows_after"),
            )

        return reduce(DataFrame.union, map(audit_table, CHANGED_TABLES))

    @property
    def _own(self) -> Warehouse:
        """A warehouse handle that tags commits with this refresh's writer ID."""
        return replace(self.warehouse, writer=self._run_key("writes"))

    def _actions(self) -> dict[str, Callable[[], object]]:
        return {
            "product_load": lambda: self._load(PRODUCT_FEED, self.product_path),
            "search_sync": lambda: sync_search_index(
                self._own, self.clock, set_conflicts_aside=True
            ),
            "inventory_load": lambda: self._load(INVENTORY_FEED, self.inventory_path),
            "user_history": lambda: self.profile_range
            and load_user_history(self._own, *self.profile_range),
            "low_stock": lambda: check_low_stock(self._own, self.clock),
            "reconciliation": lambda: send_digest(self._own, self.clock),
        }

    def _load(self, feed: Feed, path: str | None) -> None:
        if path is None:
            return
        report = load_delivery(self._own, feed, path, self.clock)
        if report["verdict"] != LOAD:
            raise DeliveryNotLoadedError(format_delivery_failure(report))

    def _run_chain(self, chain: list[str]) -> dict[str, str]:
        statuses = {}
        for job in chain:
            if all(status == "SUCCESS" for status in statuses.values()):
                statuses[job] = self._run_job(job)
            else:
                record_run(
                    self.warehouse,
                    job,
                    "CANCELED",
                    self.clock,
                    f"{self._run_key(job)}/canceled",
                )
                statuses[job] = "CANCELED"
        return statuses

    def _run_job(self, job: str) -> str:
        if self.warehouse.table("run_events").report(self._run_key(job)) is None:
            try:
                self._actions()[job]()
            except Exception as error:
                log.exception("%s failed", job)
                report_failure(self.warehouse, job, self.clock, error)
                return "FAILURE"
            record_run(self.warehouse, job, "SUCCESS", self.clock, self._run_key(job))
        return "SUCCESS"

    def _start(self) -> dict:
        """Return the baseline table ``versions`` and row counts (``rows``), recording them on the first attempt."""
        events = self.warehouse.table("run_events")
        if existing_report := events.report(self._run_key("start")):
            return existing_report
        tables = {name: self.warehouse.table(name) for name in CHANGED_TABLES}
        tagged_rows = reduce(
            DataFrame.union,
            (
                table.read().select(F.lit(name).alias("name"))
                for name, table in tables.items()
            ),
        )
        baseline = {
            "versions": {name: table.version() for name, table in tables.items()},
            "rows": dict(tagged_rows.groupBy("name").count().collect()),
        }
        return events.append(
            events.row().limit(0), self._run_key("start"), notes=baseline
        )

    def _run_key(self, job: str) -> str:
        return f"refresh/{self.clock.isoformat()}/{job}"
