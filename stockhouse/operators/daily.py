"""Daily aggregates over multi-day intervals, without exploding each interval into one row per day.

A *span* is a row that is active from day index ``first_day`` (inclusive) to ``stop_day`` (exclusive).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockhouse.functions.times import moment, whole_units_between
from stockhouse.operators.intervals import flatten

_DAY = timedelta(days=1)


@dataclass(frozen=True)
class DailySnapshotSchedule:
    """A schedule of snapshots taken at the same time each day from ``first`` to ``last``. Day indices start at 0."""

    first: datetime
    last: datetime

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def first_seeing(self, timestamp: Column) -> Column:
        """Return the index of the first snapshot at or after ``timestamp``, or ``days`` if it is null or too late."""
        origin = self.first - _DAY + timedelta(microseconds=1)
        day = F.least(
            whole_units_between(moment(origin), timestamp, _DAY), F.lit(self.days)
        )
        return F.greatest(day, F.lit(0)).cast("int")

    def spans(self, df: DataFrame, start: Column, end: Column) -> DataFrame:
        """Convert rows valid from ``start`` to ``end`` (null if open-ended) to spans, dropping those in no snapshot."""
        day_bounds = {
            "first_day": self.first_seeing(start),
            "stop_day": self.first_seeing(end),
        }
        return df.withColumns(day_bounds).filter(F.col("first_day") < F.col("stop_day"))

    def totals(
        self, spans: DataFrame, keys: Sequence[str], date: str, **amounts: Column
    ) -> DataFrame:
        """Sum non-null integer ``amounts`` per key and ``date`` over the spans active on that day.

        Each span emits a positive delta on ``first_day`` and a negative one on ``stop_day``. The deltas are
        aggregated first, so the running sums process at most one row per key and day.
        """
        amounts = {"_spans": F.lit(1), **amounts}
        deltas = spans.select(
            "*",
            F.stack(F.lit(2), "first_day", F.lit(1), "stop_day", F.lit(-1)).alias(
                "_day", "_sign"
            ),
        )
        net_deltas = deltas.groupBy(*keys, "_day").agg(
            *(
                F.sum(amount.cast("bigint") * F.col("_sign")).alias(name)
                for name, amount in amounts.items()
            )
        )
        by_day = Window.partitionBy(*keys).orderBy("_day")
        running_totals = net_deltas.withColumns(
            {
                "_next": F.lead("_day").over(by_day),
                **{name: F.sum(name).over(by_day) for name in amounts},
            }
        )
        daily = running_totals.filter(F.col("_spans") > 0).withColumn(
            "_day", F.explode(F.sequence("_day", F.col("_next") - 1))
        )
        return daily.select(
            F.date_add(F.lit(self.first.date()), "_day").alias(date), *keys, *amounts
        ).drop("_spans")


def resolve_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    """Resolve overlaps with ``flatten``, supporting any number of spans per key.

    Spans with identical day ranges are merged first, so the rows left per key are bounded by the date range.
    """
    merged = spans.groupBy(*keys, "first_day", "stop_day").agg(
        *(F.max(rank).alias(rank) for rank in ranks)
    )
    return flatten(merged, keys, "first_day", "stop_day", ranks).dropna(
        subset="stop_day"
    )
