"""Specs for partitioning a stored table into sections, so that jobs read and rewrite only what they need."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "all"
CURRENT = "current"
UNDATED = "undated"
_MAX_RANGES = 32


def includes_section(labels: Collection[str] | None, label: str) -> bool:
    """Return whether ``label`` is in ``labels``; ``None`` selects all sections."""
    return labels is None or label in labels


@dataclass(frozen=True)
class SectionSpec:
    """Partitions a table into one section per value of a SQL expression. Each value must be a short word."""

    expression: str = f"'{WHOLE}'"

    @property
    def are_many(self) -> bool:
        """Whether to repartition by section before writing, to avoid one file per task in every section."""
        return False

    def label(self) -> Column:
        return F.expr(self.expression)

    def may_hold(self, labels: Collection[str]) -> Column:
        """Return a Parquet pushdown predicate that matches every row in the given sections, and possibly others."""
        return F.lit(True)


@dataclass(frozen=True)
class ByCurrentFlag(SectionSpec):
    """Partitions a table into current and historical versions."""

    expression: str = f"if(is_current, '{CURRENT}', 'past')"

    def may_hold(self, labels: Collection[str]) -> Column:
        return F.col("is_current") if set(labels) == {CURRENT} else F.lit(True)


@dataclass(frozen=True)
class ByPeriod(SectionSpec):
    """Partitions by the ``day``, ``week`` or ``month`` of ``expression``, labelled with the period's start date."""

    unit: str = "month"

    @property
    def are_many(self) -> bool:
        return True

    def label(self) -> Column:
        day = F.expr(self.expression).cast("date")
        return F.coalesce(
            (day if self.unit == "day" else F.trunc(day, self.unit)).cast("string"),
            F.lit(UNDATED),
        )

    def may_hold(self, labels: Collection[str]) -> Column:
        time_expr = self.expression
        start_dates = sorted(set(labels) - {UNDATED})
        chunk_size = len(start_dates) // _MAX_RANGES + 1
        predicates = [
            f"{time_expr} >= TIMESTAMP_NTZ '{chunk[0]}' AND {time_expr} < TIMESTAMP_NTZ '{chunk[-1]}' + INTERVAL 1 {self.unit}"
            for chunk in (
                start_dates[offset : offset + chunk_size]
                for offset in range(0, len(start_dates), chunk_size)
            )
        ]
        return F.expr(
            " OR ".join(
                [*predicates, f"{time_expr} IS NULL" if UNDATED in labels else "false"]
            )
        )
