"""Ordered per-key window calculations that stay parallel under data skew.

A regular window sends all rows of a key to one task. A ``Timeline`` first samples the data to detect
skewed (heavy) keys. Keys that fit in a task use a regular window. A skewed key is range-partitioned into
slices, each with its own window, and one summary row per slice carries values across slice boundaries.
The sample only affects partitioning: results are exact wherever the boundaries fall.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from stockhouse.session import get_shuffle_partitions
from stockhouse.sources.scratch import materialize

# Session config key: the minimum number of rows per slice when splitting a skewed key.
MIN_SLICE_ROWS = "spark.stockhouse.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 25_000

_SLICES_PER_TASK = 4
_MAX_SLICE_ROWS = 2_000_000
_MAX_SLICES = 100_000
_SAMPLES_PER_SLICE = 20

# Slice IDs are unique across all skewed keys, with this many IDs reserved per key.
_SLICE_NUMBERS = 2**20

_KEY_HASH = "_key_hash"
_FIRST_SLICE = "_first_slice"
_SLICE = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per slice and merged across slices.

    ``within`` computes the local value in a slice. ``summary`` aggregates a slice, given the sort key.
    ``carry`` derives each slice's carry-over value from the summaries of the key's slices, and
    ``merge`` combines the local and carry-over values.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _offset_measure(
    value: Column, offset_fn: Callable, boundary_fn: Callable
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda window: offset_fn(value).over(window),
        summary=lambda sort_key: boundary_fn(value, sort_key),
        carry=lambda summary, summary_window: offset_fn(summary).over(summary_window),
        merge=lambda local, carry, window: F.when(
            offset_fn(F.lit(True)).over(window), local
        ).otherwise(carry),
    )


def previous(value: Column) -> WindowMeasure:
    """Return a measure for the value in the key's previous row (lag)."""
    return _offset_measure(value, F.lag, F.max_by)


def following(value: Column) -> WindowMeasure:
    """Return a measure for the value in the key's next row (lead)."""
    return _offset_measure(value, F.lead, F.min_by)


def latest(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value up to and including the current row (forward fill)."""
    return WindowMeasure(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, summary_window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(summary_window)
        ),
        merge=lambda local, carry, window: F.coalesce(local, carry),
    )


def earlier_max(value: Column) -> WindowMeasure:
    """Return a measure for the maximum value over the key's preceding rows."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda sort_key: F.max(value),
        carry=lambda summary, summary_window: F.max(summary).over(
            _preceding_frame(summary_window)
        ),
        merge=lambda local, carry, window: F.greatest(local, carry),
    )


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, summary_window: F.sum(summary).over(
            _preceding_frame(summary_window)
        ),
        merge=lambda local, carry, window: local + F.coalesce(carry, F.lit(0)),
    )


def total(value: Column) -> WindowMeasure:
    """Return a measure for the sum of a non-null value over all rows of the key."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, summary_window: F.sum(summary).over(
            _unbounded_frame(summary_window)
        ),
        merge=lambda local, carry, window: F.coalesce(carry, local),
    )


@dataclass(frozen=True)
class Timeline:
    """A skew-aware window partitioned by ``keys`` and sorted by ``order`` (ascending, nulls first).

    Create one with ``fit``. Null keys are grouped together, and empty ``keys`` gives one global timeline.
    Rows with identical key and order values cannot be split across slices; ``heavy_ties`` indicates that
    there are enough of them to require deduplication or aggregation first.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    heavy_ties: bool = False

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
        read_once: bool = False,
    ) -> "Timeline":
        """Detect skewed keys and compute their slice boundaries. Eagerly counts and samples ``rows``.

        Pass the cheapest DataFrame with the right distribution, such as the table before any filter or
        shuffle. The sample size, and therefore the number of boundaries, is capped regardless of input size.

        Use ``read_once`` for inputs that need a full scan to be counted, such as a streaming micro-batch.
        The counting pass then materializes a sample large enough for the minimum slice size, which is subsampled.
        """
        spark = rows.sparkSession
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS))
        )
        presample_fraction = (
            min(_SAMPLES_PER_SLICE / min_slice_rows, 1.0) if read_once else 1.0
        )
        if read_once:
            rows, row_count = _sample_and_count(
                rows.select(*keys, *order), presample_fraction
            )
        row_count = rows.count() if row_count is None else row_count
        rows_per_slice = max(
            min(
                row_count // (_SLICES_PER_TASK * get_shuffle_partitions(spark)),
                _MAX_SLICE_ROWS,
            ),
            row_count // _MAX_SLICES,
            min_slice_rows,
        )
        if row_count <= 2 * rows_per_slice:
            return cls(keys, order)

        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        distinct_boundary_count = F.size(
            F.array_distinct(
                F.transform("_cuts", lambda boundary: F.xxhash64(boundary))
            )
        )
        skewed_keys_df = (
            rows.select(*keys, *order)
            .sample(samples_per_slice / rows_per_slice / presample_fraction, seed=0)
            .groupBy(_key(keys).alias("_key"))
            .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("points"))
            .filter(F.size("points") > 2 * samples_per_slice)
            .select(
                "_key",
                F.filter(
                    "points", lambda _, index: (index + 1) % samples_per_slice == 0
                ).alias("_cuts"),
            )
            .withColumns(
                {
                    "size": F.size("_cuts"),
                    "tied": distinct_boundary_count < F.size("_cuts"),
                }
            )
        )
        # Collect the boundaries to the driver so that every task, including retries, uses the same slices.
        skewed_keys_table = skewed_keys_df.toArrow()
        if not skewed_keys_table.num_rows:
            return cls(keys, order)
        numbered_table = skewed_keys_table.append_column(
            _FIRST_SLICE, [np.arange(skewed_keys_table.num_rows) * _SLICE_NUMBERS]
        )
        boundaries_df = spark.createDataFrame(
            numbered_table, skewed_keys_df.schema.add(_FIRST_SLICE, "long")
        ).drop("size", "tied")
        return cls(
            keys,
            order,
            boundaries_df,
            max(skewed_keys_table["size"].to_pylist()),
            any(skewed_keys_table["tied"].to_pylist()),
        )

    @property
    def has_heavy_keys(self) -> bool:
        return self.cuts is not None

    def refit(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Fit a timeline for groups no larger than this one's. Runs no Spark job if no key was skewed."""
        return (
            Timeline.fit(rows, keys, order)
            if self.has_heavy_keys
            else Timeline(keys, order)
        )

    def scan(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure.

        The result also contains internal columns that let later scans of this timeline reuse the
        shuffle and sort. Select the columns you need before using another timeline.
        """
        sliced_df = self._with_slices(rows)
        partitioned_df, unordered_window = self.partition(sliced_df)
        window = unordered_window.orderBy(*self.order)
        if not self.has_heavy_keys:
            return partitioned_df.withColumns(
                {name: measure.within(window) for name, measure in measures.items()}
            )

        carry_aliases = {name: f"_carried_{name}" for name in measures}
        slice_carries_df = self._carries(sliced_df, measures).withColumnsRenamed(
            carry_aliases
        )
        merged_exprs = {
            name: measure.merge(
                measure.within(window), F.col(carry_aliases[name]), window
            )
            for name, measure in measures.items()
        }
        joined_df = partitioned_df.join(F.broadcast(slice_carries_df), _SLICE, "left")
        return joined_df.withColumns(merged_exprs).drop(*carry_aliases.values())

    def partition(self, rows: DataFrame) -> tuple[DataFrame, WindowSpec]:
        """Return the rows with any internal columns, and a window partitioned by key (and slice, for skewed keys)."""
        partition_cols = [*self.keys, _SLICE] if self.has_heavy_keys else self.keys
        if not partition_cols:
            return rows, Window.partitionBy()
        if _KEY_HASH not in rows.columns:
            # Sort by a hash first: Spark compares 8-byte prefixes where it can, and IDs often share a prefix.
            rows = (
                self._with_slices(rows)
                .repartition(*partition_cols)
                .withColumn(_KEY_HASH, F.hash(*partition_cols))
            )
        return rows, Window.partitionBy(_KEY_HASH, *partition_cols)

    def is_heavy(self) -> Column:
        """Return whether a row from ``partition`` or ``scan`` belongs to a skewed key."""
        return F.col(_SLICE).isNotNull() if self.has_heavy_keys else F.lit(False)

    def _carries(
        self, rows: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Return one row per slice with each measure's carry-over value from the key's other slices."""
        sort_key = F.struct(*self.order)
        summaries_df = (
            rows.filter(self.is_heavy())
            .groupBy(_SLICE)
            .agg(
                *(
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        summary_window = Window.partitionBy(
            F.floor(F.col(_SLICE) / _SLICE_NUMBERS)
        ).orderBy(_SLICE)
        return summaries_df.select(
            _SLICE,
            *(
                measure.carry(F.col(name), summary_window).alias(name)
                for name, measure in measures.items()
            ),
        )

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        """Assign a slice ID to each row of a skewed key, using a binary search unrolled into projections.

        These rows are materialized. A filter on ``is_heavy`` then prunes the other branch of the union from
        the query plan, so carry-over and median calculations never rescan the input.
        """
        if not self.has_heavy_keys or _SLICE in rows.columns:
            return rows
        join_condition = _key(self.keys) == F.col("_key")
        if self.keys:
            skewed_df = rows.join(F.broadcast(self.cuts), join_condition).drop("_key")
        else:
            skewed_df = rows.withColumns(
                {
                    name: self.cuts.select(name).scalar()
                    for name in (_FIRST_SLICE, "_cuts")
                }
            )
        skewed_df = skewed_df.withColumn("_passed", F.lit(0))
        slice_offset = F.col("_passed")
        sort_key = F.struct(*self.order)
        for power in reversed(range(self.most_cuts.bit_length())):
            reaches_boundary = F.get("_cuts", slice_offset + (2**power - 1)) <= sort_key
            skewed_df = skewed_df.withColumn(
                "_passed",
                slice_offset + F.when(reaches_boundary, 2**power).otherwise(0),
            )
        sliced_df = materialize(
            skewed_df.select(
                *rows.columns, (F.col(_FIRST_SLICE) + slice_offset).alias(_SLICE)
            )
        )
        if not self.keys:
            return sliced_df
        return sliced_df.unionByName(
            rows.join(F.broadcast(self.cuts), join_condition, "left_anti"),
            allowMissingColumns=True,
        )


def _sample_and_count(rows: DataFrame, fraction: float) -> tuple[DataFrame, int]:
    """Return a materialized random sample and the total row count, computed in a single pass."""
    observation = Observation()
    sample_df = materialize(
        rows.observe(observation, F.count("*").alias("rows")).sample(fraction, seed=1)
    )
    return sample_df, observation.get["rows"]


def _key(keys: Sequence[str]) -> Column:
    return F.struct(*keys) if keys else F.lit(True)
