"""Per-group selection, ranking and aggregation without collecting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockhouse.functions.columns import alias_columns
from stockhouse.operators.joins import lookup_join
from stockhouse.operators.timeline import Timeline, latest, running_sum, total
from stockhouse.session import get_shuffle_partitions
from stockhouse.sources.scratch import materialize

_MAX_LOCAL_COPIES = 100
_COPIES_PER_BLOCK = 100_000


def first_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key, ordered by ``columns`` (nulls first), plus any ``aggregates``."""
    return _select_row_per_key(rows, keys, F.min(F.struct(*columns)), aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key, ordered by ``columns`` (nulls first), plus any ``aggregates``."""
    return _select_row_per_key(rows, keys, F.max(F.struct(*columns)), aggregates)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    row_selector: Column,
    aggregates: dict[str, Column],
) -> DataFrame:
    aggregated_df = rows.groupBy(*keys).agg(
        row_selector.alias("_row"), *alias_columns(aggregates)
    )
    return aggregated_df.select(*keys, "_row.*", *aggregates)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based row number in ``position``.

    Spark applies the limit in every task before the shuffle (up to its
    ``spark.sql.optimizer.windowGroupLimitThreshold`` of 1000), so only a skewed key's top rows are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", row_number).filter(F.col("position") <= limit)


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times. Only rows with a high count are repartitioned across tasks."""
    count = F.col(count_col)
    offsets = F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_BLOCK))
    blocks_df = rows.filter(count > _MAX_LOCAL_COPIES).withColumn(
        "_offset", F.explode(offsets)
    )
    repartitioned_df = blocks_df.repartition(
        get_shuffle_partitions(rows.sparkSession), *blocks_df.columns
    )
    repartitioned_df = repartitioned_df.withColumn(
        count_col, F.least(count - F.col("_offset"), F.lit(_COPIES_PER_BLOCK))
    ).drop("_offset")
    combined_df = rows.filter(count.between(1, _MAX_LOCAL_COPIES)).union(
        repartitioned_df
    )
    return combined_df.withColumn("_copy", F.explode(F.sequence(F.lit(1), count))).drop(
        count_col, "_copy"
    )


def with_median(
    timeline: Timeline, rows: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add the exact median of each key's non-null values as ``output_col``, and their count as ``<output_col>_of``.

    Spark's built-in ``median`` buffers all of a key's values in one task, so it is only used for non-skewed keys.
    For skewed keys, the median is computed from a histogram's cumulative counts. Keys must not be null.
    """
    count_col = f"{output_col}_of"
    rows, window = timeline.partition(rows)
    non_skewed_value = F.when(~timeline.is_heavy(), F.col(value_col))
    with_median_df = rows.withColumns(
        {
            output_col: F.median(non_skewed_value).over(window),
            count_col: F.count(non_skewed_value).over(window),
        }
    )
    if not timeline.has_heavy_keys:
        return with_median_df
    skewed_medians_df = materialize(
        _histogram_medians(rows.filter(timeline.is_heavy()), timeline.keys, value_col)
    )
    return (
        lookup_join(with_median_df, skewed_medians_df, timeline.keys)
        .withColumns(
            {
                output_col: F.coalesce("_median", output_col),
                count_col: F.coalesce("_size", count_col),
            }
        )
        .drop("_median", "_size")
    )


def _histogram_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    histogram_df = materialize(
        rows.dropna(subset=value_col).groupBy(*keys, value_col).count()
    )
    count = F.col("count")
    cumulative_count = F.col("so_far")
    total_count = F.col("overall")
    cumulative_df = Timeline.fit(histogram_df, keys, [value_col]).scan(
        histogram_df, so_far=running_sum(count), overall=total(count)
    )
    median_bins_df = cumulative_df.filter(
        total_count.between(2 * (cumulative_count - count), 2 * cumulative_count)
    )
    return median_bins_df.groupBy(*keys).agg(
        F.avg(value_col).alias("_median"), F.max(total_count).alias("_size")
    )


def find_streaks(
    timeline: Timeline,
    rows: DataFrame,
    condition: Column,
    previous_condition: Column,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per maximal streak of a key's consecutive rows that satisfy ``condition`` (gaps and islands).

    ``previous_condition`` is the condition evaluated on the previous row. The result contains the keys, the
    order columns of the streak's first row, its ``length``, and ``broken_at``: the first order column of the
    row that breaks the streak, if any. The ``aggregates`` cover both the streak and that row.
    """
    previous_matched = previous_condition.eqNullSafe(True)
    return (
        timeline.scan(
            rows.filter(condition | previous_matched),
            _opening=latest(F.when(~previous_matched, F.struct(*timeline.order))),
        )
        .groupBy(
            *timeline.keys,
            *(F.col("_opening")[name].alias(name) for name in timeline.order),
        )
        .agg(
            F.count_if(condition).alias("length"),
            F.max(F.when(~condition, F.col(timeline.order[0]))).alias("broken_at"),
            *alias_columns(aggregates),
        )
    )
