"""Point-in-time lookups in history tables whose validity intervals may overlap or have gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse.operators.joins import as_of_join, lookup_join, semi_join, anti_join
from stockhouse.operators.timeline import Timeline, running_sum, total
from stockhouse.sources.scratch import materialize

# Keys with up to this many versions use a range join; keys with more use an as-of join.
SHORT_HISTORY_THRESHOLD = 128


def valid_at(
    timestamp: Column, start: Column | None = None, end: Column | None = None
) -> Column:
    """Return whether ``timestamp`` is in ``[start, end)``, which defaults to the row's validity interval."""
    start = F.col("start_date") if start is None else start
    end = F.col("end_date") if end is None else end
    return (start <= timestamp) & (end.isNull() | (end > timestamp))


def lookup_version_at(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    short_history_threshold: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add to each row the maximum ``value_col`` among its key's versions valid at ``time_col``, or null if none.

    ``value_col`` must uniquely identify a version, e.g. a surrogate key or a struct that starts with one.
    The cost per row is bounded regardless of how many versions its key has.
    """
    versions_df = versions_df.filter(valid_at(F.col("start_date"))).select(
        key, "start_date", "end_date", value_col
    )
    long_history_keys_df = (
        versions_df.groupBy(key)
        .count()
        .filter(F.col("count") > short_history_threshold)
    )
    if long_history_keys_df.isEmpty():
        return _lookup_version_by_join(df, versions_df, key, time_col, value_col)

    df, long_history_keys_df = materialize(df), materialize(long_history_keys_df)
    short_history_dfs = [
        anti_join(side_df, long_history_keys_df, [key]) for side_df in (df, versions_df)
    ]
    change_points_df = materialize(
        _max_value_change_points(
            semi_join(versions_df, long_history_keys_df, [key]), key, value_col
        )
    )
    as_of_df = as_of_join(
        semi_join(df, long_history_keys_df, [key]),
        change_points_df,
        [key],
        time_col,
        "since",
        value_col,
        F.col("point"),
    )
    return _lookup_version_by_join(
        *short_history_dfs, key, time_col, value_col
    ).unionByName(as_of_df)


def flatten(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    rank_cols: Sequence[str],
) -> DataFrame:
    """Split each key's overlapping intervals into disjoint ones, keeping the maximum of each rank column.

    A null end means open-ended, and a rank is null where no covering interval has one. Each key's intervals
    are collected into a single array, so the caller must ensure there are few per key.
    """
    collected_df = intervals_df.groupBy(*keys).agg(
        F.collect_list(F.struct(start_col, end_col, *rank_cols)).alias("_spans")
    )
    boundaries = F.sort_array(
        F.array_union(F.col("_spans")[start_col], F.col("_spans")[end_col])
    )
    active_intervals = F.filter(
        "_spans",
        lambda interval: valid_at(
            F.col(start_col), interval[start_col], interval[end_col]
        ),
    )
    return (
        collected_df.withColumn("_edges", boundaries)
        .select("*", F.posexplode("_edges").alias("_index", start_col))
        .dropna(subset=start_col)
        .select(
            *keys,
            start_col,
            F.get("_edges", F.col("_index") + 1).alias(end_col),
            active_intervals.alias("_holding")
        )
        .select(
            *keys,
            start_col,
            end_col,
            *(
                F.array_max(F.col("_holding")[rank_col]).alias(rank_col)
                for rank_col in rank_cols
            )
        )
    )


def _lookup_version_by_join(
    df: DataFrame, versions_df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    intervals_df = versions_df.withColumnsRenamed(
        {"start_date": "_from", "end_date": "_until"}
    )
    in_interval = valid_at(F.col(time_col), F.col("_from"), F.col("_until"))
    joined_df = lookup_join(
        df,
        flatten(intervals_df, [key], "_from", "_until", [value_col]),
        [key],
        condition=in_interval,
    )
    return joined_df.drop("_from", "_until")


def _max_value_change_points(
    versions_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Compute the maximum valid value after each version start or end, using O(n log n) rows.

    Interval boundaries are numbered as points. As in a segment tree, each version's range is split into a few
    aligned blocks of 1, 2, 4, ... points, and each point takes the maximum over the blocks that contain it.
    """
    boundaries_df = versions_df.withColumn(
        "since", F.explode(F.array("start_date", "end_date"))
    ).dropna(subset="since")
    timeline = Timeline.fit(boundaries_df, [key], ["since", value_col])
    numbered_df = timeline.scan(
        boundaries_df, point=running_sum(F.lit(1)), points=total(F.lit(1))
    )
    points_df = materialize(
        numbered_df.select(key, value_col, "since", "point", "points")
    )

    def with_block_sizes(df: DataFrame, max_size: Column) -> DataFrame:
        powers_df = df.withColumn(
            "power", F.explode(F.sequence(F.lit(0), F.length(F.bin(max_size)) - 1))
        )
        return powers_df.withColumn("size", F.expr("shiftleft(1L, power)"))

    stop = F.when(F.count("*") == 2, F.max("point")).otherwise(F.max("points") + 1)
    ranges_df = points_df.groupBy(key, value_col).agg(
        F.min("point").alias("first"), stop.alias("stop")
    )
    first_block = F.expr("(first + size - 1) div size")
    last_block = F.expr("stop div size - 1")
    block_max_df = (
        with_block_sizes(ranges_df, F.col("stop") - F.col("first"))
        .filter(first_block <= last_block)
        .withColumn("block", F.explode(F.array(first_block, last_block)))
        .groupBy(key, "size", "block")
        .agg(F.max(value_col).alias(value_col))
    )
    probes_df = with_block_sizes(points_df.drop(value_col), F.col("point")).withColumn(
        "block", F.expr("point div size")
    )
    joined_df = lookup_join(probes_df, block_max_df, [key, "size", "block"])
    return joined_df.groupBy(key, "since", "point").agg(
        F.max(value_col).alias(value_col)
    )
