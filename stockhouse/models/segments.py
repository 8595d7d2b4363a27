"""Cluster products by the weekday distribution of their stock changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse import change_log
from stockhouse.sources.scratch import materialize

# Products start in the day group (Monday is 0) with the most changes: early week, midweek, Friday or weekend.
INITIAL_SEGMENTS = [(0, 1), (2, 3), (4,), (5, 6)]


def weekday_segments(
    log: DataFrame, min_changes: int = 20, tolerance: float = 0.01
) -> DataFrame:
    """Return the ``segment`` and centroid ``distance`` of each product with at least ``min_changes`` changes.

    Runs k-means on weekday shares, initialised from each product's busiest day group, so the result is
    deterministic and never worse than that initial assignment. Each iteration is a single aggregation.
    Stops when the fraction of products that would be reassigned is at most ``tolerance``.
    """
    weekday = F.col("weekday")
    weekday_counts = (
        change_log.filter_valid_changes(log)
        .select("cdc_id", "product_id", F.weekday("changed_at").alias("weekday"))
        .distinct()
        .groupBy("product_id")
        .agg(
            F.count("*").alias("changes"),
            F.array(*(F.count_if(weekday == day) for day in range(7))).alias("counts"),
        )
    )
    shares = F.transform("counts", lambda count: count / F.col("changes"))
    profiles = materialize(
        weekday_counts.filter(F.col("changes") >= min_changes).withColumn(
            "shares", shares
        )
    )

    day_group_counts = F.array(
        *(sum(F.col("counts")[day] for day in days) for days in INITIAL_SEGMENTS)
    )
    segment = (
        F.array_position(day_group_counts, F.array_max(day_group_counts)) - 1
    ).cast("int")
    centroids, _ = _compute_centroids(profiles, segment, segment)
    while centroids:
        nearest = _nearest_centroid(centroids)
        next_centroids, reassigned_fraction = _compute_centroids(
            profiles, nearest, segment
        )
        if reassigned_fraction <= tolerance:
            break
        segment, centroids = nearest, next_centroids
    distance = F.sqrt(_squared_distance(_centroids_to_map(centroids)[F.col("segment")]))
    return profiles.withColumn("segment", segment).select(
        "product_id", "changes", "segment", distance.alias("distance")
    )


def _compute_centroids(
    profiles: DataFrame, segment: Column, previous_segment: Column
) -> tuple[dict[int, list[float]], float]:
    """Return the centroid of each non-empty segment and the fraction of products that changed segment."""
    segments = (
        profiles.withColumns({"segment": segment, "before": previous_segment})
        .groupBy("segment")
        .agg(
            F.array(*(F.avg(F.col("shares")[day]) for day in range(7))).alias("centre"),
            F.count("*").alias("products"),
            F.count_if(F.col("segment") != F.col("before")).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in segments) / max(
        sum(row.products for row in segments), 1
    )
    return {row.segment: row.centre for row in segments}, reassigned_fraction


def _centroids_to_map(centroids: dict[int, list[float]]) -> Column:
    return F.create_map(
        *(F.lit(part) for entry in centroids.items() for part in entry)
    ).cast("map<int, array<double>>")


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    distances = F.transform(
        F.map_entries(_centroids_to_map(centroids)),
        lambda entry: F.struct(
            _squared_distance(entry["value"]), entry["key"].alias("segment")
        ),
    )
    return F.array_min(distances)["segment"]


def _squared_distance(centroid: Column) -> Column:
    diffs = F.zip_with("shares", centroid, lambda share, mean: share - mean)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
