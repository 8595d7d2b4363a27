"""Test the generic operators on skewed data against native window functions and brute-force results."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockhouse.operators import timeline as measures
from stockhouse.operators.changes import with_surrogate_keys
from stockhouse.operators.components import find_linked_groups
from stockhouse.operators.groups import repeat_rows
from stockhouse.operators.intervals import lookup_version_at
from stockhouse.operators.joins import as_of_join, tiled_join
from stockhouse.operators.timeline import Timeline
from tests.support import day, get_executed_plan, make_df, collect_multiset


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_timeline_matches_native_window_functions(strained_spark, keys):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", None, str(rng.randint(0, 40))]),
            step,
            rng.choice([None] * 30 + [1, 5, -2]),
        )
        for step in range(900)
    ]
    df = make_df(strained_spark, "key string, step bigint, value bigint", rows)
    value = F.col("value")
    timeline = Timeline.fit(df, keys, ["step"])
    window = Window.partitionBy(*keys).orderBy("step")
    assert timeline.has_heavy_keys and not timeline.heavy_ties
    step = F.col("step")
    cases = {
        "previous": (measures.previous(value), F.lag(value).over(window)),
        "following": (measures.following(step), F.lead(step).over(window)),
        "latest": (measures.latest(value), F.last(value, True).over(window)),
        "earlier_max": (
            measures.earlier_max(value),
            F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        ),
        "running_sum": (measures.running_sum(step), F.sum(step).over(window)),
        "total": (measures.total(step), F.sum(step).over(Window.partitionBy(*keys))),
    }
    actual_df = timeline.scan(
        df, **{name: measure for name, (measure, _) in cases.items()}
    )
    expected_df = df.withColumns({name: column for name, (_, column) in cases.items()})
    assert collect_multiset(actual_df, *expected_df.columns) == collect_multiset(
        expected_df
    )


def test_timeline_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(measures.MIN_SLICE_ROWS, 100)
    df = session.range(90_000).withColumn(
        "key", F.when(F.col("id") < 30_000, -1).otherwise(F.col("id"))
    )
    scanned_df = Timeline.fit(df, ["key"], ["id"]).scan(
        df, before=measures.previous(F.col("id"))
    )
    partition_counts = (
        scanned_df.groupBy(F.spark_partition_id())
        .agg(F.count("before").alias("hot_rows"))
        .collect()
    )
    assert sum(row.hot_rows for row in partition_counts) == 29_999
    assert max(row.hot_rows for row in partition_counts) < 3_000


@pytest.mark.parametrize("keys", [["key"], []])
def test_plan_stays_small_with_thousands_of_slices(spark, keys):
    session = spark.newSession()
    session.conf.set(measures.MIN_SLICE_ROWS, 2)
    df = session.range(60_000).withColumn("key", F.col("id") < 40_000)
    session.conf.set("spark.sql.shuffle.partitions", 10_000)
    timeline = Timeline.fit(df, keys, ["id"])
    session.conf.set("spark.sql.shuffle.partitions", 4)
    assert timeline.most_cuts >= 20_000
    # Spark could not plan a slice boundary search this deep if its steps were inlined.
    timeline = replace(timeline, most_cuts=2**28)

    consecutive_df = timeline.scan(df, before=measures.previous(F.col("id"))).filter(
        "before = id - 1"
    )
    count_df = (
        timeline.scan(consecutive_df, steps=measures.running_sum(F.lit(1)))
        .filter("steps = id")
        .groupBy()
        .count()
    )
    assert get_executed_plan(count_df).count("CASE WHEN") < 200
    assert count_df.first()["count"] == (39_999 if keys else 59_999)


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("copies", [0, 300])
def test_as_of_join(strained_spark, forward, copies):
    rng = random.Random(2)

    def sample_key_and_time():
        return rng.choice(["a", "a", "b", None]), day(rng.randint(1, 60))

    lookups = (
        [sample_key_and_time() for _ in range(100)]
        + [("a", day(9))] * copies
        + [("c", day(1))]
    )
    events = [(*sample_key_and_time(), number) for number in range(100)]
    joined_df = as_of_join(
        make_df(strained_spark, "key string, asked timestamp_ntz", lookups),
        make_df(
            strained_spark, "key string, happened timestamp_ntz, number bigint", events
        ),
        ["key"],
        "asked",
        "happened",
        "number",
        tie_break=F.col("number"),
        forward=forward,
    )

    def get_expected_match(key, as_of):
        candidates = [
            (-abs(event_time - as_of), n)
            for k, event_time, n in events
            if key
            and k == key
            and (event_time >= as_of if forward else event_time <= as_of)
        ]
        return max(candidates)[1] if candidates else None

    assert collect_multiset(joined_df) == Counter(
        (*row, get_expected_match(*row)) for row in lookups
    )


@pytest.mark.parametrize("short_history", [5, 1000])
def test_lookup_version_at_handles_overlaps_and_gaps(spark, short_history):
    rng = random.Random(3)
    starts = [
        (rng.choice("aaaaaaaaaaaaaaabbbbc"), rng.randint(1, 200)) for _ in range(90)
    ]
    versions = [
        (key, day(start), day(start + rng.choice([-1, 0, 1, 2, 7, 40])), n)
        for n, (key, start) in enumerate(starts)
    ]
    versions += [("a", day(150), None, -1), ("d", day(5), None, -2)]
    lookups = [(key, day(number)) for key in "abcde" for number in range(250)]
    actual_df = lookup_version_at(
        make_df(spark, "key string, asked timestamp_ntz", lookups),
        make_df(
            spark,
            "key string, start_date timestamp_ntz, end_date timestamp_ntz, version bigint",
            versions,
        ),
        "key",
        "asked",
        "version",
        short_history,
    )

    def get_expected_version(key, as_of):
        return max(
            (
                n
                for k, start, end, n in versions
                if k == key and start <= as_of < (end or day(999))
            ),
            default=None,
        )

    assert collect_multiset(actual_df) == Counter(
        (*row, get_expected_version(*row)) for row in lookups
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_finds_connected_components_in_chain_and_star_graphs(session, request):
    chain = random.Random(4).sample(range(300), 300)
    rows = [
        (node, f"link {position + step}")
        for position, node in enumerate(chain)
        for step in (0, 1)
    ]
    rows += [(node, "star") for node in range(1000, 1500)] + [
        (2000, None),
        (2001, None),
        (None, "star"),
    ]
    components_df = find_linked_groups(
        make_df(request.getfixturevalue(session), "id bigint, name string", rows),
        "id",
        F.col("name"),
    )
    expected = [(node, 0, 300) for node in chain] + [
        (node, 1000, 500) for node in range(1000, 1500)
    ]
    assert collect_multiset(components_df) == Counter(
        [*expected, (2000, 2000, 1), (2001, 2001, 1)]
    )


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    repeated_df = repeat_rows(
        make_df(
            spark,
            "name string, n bigint",
            [("none", 0), ("one", 1), ("many", 1_000_001)],
        ),
        "n",
    )
    assert collect_multiset(repeated_df.groupBy("name").count()) == Counter(
        [("one", 1), ("many", 1_000_001)]
    )
    assert repeated_df.select(F.spark_partition_id()).distinct().count() > 2


def test_tiled_join_matches_inner_join(spark):
    left_df, right_df = (
        spark.range(size).select(
            (F.col("id") < 3).alias("key"), F.col("id").alias(name)
        )
        for name, size in (("a", 3500), ("b", 10))
    )
    assert collect_multiset(tiled_join(left_df, right_df, "key")) == collect_multiset(
        left_df.join(right_df, "key")
    )


def test_tiled_join_distributes_hot_key_on_either_side(spark):
    small_df, large_df = (
        spark.range(size).withColumn("key", F.col("id") >= 0) for size in (5, 20_000)
    )
    for left_df, right_df in ((small_df, large_df), (large_df, small_df)):
        joined_df = tiled_join(
            left_df, right_df.withColumnRenamed("id", "other"), "key"
        )
        partition_counts = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_counts) == 100_000 and max(partition_counts) < 60_000


def test_surrogate_keys_are_consecutive_for_duplicate_rows(strained_spark):
    df = strained_spark.range(0, 200, 1, 5).select(F.lit("same").alias("name"))
    keyed_df = with_surrogate_keys(df, "key", highest_taken=7)
    assert sorted(row.key for row in keyed_df.collect()) == list(range(8, 208))
