"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockhouse import change_log
from stockhouse.operators.groups import top_per_key
from stockhouse.operators.joins import lookup_join
from stockhouse.plans.catalog import all_queries
from stockhouse.sources.warehouse import read_table
from tests.support import get_executed_plan

QUERIES = all_queries()


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session that simulates large tables, with auto-broadcast disabled and low skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    return session


def test_low_stock_alerts_push_down_filters_without_forcing_broadcast(
    large_spark, awkward_dir
):
    plan = get_executed_plan(QUERIES["low_stock_alerts"](large_spark, awkward_dir))
    assert "EqualTo(is_current,true), LessThan(stock_level,10)" in plan
    assert "ReadSchema: struct<pk_id:bigint,product_name:string>" in plan
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_profile_date_filters_are_pushed_down(large_spark, awkward_dir):
    plan = get_executed_plan(QUERIES["anti_join_loaded"](large_spark, awkward_dir))
    assert "GreaterThan(upload_date," in plan and "GreaterThan(start_date," in plan


def test_change_log_sort_and_deduplication_use_one_shuffle_and_one_window(
    large_spark, awkward_dir
):
    _, changes_df = change_log.build_change_timeline(
        read_table(large_spark, awkward_dir, "brz_inventory_cdc")
    )
    plan = get_executed_plan(changes_df.filter("is_first_copy"))
    assert (plan.count("Exchange "), plan.count("Window ")) == (1, 1)


@pytest.mark.parametrize(
    "name",
    [
        "low_stock_episodes",
        "stock_level_outliers",
        "stock_check_variance",
        "price_changes",
    ],
)
def test_ordered_reports_shuffle_once(large_spark, awkward_dir, name):
    assert (
        get_executed_plan(QUERIES[name](large_spark, awkward_dir)).count("Exchange ")
        == 1
    )


def test_lookup_join_on_aggregated_table_handles_skew_unlike_plain_join(large_spark):
    key = F.when(F.rand(1) < 1 / 3, 0).otherwise(F.col("id")).alias("key")
    skewed_df = large_spark.range(0, 60_000, 1, 8).select(
        key, F.xxhash64("id").alias("payload")
    )
    lookup_df = large_spark.range(60_000).groupBy(F.abs("id").alias("key")).count()
    assert "skew=true" in get_executed_plan(lookup_join(skewed_df, lookup_df, ["key"]))
    assert "skew=true" not in get_executed_plan(
        skewed_df.join(lookup_df, "key", "left")
    )


def test_top_per_key_applies_partial_limit_before_shuffle(large_spark):
    df = large_spark.range(1000).withColumn("key", F.col("id") > 5)
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(top_per_key(df, ["key"], ["id"], 3)),
    )


def test_term_index_files_are_sorted_by_term(spark, awkward_dir):
    for file in QUERIES["search_term_index"](spark, awkward_dir).inputFiles():
        terms = pq.read_table(file.removeprefix("file://"))["term"].to_pylist()
        assert terms == sorted(terms)
