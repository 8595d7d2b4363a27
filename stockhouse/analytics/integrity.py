"""Data integrity checks for keys, names, dimension histories and the CDC log."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse import change_log
from stockhouse.change_log import LEVEL
from stockhouse.dimensions import PRODUCT, WAREHOUSE, Dimension
from stockhouse.functions.columns import alias_columns
from stockhouse.functions.text import lower_and_trim
from stockhouse.functions.times import epoch_micros, moment, seconds_between
from stockhouse.operators.components import find_linked_groups
from stockhouse.operators.groups import with_median
from stockhouse.operators.joins import lookup_join
from stockhouse.operators.timeline import Timeline, earlier_max
from stockhouse.schemas import OPEN_END_DATE, INVENTORY_KEYS

_MAX_LONG = 2**63 - 1


def find_orphan_keys(
    staging_df: DataFrame,
    cdc_df: DataFrame,
    fact_df: DataFrame,
    products_df: DataFrame,
    warehouses_df: DataFrame,
) -> DataFrame:
    """Find foreign keys in the stock tables that match no dimension version, with their row counts.

    ``suggested_id`` is an existing id that differs only in case or leading and trailing spaces.
    """
    key_cols = ["column_name", "key_value"]

    def unpivot_keys(df: DataFrame, columns: list[str]) -> DataFrame:
        stack_args = (
            arg for name in columns for arg in (F.lit(name), F.col(name).cast("string"))
        )
        return df.select(F.stack(F.lit(len(columns)), *stack_args).alias(*key_cols))

    def unpivot_dimension_keys(
        dimension: Dimension, history_df: DataFrame
    ) -> DataFrame:
        return unpivot_keys(
            history_df.withColumnRenamed(dimension.surrogate_key, dimension.fact_key),
            [dimension.id, dimension.fact_key],
        )

    keys_by_table = {
        "stg_inventory": unpivot_keys(staging_df, INVENTORY_KEYS),
        "brz_inventory_cdc": unpivot_keys(cdc_df, INVENTORY_KEYS),
        "fct_inventory_history": unpivot_keys(
            fact_df, [PRODUCT.fact_key, WAREHOUSE.fact_key]
        ),
    }
    foreign_keys_df = reduce(
        DataFrame.union,
        (
            df.withColumn("table_name", F.lit(name))
            for name, df in keys_by_table.items()
        ),
    )
    dimension_keys_df = unpivot_dimension_keys(PRODUCT, products_df).union(
        unpivot_dimension_keys(WAREHOUSE, warehouses_df)
    )
    orphans_df = (
        foreign_keys_df.groupBy("table_name", *key_cols)
        .agg(F.count("*").alias("row_count"))
        .join(dimension_keys_df.distinct(), key_cols, "left_anti")
    )

    normalized_key = F.upper(F.trim("key_value"))
    suggestions_df = (
        dimension_keys_df.filter(F.col("column_name").isin(INVENTORY_KEYS))
        .groupBy("column_name", normalized_key.alias("loose"))
        .agg(F.min("key_value").alias("suggested_id"))
    )
    enriched_df = lookup_join(
        orphans_df.withColumn("loose", normalized_key),
        suggestions_df,
        ["column_name", "loose"],
    )
    return enriched_df.select("table_name", *key_cols, "row_count", "suggested_id")


def shared_names(dimension: Dimension, history_df: DataFrame) -> DataFrame:
    """Find current or historical names used by multiple ids, which are ambiguous in alerts and reconciliation."""
    name_ids_df = (
        history_df.dropna(subset=dimension.name)
        .groupBy(F.col(dimension.name).alias("name"), dimension.id)
        .agg(F.bool_or("is_current").alias("is_current"))
    )
    name_stats_df = name_ids_df.groupBy("name").agg(
        F.count("*").alias("id_count"),
        F.count_if("is_current").alias("current_id_count"),
        F.min(dimension.id).alias("first_id"),
        F.max(dimension.id).alias("last_id"),
    )
    return name_stats_df.filter(F.col("id_count") > 1).select(
        F.lit(dimension.label).alias("dimension"), "*"
    )


def group_products_by_shared_name(products_df: DataFrame) -> DataFrame:
    """Group products into connected components by shared current or historical names, ignoring case."""
    return find_linked_groups(
        products_df, "product_id", lower_and_trim(F.col("product_name"))
    )


def audit_histories(histories: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Find ids with an inconsistent SCD Type 2 history. ``histories`` maps a label to (DataFrame, id column)."""
    entity_keys = ["dimension", "entity_id"]
    period_cols = ["start", "end"]
    is_open = F.col("end_date").isNull() | (
        F.col("end_date") >= moment(datetime(OPEN_END_DATE.year, 1, 1))
    )
    versions_df = reduce(
        DataFrame.union,
        (
            history_df.dropna(subset=id_col).select(
                F.lit(label).alias("dimension"),
                F.col(id_col).cast("string").alias("entity_id"),
                epoch_micros(F.col("start_date")).alias("start"),
                F.coalesce(epoch_micros(F.col("end_date")), F.lit(_MAX_LONG)).alias(
                    "end"
                ),
                "is_current",
                (F.col("is_current") != is_open).alias("misflagged"),
            )
            for label, (history_df, id_col) in histories.items()
        ),
    )
    periods_df = versions_df.groupBy(*entity_keys, *period_cols).agg(
        F.count("*").alias("versions"),
        F.count_if("is_current").alias("current_rows"),
        F.count_if("misflagged").alias("flag_errors"),
    )
    start = F.col("start")
    max_prior_end = F.col("reached")
    version_count = F.col("versions")
    has_duration = F.col("end") > start
    scanned_df = Timeline.fit(versions_df, entity_keys, period_cols).scan(
        periods_df, reached=earlier_max(F.when(has_duration, F.col("end")))
    )
    violation_counts = {
        "empty_versions": F.sum(F.when(has_duration, 0).otherwise(version_count)),
        "overlap_count": F.sum(
            F.when(~has_duration, 0)
            .when(start < max_prior_end, version_count)
            .otherwise(version_count - 1)
        ),
        "gap_count": F.count_if(has_duration & (start > max_prior_end)),
        "flag_errors": F.sum("flag_errors"),
    }
    return (
        scanned_df.groupBy(*entity_keys)
        .agg(
            F.sum(version_count).alias("versions"),
            F.sum("current_rows").alias("current_rows"),
            *alias_columns(violation_counts),
        )
        .filter((F.col("current_rows") != 1) | (F.greatest(*violation_counts) > 0))
    )


def log_health(cdc_df: DataFrame) -> DataFrame:
    """Count redelivered CDC rows, unusable changes and late-arriving changes per change date.

    A change is late if one with a later timestamp precedes it in the log. ``worst_delay_seconds`` is the
    maximum such lag, i.e. the watermark delay a consumer would have needed to avoid missing changes.
    """
    changes_df = cdc_df.groupBy(
        "cdc_id", "changed_at", change_log.is_usable().alias("is_usable")
    ).count()
    scanned_df = Timeline.fit(cdc_df, [], ["cdc_id"]).scan(
        changes_df, newest_before=earlier_max(F.col("changed_at"))
    )
    changed_at = F.col("changed_at")
    max_changed_at = F.greatest("newest_before", "changed_at")
    return scanned_df.groupBy(changed_at.cast("date").alias("change_date")).agg(
        F.sum("count").alias("log_rows"),
        F.sum(F.col("count") - 1).alias("redelivered_rows"),
        F.count_if(~F.col("is_usable")).alias("unusable_changes"),
        F.count_if(changed_at < max_changed_at).alias("late_changes"),
        F.max(seconds_between(changed_at, max_changed_at)).alias("worst_delay_seconds"),
    )


def find_level_outliers(
    cdc_df: DataFrame, min_changes: int = 8, factor: float = 10
) -> DataFrame:
    """Find changes more than ``factor`` median absolute deviations (floored at 1) from the product-warehouse median."""
    timeline, changes_df = change_log.build_change_timeline(cdc_df)
    deviations_df = (
        with_median(timeline, changes_df.filter("is_first_copy"), LEVEL, "median_level")
        .filter(F.col("median_level_of") >= min_changes)
        .withColumn("distance", F.abs(F.col(LEVEL) - F.col("median_level")))
    )
    return (
        with_median(timeline, deviations_df, "distance", "deviation")
        .filter(F.col("distance") > factor * F.greatest("deviation", F.lit(1)))
        .select("cdc_id", *INVENTORY_KEYS, LEVEL, "median_level", "deviation")
    )
