"""Point-in-time comparisons of stock levels in staging, the CDC log and the fact table, joined on ids.

The daily reconciliation joins on names and compares all-time minimums, which produces many false
positives. These reports show which of its discrepancies are real.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse import change_log
from stockhouse.change_log import LEVEL
from stockhouse.dimensions import current, with_natural_keys
from stockhouse.functions.messages import stock_status
from stockhouse.functions.times import moment
from stockhouse.operators.daily import DailySnapshotSchedule, resolve_overlapping_spans
from stockhouse.operators.joins import as_of_join
from stockhouse.schemas import INVENTORY_KEYS, STOCK_COLUMNS


def _stock_recency_rank(time_col: str) -> Column:
    """Build a sort key for stock rows that includes ``level``. Bitwise NOT orders ties by descending level."""
    return F.struct(
        F.col(time_col).alias("time"),
        F.bitwise_not("stock_level").alias("tie"),
        F.col("stock_level").alias("level"),
    )


def _log_sort_key() -> Column:
    return F.struct(
        F.col("changed_at").alias("time"),
        F.col("cdc_id").alias("tie"),
        F.col(LEVEL).alias("level"),
    )


def _latest_readings(
    staging_df: DataFrame,
    cdc_df: DataFrame,
    fact_df: DataFrame,
    products_df: DataFrame,
    warehouses_df: DataFrame,
) -> DataFrame:
    """Return each source's latest reading per product-warehouse pair, as a struct with ``time`` and ``level``."""
    current_fact_df = with_natural_keys(
        current(fact_df).dropna(subset="stock_level"), products_df, warehouses_df
    )
    sources = {
        "stg_stock": (
            staging_df.dropna(subset=[*INVENTORY_KEYS, "stock_level"]),
            _stock_recency_rank("last_stock_check"),
        ),
        "brz_stock": (change_log.filter_valid_changes(cdc_df), _log_sort_key()),
        "fct_stock": (current_fact_df, _stock_recency_rank("start_date")),
    }
    latest_staging_df, latest_cdc_df, latest_fact_df = (
        df.groupBy(*INVENTORY_KEYS).agg(F.max(sort_key).alias(name))
        for name, (df, sort_key) in sources.items()
    )
    return latest_staging_df.join(latest_cdc_df, INVENTORY_KEYS, "full").join(
        latest_fact_df, INVENTORY_KEYS, "full"
    )


def _level_columns() -> list[Column]:
    return [F.col(source)["level"].alias(source) for source in STOCK_COLUMNS]


def reconcile_latest_levels(
    staging_df: DataFrame,
    cdc_df: DataFrame,
    fact_df: DataFrame,
    products_df: DataFrame,
    warehouses_df: DataFrame,
) -> DataFrame:
    """Return each source's latest stock level and the reconciliation ``status`` per product-warehouse pair."""
    status = stock_status(
        *map(F.col, STOCK_COLUMNS), labels=("MATCH", "MISMATCH", "MISSING_DATA")
    )
    readings_df = _latest_readings(
        staging_df, cdc_df, fact_df, products_df, warehouses_df
    )
    return readings_df.select(*INVENTORY_KEYS, *_level_columns()).withColumn(
        "status", status
    )


def classify_discrepancies(
    staging_df: DataFrame,
    cdc_df: DataFrame,
    fact_df: DataFrame,
    products_df: DataFrame,
    warehouses_df: DataFrame,
) -> DataFrame:
    """Return logged product-warehouse pairs whose latest count or fact level differs from the CDC log, with causes.

    Each reading is labelled ``agrees``, ``missing``, ``outdated`` (stock has changed since) or ``conflicting``
    (differs despite being at least as recent as the log). Only ``conflicting`` sets ``needs_review``.
    """

    def classify_reading(source: str) -> Column:
        reading = F.col(source)
        log_reading = F.col("brz_stock")
        return (
            F.when(reading.isNull(), "missing")
            .when(reading["level"] == log_reading["level"], "agrees")
            .when(reading["time"] >= log_reading["time"], "conflicting")
            .otherwise("outdated")
        )

    return (
        _latest_readings(staging_df, cdc_df, fact_df, products_df, warehouses_df)
        .filter(F.col("brz_stock").isNotNull())
        .select(
            *INVENTORY_KEYS,
            *_level_columns(),
            classify_reading("stg_stock").alias("count_cause"),
            classify_reading("fct_stock").alias("fact_cause")
        )
        .filter("count_cause != 'agrees' OR fact_cause != 'agrees'")
        .withColumn(
            "needs_review", F.expr("'conflicting' IN (count_cause, fact_cause)")
        )
    )


def daily_close(
    cdc_df: DataFrame,
    fact_df: DataFrame,
    products_df: DataFrame,
    warehouses_df: DataFrame,
    schedule: DailySnapshotSchedule,
) -> DataFrame:
    """Count products with matched, mismatched, log-only and fact-only stock levels per daily close and warehouse."""
    log_spans_df = schedule.spans(
        change_log.filter_valid_changes(cdc_df), F.col("changed_at"), moment(None)
    )
    fact_spans_df = with_natural_keys(
        schedule.spans(
            fact_df.dropna(subset="stock_level"), F.col("start_date"), F.col("end_date")
        ),
        products_df,
        warehouses_df,
    )
    span_cols = [*INVENTORY_KEYS, "first_day", "stop_day"]
    spans_df = log_spans_df.select(
        *span_cols, _log_sort_key().alias("log")
    ).unionByName(
        fact_spans_df.select(
            *span_cols, _stock_recency_rank("start_date").alias("fact")
        ),
        allowMissingColumns=True,
    )
    log_level = F.col("log.level")
    fact_level = F.col("fact.level")
    match_flags = {
        "matched": (log_level == fact_level).eqNullSafe(True),
        "mismatched": (log_level != fact_level).eqNullSafe(True),
        "log_only": log_level.isNotNull() & fact_level.isNull(),
        "fact_only": log_level.isNull() & fact_level.isNotNull(),
    }
    totals_df = schedule.totals(
        resolve_overlapping_spans(spans_df, INVENTORY_KEYS, ["log", "fact"]),
        ["warehouse_id"],
        "close_date",
        **match_flags
    )
    return totals_df.filter(F.greatest(*match_flags) > 0)


def count_variance(staging_df: DataFrame, cdc_df: DataFrame) -> DataFrame:
    """Compare each complete stock count with the level in the CDC log as of the count time."""
    counts_df = staging_df.select(
        *INVENTORY_KEYS, "last_stock_check", F.col("stock_level").alias("counted_level")
    ).dropna()
    log_reading = F.struct(
        F.col(LEVEL).alias("log_level"), F.col("changed_at").alias("log_changed_at")
    )
    changes_df = change_log.filter_valid_changes(cdc_df).withColumn(
        "logged", log_reading
    )
    return (
        as_of_join(
            counts_df,
            changes_df,
            INVENTORY_KEYS,
            "last_stock_check",
            "changed_at",
            "logged",
            tie_break=F.col("cdc_id"),
        )
        .select(*counts_df.columns, "logged.*")
        .withColumn("difference", F.col("counted_level") - F.col("log_level"))
    )
