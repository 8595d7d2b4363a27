"""Rebuild and incrementally update the fact table, and compact the change log.

Each job is idempotent per run key and returns the result of that run.
"""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse import change_log
from stockhouse.change_log import LEVEL, ORDER_COLUMNS
from stockhouse.dimensions import (
    PRODUCT,
    WAREHOUSE,
    Dimension,
    current,
    with_natural_keys,
)
from stockhouse.functions.times import moment
from stockhouse.operators.changes import (
    CLOSED,
    INSERTED,
    KEPT,
    action_counts,
    build_scd2_versions,
    expire_where,
    with_action,
    validity_columns,
)
from stockhouse.operators.intervals import lookup_version_at
from stockhouse.operators.joins import lookup_join
from stockhouse.schemas import INVENTORY_KEYS
from stockhouse.sources.scratch import materialize
from stockhouse.sources.sections import CURRENT
from stockhouse.sources.warehouse import Warehouse


def build_fact_from_log(
    cdc_log: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Build one SCD2 version per stock level change, keyed to the dimension versions valid at its start date."""
    timeline, changes = change_log.build_change_timeline(cdc_log)
    level_changes = changes.filter(~F.col(LEVEL).eqNullSafe(F.col("previous_level")))
    scd2_columns = ["start_date", "end_date", "is_current"]
    fact = build_scd2_versions(timeline, level_changes, open_end=None).select(
        "cdc_id", *INVENTORY_KEYS, F.col(LEVEL).alias("stock_level"), *scd2_columns
    )
    for dimension, versions in ((WAREHOUSE, warehouses), (PRODUCT, products)):
        keyed_versions = versions.withColumnRenamed(
            dimension.surrogate_key, dimension.fact_key
        )
        fact = lookup_version_at(
            fact, keyed_versions, dimension.id, "start_date", dimension.fact_key
        )
    return fact.select(
        "cdc_id",
        *INVENTORY_KEYS,
        PRODUCT.fact_key,
        WAREHOUSE.fact_key,
        "stock_level",
        *scd2_columns,
    )


def rebuild_fact(warehouse: Warehouse, run_key: str) -> DataFrame:
    """Overwrite the fact table with the full history derived from the change log."""
    fact_table = warehouse.table("fct_inventory_history")
    fact_table.rewrite(
        build_fact_from_log(
            *map(warehouse.read, ["brz_inventory_cdc", PRODUCT.table, WAREHOUSE.table])
        ),
        run_key,
    )
    return fact_table.written(run_key)


def _current_keys(dimension: Dimension, versions: DataFrame, name: str) -> DataFrame:
    return (
        current(versions)
        .groupBy(dimension.id)
        .agg(F.max(dimension.surrogate_key).alias(name))
    )


def apply_latest_changes(
    fact: DataFrame, cdc_log: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Apply the latest change per product-warehouse pair and return the fact rows with an ``action`` column.

    A change applies if both its ids have a current version, and either the pair has no current fact
    rows or the change is later than all of them and differs from at least one.
    """
    fact_with_ids = materialize(with_natural_keys(fact, products, warehouses, "left"))
    level = F.col("stock_level")
    has_single_level = (F.min(level) == F.max(level)) & (F.count(level) == F.count("*"))
    current_state = (
        current(fact_with_ids)
        .groupBy(*INVENTORY_KEYS)
        .agg(
            F.max("start_date").alias("newest_start"),
            F.when(has_single_level, F.min(level)).alias("agreed_level"),
        )
    )
    is_later = F.col("newest_start").isNull() | (
        F.col("changed_at") > F.col("newest_start")
    )
    pending_changes = (
        change_log.get_latest_changes(cdc_log)
        .join(current_state, INVENTORY_KEYS, "left")
        .filter(is_later & ~F.col(LEVEL).eqNullSafe(F.col("agreed_level")))
    )
    for dimension, versions in ((WAREHOUSE, warehouses), (PRODUCT, products)):
        pending_changes = lookup_join(
            pending_changes,
            _current_keys(dimension, versions, dimension.fact_key),
            [dimension.id],
            "inner",
        )
    pending_changes = materialize(
        pending_changes.select(
            *INVENTORY_KEYS, PRODUCT.fact_key, WAREHOUSE.fact_key, LEVEL, "changed_at"
        )
    )

    changed_at = F.col("changed_at")
    existing_rows = expire_where(
        lookup_join(
            fact_with_ids,
            pending_changes.select(*INVENTORY_KEYS, changed_at),
            INVENTORY_KEYS,
        ),
        changed_at.isNotNull(),
        changed_at,
    )
    new_rows = pending_changes.withColumns(
        {
            "stock_level": F.col(LEVEL),
            "start_date": changed_at,
            **validity_columns(moment(None), None),
        }
    )
    return existing_rows.select(*fact.columns, "action").union(
        with_action(new_rows.select(*fact.columns), INSERTED)
    )


def merge_changes(
    warehouse: Warehouse, run_key: str, notes: dict | None = None
) -> DataFrame:
    """Merge the latest changes into the fact table and return the full table with an ``action`` column."""
    fact_table = warehouse.table("fct_inventory_history")
    merged = apply_latest_changes(
        fact_table.read([CURRENT]),
        *map(warehouse.read, ["brz_inventory_cdc", PRODUCT.table, WAREHOUSE.table]),
    )
    fact_table.rewrite(
        merged, run_key, [CURRENT], action_counts(CLOSED, INSERTED), notes
    )
    return fact_table.written(run_key).unionByName(
        with_action(fact_table.untouched(run_key), KEPT)
    )


def repoint_keys(warehouse: Warehouse, run_key: str) -> DataFrame:
    """Point current fact rows to the latest current dimension versions and return the updated rows.

    A foreign key is left unchanged if it is null or unknown, or if its id has no current version.
    """
    fact_table = warehouse.table("fct_inventory_history")
    fact = fact_table.read([CURRENT])
    is_repointed = F.lit(False)
    key_columns = []
    for dimension in (PRODUCT, WAREHOUSE):
        versions = warehouse.read(dimension.table)
        key_mapping = lookup_join(
            versions,
            _current_keys(dimension, versions, "target"),
            [dimension.id],
            "inner",
        )
        stale_keys = key_mapping.filter(
            F.col("target") != F.col(dimension.surrogate_key)
        )
        foreign_key = F.col(dimension.fact_key)
        old_key_name = f"old_{dimension.label}_key"
        fact = dimension.resolve(fact, stale_keys, ["target"])
        fact = fact.withColumns(
            {
                old_key_name: foreign_key,
                dimension.fact_key: F.coalesce("target", foreign_key),
            }
        ).drop("target")
        is_repointed |= F.col(old_key_name) != foreign_key
        key_columns += [old_key_name, foreign_key.alias(f"new_{dimension.label}_key")]
    fact_table.rewrite(
        fact, run_key, [CURRENT], {"rows_repointed": F.count_if(is_repointed)}
    )
    return (
        fact_table.written(run_key)
        .filter(is_repointed)
        .select(*key_columns, "stock_level", "start_date")
    )


def remap_dropped_keys(warehouse: Warehouse, run_key: str) -> DataFrame:
    """Remap all fact rows from product versions dropped by a repair to the retained versions.

    Run this after each product history repair, or those rows will be orphaned. Returns the
    full table, with the previous key in ``dropped_pk_id`` for remapped rows.
    """
    fact_table = warehouse.table("fct_inventory_history")
    foreign_key = PRODUCT.fact_key
    key_mapping = (
        warehouse.read("product_key_map")
        .distinct()
        .withColumn(foreign_key, F.col("dropped_pk_id"))
    )
    remapped = lookup_join(fact_table.read(), key_mapping, [foreign_key]).withColumn(
        foreign_key, F.coalesce("kept_pk_id", foreign_key)
    )
    fact_table.rewrite(
        remapped.drop("kept_pk_id"),
        run_key,
        counts={"rows_remapped": F.count("dropped_pk_id")},
    )
    return fact_table.written(run_key)


def compact_change_log(cdc_log: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep all changes from ``cutoff`` on, plus the latest and lowest-level earlier change per product-warehouse pair.

    Current stock and reconciliation depend on those two changes. ``reason`` records why each row was kept.
    """
    recent_changes = (
        change_log.filter_valid_changes(cdc_log)
        .filter(F.col("changed_at") >= moment(cutoff))
        .distinct()
    )
    older_changes = change_log.get_latest_changes(
        change_log.before(cdc_log, cutoff),
        lowest=F.min(F.struct(LEVEL, *ORDER_COLUMNS)),
    )
    value_columns = [LEVEL, *ORDER_COLUMNS]
    opening_change = F.struct(*value_columns, F.lit("opening").alias("reason"))
    lowest_change = F.struct(
        *(F.col("lowest")[name].alias(name) for name in value_columns),
        F.lit("lowest").alias("reason"),
    )
    retained_changes = F.when(
        F.col("lowest.cdc_id") == F.col("cdc_id"), F.array(opening_change)
    ).otherwise(F.array(opening_change, lowest_change))
    return recent_changes.withColumn("reason", F.lit("recent")).unionByName(
        older_changes.select(*INVENTORY_KEYS, F.inline(retained_changes))
    )


def compact_log(
    warehouse: Warehouse, cutoff: datetime, run_key: str, notes: dict | None = None
) -> DataFrame:
    """Compact the stored change log and quarantine its invalid rows in ``rejected_changes``.

    Invalid rows are first staged in a directory recorded in the rewrite's report. This keeps them identical
    to the rows the rewrite dropped, even if the log grew or was compacted before an interrupted run resumed.
    """
    log_table = warehouse.table("brz_inventory_cdc")
    rejected_table = warehouse.table("rejected_changes")
    if (report := log_table.report(run_key)) is None:
        changes = log_table.read()
        staging_dir = f"set-aside-{uuid4().hex}"
        changes.filter(~change_log.is_usable()).write.parquet(
            f"{rejected_table.location}/{staging_dir}"
        )
        report = log_table.rewrite(
            compact_change_log(changes, cutoff),
            run_key,
            notes={**(notes or {}), "set_aside": staging_dir},
        )
    if rejected_table.report(run_key) is None:
        invalid_changes = warehouse.spark.read.schema(rejected_table.schema).parquet(
            f"{rejected_table.location}/{report['set_aside']}"
        )
        rejected_table.append(invalid_changes, run_key)
    return log_table.written(run_key)


def run_nightly_upkeep(warehouse: Warehouse, cutoff: datetime, run_key: str) -> dict:
    """Compact the log, merge it into the fact table and repoint foreign keys, allowing concurrent appends to both.

    Returns each table's row count before and after. Rerun with the same run key to resume an interrupted run.
    """

    def count_rows(name: str) -> int:
        return warehouse.table(name).count_stored()

    log_name = "brz_inventory_cdc"
    fact_name = "fct_inventory_history"
    first_run_keys = {log_name: f"{run_key}/compact", fact_name: f"{run_key}/merge"}
    compact_log(
        warehouse,
        cutoff,
        first_run_keys[log_name],
        {"rows_before": count_rows(log_name)},
    )
    merge_changes(
        warehouse, first_run_keys[fact_name], {"rows_before": count_rows(fact_name)}
    )
    repoint_keys(warehouse, f"{run_key}/repoint")
    counts_before = {
        name: warehouse.table(name).report(step_key)["rows_before"]
        for name, step_key in first_run_keys.items()
    }
    return {
        name: {"rows_before": row_count, "rows_after": count_rows(name)}
        for name, row_count in counts_before.items()
    }
