"""Daily reconciliation of staging, CDC and fact stock levels by product and warehouse name.

The reconciled rows for a name pair are the Cartesian product of its staging rows, its minimum CDC level
and its current fact rows, which can far exceed the input size. To avoid this row explosion, the sources
are pre-aggregated to row counts per name pair and stock level. All totals, the digest and the warehouse
scores are derived from those counts. Only ``Reconciliation.rows`` expands the full Cartesian product.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse.dimensions import PRODUCT, WAREHOUSE, current, with_names
from stockhouse.functions import messages
from stockhouse.functions.columns import alias_columns
from stockhouse.operators.groups import repeat_rows, top_per_key
from stockhouse.operators.joins import lookup_join, tiled_join
from stockhouse.operators.timeline import Timeline, running_sum
from stockhouse.schemas import NAME_COLUMNS, INVENTORY_KEYS, STOCK_COLUMNS
from stockhouse.sources.outbox import Outbox
from stockhouse.sources.scratch import materialize, materialize_with_metrics
from stockhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SOURCE_TABLES = [
    "stg_inventory",
    "brz_inventory_cdc",
    "fct_inventory_history",
    "dim_products_history",
    "dim_warehouses",
]
COUNT_COLUMNS = ["total_count", "match_count", "mismatch_count", "missing_count"]
MAX_DIGEST_ITEMS = 10

# Name pairs with more distinct level combinations than this are treated as skewed and joined across multiple tasks.
SKEW_ROW_THRESHOLD = 1_000_000


def join_all_version_names(
    levels: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Join names from all dimension versions. Versions sharing a name multiply ``copies`` instead of adding rows."""
    for dimension, versions in ((PRODUCT, products), (WAREHOUSE, warehouses)):
        names = versions.groupBy(dimension.id, dimension.name).agg(
            F.count("*").alias("versions")
        )
        copies = F.col("copies") * F.coalesce("versions", F.lit(1))
        levels = (
            lookup_join(levels, names, [dimension.id])
            .withColumn("copies", copies)
            .drop("versions")
        )
    return levels.select(*NAME_COLUMNS, "stock_level", "copies")


def staged_levels(
    staging: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Return the staged stock levels, joined to every historical product and warehouse name."""
    counts = staging.groupBy(*INVENTORY_KEYS, "stock_level").agg(
        F.count("*").alias("copies")
    )
    return join_all_version_names(counts, products, warehouses)


def logged_levels(
    changes: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Return the minimum CDC stock level per inventory key, joined to every historical product and warehouse name."""
    min_levels = changes.groupBy(*INVENTORY_KEYS).agg(
        F.min("new_stock_level").alias("stock_level"), F.lit(1).alias("copies")
    )
    return join_all_version_names(min_levels, products, warehouses)


def aggregate_level_counts(
    staging: DataFrame,
    changes: DataFrame,
    fact: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Count ``stg_rows`` and ``fct_rows`` per name ``pair`` and stock level, flagging CDC levels as ``logged``.

    Null names never match, so those rows are grouped into a separate pair for each source.
    """
    fact_levels = with_names(current(fact), products, warehouses).select(
        *NAME_COLUMNS, "stock_level", F.lit(1).alias("copies")
    )
    all_levels = (
        staged_levels(staging, products, warehouses)
        .withColumn("source", F.lit("stg"))
        .union(
            logged_levels(changes, products, warehouses).withColumn(
                "source", F.lit("brz")
            )
        )
        .union(fact_levels.withColumn("source", F.lit("fct")))
    )
    source = F.col("source")
    null_name_source = F.when(
        F.col("product_name").isNull() | F.col("warehouse_name").isNull(), source
    )
    level_counts = all_levels.groupBy(
        *NAME_COLUMNS, null_name_source.alias("alone_in"), "stock_level"
    ).agg(
        *(
            F.sum(F.when(source == name, F.col("copies")).otherwise(0)).alias(
                f"{name}_rows"
            )
            for name in ("stg", "fct")
        ),
        F.bool_or(source == "brz").alias("logged"),
    )
    return level_counts.select(
        F.struct(*NAME_COLUMNS, "alone_in").alias("pair"),
        "stock_level",
        "stg_rows",
        "fct_rows",
        "logged",
    )


def count_by_pair(level_counts: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute ``brz_stock`` and reconciled row counts by status for each name pair."""
    has_level = F.col("stock_level").isNotNull()
    same_level_count = F.col("stg_rows") * F.col("fct_rows")
    min_cdc_level = F.min(F.when(has_level & F.col("logged"), F.col("stock_level")))
    match_count = F.coalesce(
        F.min_by(same_level_count, F.when(F.col("logged"), F.col("stock_level"))),
        F.lit(0),
    )
    total_count = F.greatest(F.sum("stg_rows"), F.lit(1)) * F.greatest(
        F.sum("fct_rows"), F.lit(1)
    )
    non_null_count = F.sum(F.when(has_level, F.col("stg_rows"))) * F.sum(
        F.when(has_level, F.col("fct_rows"))
    )
    complete_count = F.when(min_cdc_level.isNotNull(), non_null_count).otherwise(0)
    return level_counts.groupBy("pair").agg(
        min_cdc_level.alias("brz_stock"),
        total_count.alias("total_count"),
        match_count.alias("match_count"),
        (complete_count - match_count).alias("mismatch_count"),
        (total_count - complete_count).alias("missing_count"),
        *alias_columns(aggregates),
    )


def overall_counts() -> dict[str, Column]:
    """Return expressions that aggregate ``count_by_pair`` output into total, match and error counts."""
    total_count, match_count = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("total_count", "match_count")
    )
    return {
        "total_count": total_count,
        "match_count": match_count,
        "error_count": total_count - match_count,
    }


def discrepancies(reconciled: DataFrame) -> DataFrame:
    """Filter to reconciled rows that do not match."""
    return reconciled.filter(F.col("status_flag") != messages.MATCH)


def format_digest_detail() -> Column:
    """Format a reconciled row as a digest entry."""
    return messages.format_discrepancy(
        [*map(F.col, NAME_COLUMNS)], [*map(F.col, STOCK_COLUMNS)], F.col("status_flag")
    )


@dataclass(frozen=True)
class Reconciliation:
    """Reconciliation result: materialized per-level (``tally``) and per-pair (``pairs``) counts, plus overall ``counts``."""

    tally: DataFrame
    pairs: DataFrame
    counts: dict[str, int]
    crowded_pairs: int

    @classmethod
    def of(
        cls, *sources: DataFrame, crowd: int = SKEW_ROW_THRESHOLD
    ) -> "Reconciliation":
        """Eagerly reconcile the sources, passed in ``SOURCE_TABLES`` order. ``crowd`` is the skew threshold."""
        level_counts = materialize(aggregate_level_counts(*sources))
        combinations = F.count_if(F.col("stg_rows") > 0) * F.count_if(
            F.col("fct_rows") > 0
        )
        pairs, counts = materialize_with_metrics(
            count_by_pair(level_counts, is_crowded=combinations > crowd),
            crowded=F.count_if("is_crowded"),
            **overall_counts(),
        )
        skewed_pair_count = counts.pop("crowded")
        return cls(level_counts, pairs, counts, skewed_pair_count)

    def rows(self) -> DataFrame:
        """Return all reconciled rows, including duplicates, with their three stock levels and ``status_flag``."""
        stg_counts = self.pairs.select("pair", "brz_stock", "is_crowded").join(
            _source_level_counts(self.tally, "stg"), "pair", "left"
        )
        fct_counts = _source_level_counts(self.tally, "fct")
        joined = stg_counts.filter("NOT is_crowded").join(fct_counts, "pair", "left")
        if self.crowded_pairs:
            joined = joined.unionByName(
                tiled_join(stg_counts.filter("is_crowded"), fct_counts, "pair")
            )
        return repeat_rows(_to_reconciled_rows(joined), "copies")

    def first_discrepancies(self, limit: int = MAX_DIGEST_ITEMS) -> DataFrame:
        """Return the first ``limit`` discrepancies by names and stock levels (nulls last), ranked in ``position``."""
        failing_pairs = self.pairs.filter("match_count < total_count")
        # Over-fetch: up to three pairs share their names if one name is null, and at most one combination matches.
        pairs = materialize(
            failing_pairs.orderBy(
                *(F.asc_nulls_last(f"pair.{name}") for name in NAME_COLUMNS)
            ).limit(limit + 2)
        )
        level_counts = self.tally.join(pairs, "pair", "left_semi")
        joined = pairs
        for source in ("stg", "fct"):
            lowest_levels = top_per_key(
                _source_level_counts(level_counts, source),
                ["pair"],
                [F.asc_nulls_last(f"{source}_stock")],
                limit + 1,
            )
            joined = joined.join(lowest_levels.drop("position"), "pair", "left")

        copy_index = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(limit))))
        candidates = discrepancies(_to_reconciled_rows(joined)).withColumn(
            "copy", copy_index
        )
        order_by = [F.asc_nulls_last(name) for name in (*NAME_COLUMNS, *STOCK_COLUMNS)]
        return top_per_key(candidates, [], order_by, limit).drop("copies", "copy")

    def digest(self, limit: int = MAX_DIGEST_ITEMS) -> DataFrame:
        """Build a single-row digest with ``body``, ``details`` and counts. The result is empty if all rows match."""
        details = F.sort_array(
            F.collect_list(F.struct("position", format_digest_detail().alias("detail")))
        )
        counts = self.counts | {
            "overflow_count": max(self.counts["error_count"] - limit, 0)
        }
        body_cols = (
            "total_count",
            "match_count",
            "error_count",
            "details.detail",
            "overflow_count",
        )
        return (
            self.first_discrepancies(limit)
            .agg(
                details.alias("details"),
                *(
                    F.lit(count).cast("bigint").alias(name)
                    for name, count in counts.items()
                ),
            )
            .filter(F.size("details") > 0)
            .withColumn(
                "body", messages.format_reconciliation_digest(*map(F.col, body_cols))
            )
        )


def _source_level_counts(level_counts: DataFrame, source: str) -> DataFrame:
    """Return the stock levels present in one source, with their row counts."""
    count_col = f"{source}_rows"
    return level_counts.filter(F.col(count_col) > 0).select(
        "pair", F.col("stock_level").alias(f"{source}_stock"), count_col
    )


def _to_reconciled_rows(joined: DataFrame) -> DataFrame:
    """Convert stock level combinations to reconciled rows, with each row's multiplicity in ``copies``."""
    copies = F.coalesce("stg_rows", F.lit(1)) * F.coalesce("fct_rows", F.lit(1))
    status = messages.stock_status(*map(F.col, STOCK_COLUMNS))
    return joined.select(
        *(f"pair.{name}" for name in NAME_COLUMNS),
        *STOCK_COLUMNS,
        status.alias("status_flag"),
        copies.alias("copies"),
    )


def score_warehouses(level_counts: DataFrame) -> DataFrame:
    """Compute status counts, match rate and ``units_apart`` per warehouse name, plus a grand total.

    ``units_apart`` is the sum of absolute differences between staging and fact stock over all combinations.
    Running sums over a pair's ascending levels give each level's difference from all lower ones in one pass.
    """
    level = F.col("stock_level")
    stg_rows = F.col("stg_rows")
    fct_rows = F.col("fct_rows")
    amounts = {
        "stg_seen": stg_rows,
        "stg_units": stg_rows * level,
        "fct_seen": fct_rows,
        "fct_units": fct_rows * level,
    }
    running_sums = {
        name: running_sum(F.when(level.isNotNull(), amount).otherwise(0))
        for name, amount in amounts.items()
    }
    windowed = Timeline.fit(level_counts, ["pair"], ["stock_level"]).scan(
        level_counts, **running_sums
    )
    stg_excess = stg_rows * (level * F.col("fct_seen") - F.col("fct_units"))
    fct_excess = fct_rows * (level * F.col("stg_seen") - F.col("stg_units"))
    pairs = count_by_pair(
        windowed, units_apart=F.sum(F.coalesce(stg_excess + fct_excess, F.lit(0)))
    )
    return (
        pairs.withColumn("warehouse_name", F.col("pair.warehouse_name"))
        .rollup("warehouse_name")
        .agg(
            (F.grouping("warehouse_name") == 1).alias("is_total"),
            *(F.sum(name).alias(name) for name in (*COUNT_COLUMNS, "units_apart")),
        )
        .select(
            "is_total",
            "warehouse_name",
            *COUNT_COLUMNS,
            (F.col("match_count") / F.col("total_count")).alias("match_rate"),
            "units_apart",
        )
    )


def reconcile(warehouse: Warehouse) -> Reconciliation:
    """Reconcile the stored tables and log the counts. Discrepancies log a warning rather than raising."""
    result = Reconciliation.of(*map(warehouse.read, SOURCE_TABLES))
    log.log(
        logging.WARNING if result.counts["error_count"] else logging.INFO,
        "reconciled: %s",
        result.counts,
    )
    return result


def send_digest(
    warehouse: Warehouse, clock: datetime, limit: int = MAX_DIGEST_ITEMS
) -> DataFrame:
    """Queue the daily digest if there are discrepancies, and return one row per discrepancy it lists."""
    outbox = Outbox(warehouse)
    run_key = f"reconciliation/{clock.isoformat()}"
    if outbox.messages.report(run_key) is None:
        outbox.post(reconcile(warehouse).digest(limit), run_key)
    count_cols = ["total_count", "match_count", "error_count", "overflow_count"]
    return outbox.messages.written(run_key).select(
        F.inline("details"), *count_cols, F.col("body").alias("message")
    )
