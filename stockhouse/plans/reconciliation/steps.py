"""Individual steps of the daily reconciliation, for tracing the source of a discrepancy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockhouse.dimensions import PRODUCT, WAREHOUSE
from stockhouse.functions.columns import alias_columns
from stockhouse.functions.messages import MATCH, MISMATCH, MISSING_DATA
from stockhouse.jobs import reconciliation
from stockhouse.operators.groups import repeat_rows
from stockhouse.schemas import NAME_COLUMNS
from stockhouse.sources.warehouse import read_tables


def join_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged stock count once per combination of product and warehouse versions matching its IDs."""
    tables = read_tables(
        spark, data_dir, "stg_inventory", PRODUCT.table, WAREHOUSE.table
    )
    return repeat_rows(reconciliation.staged_levels(*tables), "copies")


def agg_min_cdc_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time minimum CDC stock level per product name and warehouse name."""
    tables = read_tables(
        spark, data_dir, "brz_inventory_cdc", PRODUCT.table, WAREHOUSE.table
    )
    return (
        reconciliation.logged_levels(*tables)
        .groupBy(*NAME_COLUMNS)
        .agg(F.min("stock_level").alias("stock_level"))
    )


def full_join_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of the three sources, without the status flag."""
    return _compared(spark, data_dir).rows().drop("status_flag")


def status_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reconciled rows per status flag."""
    count_columns = {
        MATCH: "match_count",
        MISMATCH: "mismatch_count",
        MISSING_DATA: "missing_count",
    }
    counts_by_flag = F.create_map(
        *(
            expr
            for flag, column in count_columns.items()
            for expr in (F.lit(flag), F.col(column))
        )
    )
    flag_counts = reconciliation.count_by_pair(
        _tally_source_levels(spark, data_dir)
    ).select(F.explode(counts_by_flag).alias("status_flag", "rows"))
    return (
        flag_counts.filter(F.col("rows") > 0)
        .groupBy("status_flag")
        .agg(F.sum("rows").alias("row_count"))
    )


def agg_reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciliation's total, matching and failing row counts."""
    return reconciliation.count_by_pair(_tally_source_levels(spark, data_dir)).agg(
        *alias_columns(reconciliation.overall_counts())
    )


def filter_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reconciled rows that are not a match."""
    return reconciliation.discrepancies(_compared(spark, data_dir).rows())


def limit_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten discrepancies shown in the digest."""
    return _compared(spark, data_dir).first_discrepancies()


def format_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every discrepancy with its detail text, including those omitted from the digest."""
    return filter_discrepancies(spark, data_dir).withColumn(
        "detail", reconciliation.format_digest_detail()
    )


def _tally_source_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.aggregate_level_counts(
        *read_tables(spark, data_dir, *reconciliation.SOURCE_TABLES)
    )


def _compared(spark: SparkSession, data_dir: str) -> reconciliation.Reconciliation:
    return reconciliation.Reconciliation.of(
        *read_tables(spark, data_dir, *reconciliation.SOURCE_TABLES)
    )
