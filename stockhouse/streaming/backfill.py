"""Backfill a stream's output tables by replaying historical data."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockhouse.session import with_settings
from stockhouse.sources.scratch import create_scratch_folder
from stockhouse.sources.warehouse import read_table
from stockhouse.streaming.runner import read_stream

NUM_MICRO_BATCHES = 3


def backfill(
    spark: SparkSession,
    source_dir: str,
    order_exprs: Mapping[str, str],
    start_query: Callable[..., StreamingQuery],
    num_batches: int = NUM_MICRO_BATCHES,
) -> None:
    """Replay whole tables through a stream in sequential micro-batches of similar size.

    ``order_exprs`` maps each table to a time or integer SQL expression that defines its arrival order.
    Equal values share a micro-batch, and nulls go in the first. ``start_query`` takes one streaming DataFrame per
    table. It returns either an active query, which keeps its state loaded, or a terminated one, which is
    restarted for the next micro-batch.
    """
    # Allow one open file per micro-batch so that tasks can skip the sort before the partitioned write.
    session = with_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_batches + 1)}
    )
    tables = {
        name: read_table(session, source_dir, name).withColumn(
            "position", F.expr(order_expr)
        )
        for name, order_expr in order_exprs.items()
    }
    positions_df = reduce(
        DataFrame.union, (df.select("position") for df in tables.values())
    )
    batch_index_col = sum(
        (
            F.when(F.col("position") > bound, 1).otherwise(0)
            for bound in _cuts(positions_df, num_batches)
        ),
        F.lit(0),
    )

    scratch_dir = create_scratch_folder(spark, "backfill")
    for name, df in tables.items():
        batched_df = df.withColumn("increment", batch_index_col).drop("position")
        batched_df.write.parquet(
            f"{scratch_dir}/waiting/{name}", partitionBy="increment"
        )
        (scratch_dir / f"arrived/{name}").make_folder()

    streams = [
        read_stream(spark, f"{scratch_dir}/arrived/{name}", name)
        for name in order_exprs
    ]
    query = None
    try:
        for batch_index in range(num_batches):
            for name in order_exprs:
                staged_dir = scratch_dir / f"waiting/{name}/increment={batch_index}"
                if staged_dir.exists():
                    staged_dir.move_to(scratch_dir / f"arrived/{name}/{batch_index}")
            if query and (error := query.exception()):
                raise error
            if not (query and query.isActive):
                query = start_query(*streams)
            query.processAllAvailable()
    finally:
        if query:
            query.stop()


def _cuts(positions_df: DataFrame, num_batches: int) -> list[Column]:
    """Return the inclusive upper bound of every micro-batch except the last.

    Bounds are collected as strings because Python cannot represent every Spark timestamp.
    """
    percentiles = [step / num_batches for step in range(1, num_batches + 1)]
    bounds = (
        positions_df.agg(
            F.percentile_approx("position", percentiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    return [
        F.lit(bound).cast(positions_df.schema["position"].dataType)
        for bound in bounds[:-1]
    ]
