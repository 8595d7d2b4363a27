"""What shoppers met with when they opened a product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse import change_log
from stockhouse.change_log import LEVEL
from stockhouse.operators.timeline import Timeline, running_sum
from stockhouse.schemas import LOW_STOCK_THRESHOLD
from stockhouse.sources.scratch import materialize_with_metrics


def visits_with_stock(searches: DataFrame, log: DataFrame) -> DataFrame:
    """For each product and ``moment`` at which it was opened: the ``visits``, and its ``stock`` in all warehouses.

    A negative level counts as none, and the stock is null before the product's first change. Each change is
    turned into the units that it adds to the total. A running sum of those answers all visits, so no visit
    is joined to the product's warehouses.
    """
    _, changes = change_log.build_change_timeline(log)
    units, units_before = (
        F.greatest(F.col(level), F.lit(0)) for level in (LEVEL, "previous_level")
    )
    moves = changes.filter(F.isnull("previous_level") | (units != units_before)).select(
        "product_id",
        F.col("changed_at").alias("moment"),
        (units - units_before).alias("added"),
        F.lit(0).alias("visits"),
    )
    visits = searches.dropna(subset="opened_product_id").select(
        F.col("opened_product_id").alias("product_id"),
        F.col("searched_at").alias("moment"),
        F.lit(1).alias("visits"),
    )
    events = _compact_moves_to_visit_range(visits, moves).unionByName(
        visits, allowMissingColumns=True
    )
    moments = events.groupBy("product_id", "moment").agg(
        F.sum("added").alias("added"), F.sum("visits").alias("visits")
    )

    # A timeline reads its rows to sample them, and twice more if a product is heavy. Each read would sort the log.
    moments, found = materialize_with_metrics(moments, rows=F.count("*"))
    timeline = Timeline.fit(moments, ["product_id"], ["moment"], found["rows"])
    summed = timeline.scan(
        moments,
        total=running_sum(F.coalesce("added", F.lit(0))),
        changes=running_sum(F.isnotnull("added").cast("int")),
    )
    stock = F.when(F.col("changes") > 0, F.col("total")).alias("stock")
    return summed.filter("visits > 0").select("product_id", "moment", "visits", stock)


def demand_by_availability(
    searches: DataFrame, log: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Per product and day: all visits, those that met unknown, no or low stock, and the least stock that one met."""
    stock = F.col("stock")

    def visits_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("visits")).otherwise(0))

    return (
        visits_with_stock(searches, log)
        .groupBy("product_id", F.col("moment").cast("date").alias("visit_date"))
        .agg(
            F.sum("visits").alias("visits"),
            visits_if(stock.isNull()).alias("unknown_visits"),
            visits_if(stock == 0).alias("sold_out_visits"),
            visits_if((stock > 0) & (stock < threshold)).alias("low_visits"),
            F.min(stock).alias("min_stock"),
        )
    )


def _compact_moves_to_visit_range(visits: DataFrame, moves: DataFrame) -> DataFrame:
    """The moves up to the last visit. Those before the first take its moment, and so sum to one row per product.

    A null moment comes before all others, and stays as it is.
    """
    moment = F.col("moment")
    # The two moments travel as text, since Python cannot hold every time.
    span = visits.agg(
        F.min(moment).cast("string"), F.max(moment).cast("string")
    ).first()
    first, last = (F.lit(text).cast(visits.schema["moment"].dataType) for text in span)
    seen = moves.filter(moment.isNull() | (moment <= last))
    return seen.withColumn("moment", F.when(moment < first, first).otherwise(moment))
