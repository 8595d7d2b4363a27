"""Skew-resistant joins for data where one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse.functions.times import epoch_micros
from stockhouse.operators.timeline import Timeline, latest
from stockhouse.session import estimate_size_bytes, get_shuffle_partitions
from stockhouse.sources.scratch import materialize

_ROWS_PER_TILE = 1000

# Session config key: ``prefilter_by_keys`` skips tables of up to this many bytes.
NARROW_ABOVE_BYTES = "spark.stockhouse.narrowAboveBytes"
_DEFAULT_NARROW_ABOVE_BYTES = 256 * 2**20
_NARROW_RATIO = 100


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key. Null keys never match.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions of
    ``df``. Skew join optimization only applies to a join that reads two shuffles directly, which is not the
    case when the lookup table was just grouped by the same keys. Adding a hash of the keys to the join
    condition re-enables it. The hash comes first because it also sorts faster than IDs with a common prefix.
    """
    key_aliases = {name: f"_their_{name}" for name in keys}
    join_conditions = [F.xxhash64(*keys) == F.xxhash64(*key_aliases.values())]
    join_conditions += [
        F.col(left_key) == F.col(right_key)
        for left_key, right_key in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys exist in ``other_df``."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not exist in ``other_df``, including all rows with a null key."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def unseen(df: DataFrame, history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are missing from a much larger ``history_df``. Expects one row per key in ``df``.

    The history is first semi-joined to the incoming keys. For a small increment this only scans the
    history, whereas a direct anti join would shuffle all of it.
    """
    return df.join(
        history_df.join(df, list(keys), "left_semi"), list(keys), "left_anti"
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``df``, keeping at least the rows that match ``keys_df`` on all columns of ``keys_df``.

    Spark cannot broadcast the preserved side of an outer join, so looking up a few rows shuffles the whole
    table. If ``df`` is large, and much larger than ``keys_df``, a semi join reduces it first in a single scan.
    """
    threshold_bytes = int(
        df.sparkSession.conf.get(NARROW_ABOVE_BYTES, str(_DEFAULT_NARROW_ABOVE_BYTES))
    )
    size_bytes = estimate_size_bytes(df)
    if (
        size_bytes <= threshold_bytes
        or size_bytes < _NARROW_RATIO * estimate_size_bytes(keys_df)
    ):
        return df
    return materialize(semi_join(df, keys_df, keys_df.columns))


def join_pair_values(
    candidates_df: DataFrame, items_df: DataFrame, value_col: str
) -> DataFrame:
    """Deduplicate candidate pairs as ``item < other`` and add ``item_<value_col>`` and ``other_<value_col>``."""
    ordered_df = candidates_df.select(
        F.least("item", "other").alias("item"),
        F.greatest("item", "other").alias("other"),
    )
    pairs_df = ordered_df.filter("item != other").distinct()
    for side in ("item", "other"):
        pairs_df = lookup_join(
            pairs_df,
            items_df.select("item", value_col).toDF(side, f"{side}_{value_col}"),
            [side],
            "inner",
        )
    return pairs_df


def tiled_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Perform a salted inner join for keys that may be skewed on both sides."""
    left_df, right_df, tile_cols = assign_tiles(left_df, right_df, key)
    return left_df.join(right_df, tile_cols).drop("_row", "_column")


def assign_tiles(
    left_df: DataFrame, right_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides of a join into tiles of bounded size, and return them with the tile key columns.

    Spark detects skew from input size, so it misses a small group that produces a huge output. Each key's
    output is therefore split into a grid of tiles. A left row is replicated across one grid row and a
    right row across one grid column, so each pair is joined exactly once.
    """
    tagged_keys_df = left_df.select(key, F.lit(True).alias("is_left")).union(
        right_df.select(key, F.lit(False))
    )
    grid_sizes_df = tagged_keys_df.groupBy(key).agg(
        F.ceil(F.count_if("is_left") / _ROWS_PER_TILE).alias("_row"),
        F.ceil(F.count_if(~F.col("is_left")) / _ROWS_PER_TILE).alias("_column"),
    )
    tile_cols = [key, "_row", "_column"]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            lookup_join(
                df, grid_sizes_df.filter("_row > 0 AND _column > 0"), [key], "inner"
            )
            .withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), salt_col))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *tile_cols)
        )

    return (
        salt_and_replicate(left_df, "_row", "_column"),
        salt_and_replicate(right_df, "_column", "_row"),
        tile_cols,
    )


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    value_col: str,
    tie_break: Column | None = None,
    forward: bool = False,
) -> DataFrame:
    """Add to each row the ``value_col`` of its key's latest event at or before the row's time, or null if none.

    With ``forward``, use the earliest event at or after that time. Ties between events are resolved by the
    highest ``tie_break``. Timestamps must not be null. Rows and events are unioned and sorted into one
    timeline, so the cost scales with the sum of their sizes rather than the product.
    """

    def build_sort_key(time_col: str) -> Column:
        return (-epoch_micros(F.col(time_col)) if forward else F.col(time_col)).alias(
            "_position"
        )

    tagged_events_df = events_df.dropna(subset=list(keys)).select(
        *keys,
        build_sort_key(event_time_col),
        F.lit(False).alias("_asks"),
        (F.lit(0) if tie_break is None else tie_break).alias("_tie_break"),
        F.struct(value_col).alias("_event"),
    )

    def union_sides(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        tagged_left_df = left_df.select(
            "*", build_sort_key(row_time_col), F.lit(True).alias("_asks")
        )
        return tagged_left_df.unionByName(right_df, allowMissingColumns=True)

    timeline = Timeline.fit(
        union_sides(df, tagged_events_df), keys, ["_position", "_asks", "_tie_break"]
    )

    def match_events(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        filled_df = timeline.scan(
            union_sides(left_df, right_df), _found=latest(F.col("_event"))
        )
        return filled_df.filter("_asks").select(
            *left_df.columns, F.col("_found")[value_col].alias(value_col)
        )

    if not timeline.heavy_ties:
        return match_events(df, tagged_events_df)
    matches_df = match_events(
        df.select(*keys, row_time_col).distinct(), tagged_events_df.distinct()
    )
    return lookup_join(df, matches_df, [*keys, row_time_col])
