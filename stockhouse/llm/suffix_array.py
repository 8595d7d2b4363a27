"""Build a generalized suffix array by prefix doubling (Manber and Myers, 1993), using only built-in Spark functions.

A suffix's rank by its first ``2h`` symbols is the rank of a pair: its rank by ``h`` symbols, and that
of the suffix ``h`` positions later. Only distinct pairs are sorted, so even a prefix shared by a third of
all suffixes is one row in the sort, and Spark splits the skewed join that maps its rank back to them.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockhouse.operators.joins import lookup_join
from stockhouse.sources.scratch import materialize, materialize_with_metrics

# Number of low bits that ``monotonically_increasing_id`` uses for the row number within a partition.
_ROW_BITS = 33
_END = -1


def suffix_ranks(
    symbols: DataFrame,
    sequence_cols: Sequence[str],
    depth: int | None = None,
    initial_length: int = 2,
) -> DataFrame:
    """Return the zero-based dense ``rank`` of every suffix in lexicographic order; equal suffixes share a rank.

    ``symbols`` must contain ``sequence_cols``, a ``position`` and a non-negative ``symbol``. A suffix ends
    at the first missing position. The first pass ranks by ``initial_length`` symbols (at least two), and each
    later pass doubles the prefix length until the ranks converge or at least ``depth`` symbols are compared.
    """
    sequence_window = Window.partitionBy(*sequence_cols).orderBy("position")

    def get_lead_rank(offset: int):
        is_contiguous = (
            F.lead("position", offset).over(sequence_window)
            == F.col("position") + offset
        )
        return (
            F.when(is_contiguous, F.lead("rank", offset).over(sequence_window))
            .otherwise(_END)
            .alias(f"ahead_{offset}")
        )

    ranks = symbols.select(*sequence_cols, "position", F.col("symbol").alias("rank"))
    offsets, prefix_length, prev_rank_count = (
        range(1, initial_length),
        initial_length,
        None,
    )
    while True:
        prefix_cols = ["rank", *(f"ahead_{offset}" for offset in offsets)]
        suffixes = materialize(ranks.select("*", *map(get_lead_rank, offsets)))
        prefix_ids, rank_count = assign_ordered_names(
            suffixes.select(*prefix_cols).distinct()
        )
        done = rank_count == prev_rank_count or (
            depth is not None and prefix_length >= depth
        )
        ranked_suffixes = lookup_join(
            suffixes,
            _to_dense_ranks(prefix_ids) if done else prefix_ids,
            prefix_cols,
            "inner",
        )
        ranks = ranked_suffixes.select(
            *sequence_cols, "position", F.col("name").alias("rank")
        )
        if done:
            return ranks
        offsets, prefix_length, prev_rank_count = (
            [prefix_length],
            2 * prefix_length,
            rank_count,
        )


def assign_ordered_names(distinct_rows: DataFrame) -> tuple[DataFrame, int]:
    """Sort by all columns and add an increasing, non-consecutive id as ``name``.

    Return the materialized DataFrame and its row count.
    """
    with_ids = distinct_rows.orderBy(*distinct_rows.columns).withColumn(
        "name", F.monotonically_increasing_id()
    )
    materialized, metrics = materialize_with_metrics(with_ids, rows=F.count("*"))
    return materialized, metrics["rows"]


def with_common_prefixes(entries: DataFrame) -> DataFrame:
    """Add ``lcp``: the length of the longest common prefix of each ``head`` and that of the previous rank.

    ``entries`` must have one row per ``rank``.
    """
    previous = entries.select(
        (F.col("rank") + 1).alias("rank"), F.col("head").alias("head_before")
    )
    matches = F.zip_with(
        "head", "head_before", lambda left, right: left.eqNullSafe(right)
    )
    lcp = F.coalesce(
        F.array_position(F.array_append(matches, False), False) - 1, F.lit(0)
    )
    return (
        entries.join(previous, "rank", "left")
        .withColumn("lcp", lcp)
        .drop("head_before")
    )


def with_intervals(entries: DataFrame) -> DataFrame:
    """Add ``interval`` to ``(rank, lcp, length)`` rows: the lowest rank that shares the row's first ``length`` symbols.

    An LCP interval starts where ``lcp < length``, so the latest start is forward-filled from the row's own
    block of ranks, falling back to earlier blocks. The input must include every rank of an interval.
    The block size is the square root of the maximum rank, which limits each window partition to about that size.
    """
    entries, metrics = materialize_with_metrics(entries, last=F.max("rank"))
    block_size = isqrt(metrics["last"] or 1)
    with_blocks = entries.withColumns(
        {
            "block": F.floor(F.col("rank") / block_size),
            "opening": F.when(F.col("lcp") < F.col("length"), F.col("rank")),
        }
    )
    preceding_blocks = (
        Window.partitionBy("length")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallback_starts = with_blocks.groupBy("length", "block").agg(
        F.max("opening").alias("carried")
    )
    fallback_starts = fallback_starts.withColumn(
        "carried", F.max("carried").over(preceding_blocks)
    )
    start_in_block = F.max("opening").over(
        Window.partitionBy("length", "block").orderBy("rank")
    )
    joined = with_blocks.join(fallback_starts, ["length", "block"])
    return joined.withColumn("interval", F.coalesce(start_in_block, "carried")).drop(
        "block", "opening", "carried"
    )


def _to_dense_ranks(prefix_ids: DataFrame) -> DataFrame:
    """Renumber ``name`` consecutively from 0. The window and the broadcast hold only one row per sort partition."""
    with_partition = prefix_ids.withColumn("part", F.shiftright("name", _ROW_BITS))
    partition_stats = with_partition.groupBy("part").agg(
        F.count("*").alias("size"), F.min("name").alias("lowest")
    )
    offset = (
        F.sum("size").over(Window.orderBy("part")) - F.col("size") - F.col("lowest")
    )
    with_offset = with_partition.join(
        F.broadcast(partition_stats.select("part", offset.alias("shift"))), "part"
    )
    return with_offset.withColumn("name", F.col("name") + F.col("shift")).drop(
        "part", "shift"
    )
