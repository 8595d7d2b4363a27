"""Cosine nearest-neighbour search over sparse unit vectors, without comparing all pairs.

Terms are ordered rarest first. An item's ``reach`` at a term is its squared suffix norm: the sum of
its squared weights from that term on. Two items with reaches ``r`` and ``s`` at their first shared
term have a cosine similarity of at most ``sqrt(r * s)`` (Anastasiu and Karypis, "L2AP", 2014). This
bound prunes nearly every frequent term.

A *dense* term, whose posting list is still long after pruning, is not expanded into pairs. Among items
that contain a term subset in the same proportions, those with the most weight on it dominate the rest
as neighbours through that subset. Each item is therefore joined only to the top few items for each of
its subsets. In any similar pair, one item's reach on the shared subset is at least the minimum
similarity, so only such items need to be ranked.

An item with too many dense terms to enumerate their subsets is compared with the full posting list of
each, in tiles that emit only their top pairs. The cost is quadratic in the posting list length, but
it is distributed across tasks and the result is exact.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockhouse.operators.groups import top_per_key
from stockhouse.operators.joins import (
    assign_tiles,
    lookup_join,
    join_pair_values,
    semi_join,
    anti_join,
)
from stockhouse.sources.scratch import materialize, materialize_with_metrics

# Terms with more candidate items than this are treated as dense.
DENSE_TERM_THRESHOLD = 256

# Subsets are enumerated only for items with at most this many terms from their first dense term on.
MAX_SET_TERMS = 12

# Multiply a tile's vectors this many terms at a time to keep the matrices small.
_TERMS_PER_STEP = 1024

_TOLERANCE = 1e-9


def nearest_neighbours(
    weights: DataFrame,
    k: int,
    min_similarity: float,
    crowd: int = DENSE_TERM_THRESHOLD,
    max_set_terms: int = MAX_SET_TERMS,
) -> DataFrame:
    """Return each ``item``'s ``k`` most similar ``other`` items with a ``similarity`` of at least ``min_similarity``.

    ``weights`` has one row per item and term: ``item``, ``term``, the term's ``frequency`` in the
    collection, its ``occurrences`` in the item, and a ``weight`` proportional to those occurrences.
    Terms with more than ``crowd`` candidate items are treated as dense.
    """
    bound = min_similarity**2 - _TOLERANCE
    vectors = materialize(
        _build_unit_vectors(weights).filter(F.col("terms")[0]["reach"] >= bound)
    )
    postings = (
        vectors.select("item", F.posexplode("terms").alias("index", "entry"))
        .select("item", "index", "entry.term", "entry.reach")
        .filter(F.col("reach") >= bound)
    )
    dense_terms, metrics = materialize_with_metrics(
        postings.groupBy("term").count().filter(F.col("count") > crowd),
        terms=F.count("*"),
    )

    sparse_postings = anti_join(postings, dense_terms, ["term"])
    high_norm_postings = sparse_postings.filter(
        F.col("reach") >= min_similarity - _TOLERANCE
    )
    candidates = _filter_by_upper_bound(
        sparse_postings.join(_alias_as_other(high_norm_postings), "term"), bound
    )
    if metrics["terms"]:
        dense_postings = semi_join(postings, dense_terms, ["term"])
        candidates = candidates.union(
            _dense_term_candidates(
                vectors, dense_postings, k, min_similarity, max_set_terms
            )
        )

    similar_pairs = _with_cosine(candidates, vectors).filter(
        F.col("similarity") >= min_similarity - _TOLERANCE
    )
    symmetric_pairs = similar_pairs.select(
        F.stack(F.lit(2), "item", "other", "other", "item").alias("item", "other"),
        F.least(F.greatest("similarity", F.lit(min_similarity)), F.lit(1.0)).alias(
            "similarity"
        ),
    )
    return top_per_key(
        symmetric_pairs, ["item"], [F.desc("similarity"), "other"], k
    ).drop("position")


def _build_unit_vectors(weights: DataFrame) -> DataFrame:
    """Collect each item's hashed ``terms`` with a frequency above 1, rarest first, with normalised weight and reach."""
    weights = weights.withColumn("term", F.xxhash64("term"))
    squared_weight = F.col("weight") ** 2
    by_frequency_desc = Window.partitionBy("item").orderBy(
        F.desc("frequency"), F.desc("term")
    )
    squared_norm = F.sum(squared_weight).over(
        by_frequency_desc.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    normalised = weights.filter(F.col("weight") > 0).withColumns(
        {
            "weight": F.col("weight") / F.sqrt(squared_norm),
            "reach": F.sum(squared_weight).over(by_frequency_desc) / squared_norm,
        }
    )
    entry = F.struct("frequency", "term", "occurrences", "weight", "reach")
    return (
        normalised.filter(F.col("frequency") > 1)
        .groupBy("item")
        .agg(F.sort_array(F.collect_list(entry)).alias("terms"))
    )


def _alias_as_other(df: DataFrame, join_key: str = "term") -> DataFrame:
    return df.select(
        join_key, F.col("item").alias("other"), F.col("reach").alias("other_reach")
    )


def _filter_by_upper_bound(pairs: DataFrame, bound: float) -> DataFrame:
    return pairs.filter(F.col("reach") * F.col("other_reach") >= bound).select(
        "item", "other"
    )


def _dense_term_candidates(
    vectors: DataFrame,
    dense_postings: DataFrame,
    k: int,
    min_similarity: float,
    max_set_terms: int,
) -> DataFrame:
    """Generate candidates for pairs whose first shared term is dense."""
    bound = min_similarity**2 - _TOLERANCE
    max_reach = dense_postings.groupBy("term").agg(F.max("reach").alias("best"))
    dense_postings = materialize(
        lookup_join(dense_postings, max_reach, ["term"]).filter(
            F.col("reach") * F.col("best") >= bound
        )
    )
    is_short = F.size("terms") <= max_set_terms
    suffixes, metrics = materialize_with_metrics(
        vectors.join(
            dense_postings.groupBy("item").agg(F.min("index").alias("index")), "item"
        ).select(
            "item", F.slice("terms", F.col("index") + 1, F.size("terms")).alias("terms")
        ),
        long=F.count_if(~is_short),
    )

    short_suffixes = suffixes.filter(is_short)
    high_norm_subsets = _enumerate_term_subsets(
        short_suffixes, min_similarity - _TOLERANCE
    )
    top_items = top_per_key(
        high_norm_subsets, ["proportions"], [F.desc("reach"), "item"], k + 1
    )
    pairs = _enumerate_term_subsets(short_suffixes, bound).join(
        materialize(_alias_as_other(top_items, "set")), "set"
    )
    candidates = _filter_by_upper_bound(pairs, bound)
    if not metrics["long"]:
        return candidates
    postings = dense_postings.join(
        suffixes.select("item", (~is_short).alias("is_long")), "item"
    ).join(vectors, "item")
    return candidates.union(_tile_candidates(postings, k, min_similarity))


def _tile_candidates(postings: DataFrame, k: int, min_similarity: float) -> DataFrame:
    """Return each item's top ``k`` candidates among pairs in which at least one item has a long suffix.

    For each term, a pair is scored on the suffixes starting at that term. The score equals the cosine at the
    first shared term and is lower at later ones, so only an item that is at least as similar can displace a neighbour.
    """
    suffix = F.slice("terms", F.col("index") + 1, F.size("terms"))
    is_long = F.col("is_long")
    has_high_norm = F.col("reach") >= min_similarity - _TOLERANCE
    postings = materialize(
        postings.select(
            "item",
            "term",
            "reach",
            "is_long",
            suffix["term"].alias("terms"),
            suffix["weight"].alias("weights"),
        )
    )

    def with_join_key(df: DataFrame, long_has_high_norm: Column) -> DataFrame:
        return df.select(
            F.xxhash64("term", long_has_high_norm).alias("crowd"),
            "item",
            "terms",
            "weights",
        )

    # Every similar pair has a high-norm item, so low-norm long items only still need pairing with high-norm short ones.
    other_items = with_join_key(postings, F.lit(True)).union(
        with_join_key(postings.filter(has_high_norm & ~is_long), F.lit(False))
    )
    long_items, other_items, tile_keys = assign_tiles(
        with_join_key(postings.filter(is_long), has_high_norm), other_items, "crowd"
    )
    scored = _top_k_per_tile(long_items, other_items, tile_keys, k, min_similarity)
    deduplicated = scored.groupBy("item", "other").agg(F.max("score").alias("score"))
    return top_per_key(deduplicated, ["item"], [F.desc("score"), "other"], k).select(
        "item", "other"
    )


def _top_k_per_tile(
    left: DataFrame,
    right: DataFrame,
    tile_keys: list[str],
    k: int,
    min_similarity: float,
) -> DataFrame:
    """For each ``item`` in a tile, return the top ``k`` items from the opposite side by dot product (``score``)."""

    def to_coo(table: pa.Table, terms: pa.Array) -> tuple[np.ndarray, ...]:
        columns = pc.index_in(pc.list_flatten(table["terms"]), terms).fill_null(-1)
        arrays = (
            pc.list_parent_indices(table["terms"]),
            columns,
            pc.list_flatten(table["weights"]),
        )
        return tuple(array.to_numpy() for array in arrays)

    def compute_dot_products(left_table: pa.Table, right_table: pa.Table) -> np.ndarray:
        terms = pc.unique(pc.list_flatten(left_table["terms"]))
        shared_terms = terms.filter(
            pc.is_in(terms, pc.list_flatten(right_table["terms"]))
        )
        sparse_matrices = [
            (len(table), *to_coo(table, shared_terms))
            for table in (left_table, right_table)
        ]
        scores = np.zeros((len(left_table), len(right_table)))
        for start in range(0, len(shared_terms), _TERMS_PER_STEP):
            width = min(_TERMS_PER_STEP, len(shared_terms) - start)
            matrices = []
            for height, rows, columns, weights in sparse_matrices:
                in_chunk = (columns >= start) & (columns < start + width)
                matrices.append(np.zeros((height, width)))
                matrices[-1][rows[in_chunk], columns[in_chunk] - start] = weights[
                    in_chunk
                ]
            scores += matrices[0] @ matrices[1].T
        return scores

    def select_top_pairs(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        left_table = left_table.sort_by("item")
        right_table = right_table.sort_by("item")
        scores = compute_dot_products(left_table, right_table)
        self_indices = (
            pc.index_in(left_table["item"], right_table["item"])
            .fill_null(-1)
            .to_numpy()
        )
        scores[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf
        results = []
        for items, candidates, remaining_scores in (
            (right_table, left_table, scores.T.copy()),
            (left_table, right_table, scores),
        ):
            rows = np.arange(len(items))
            for _ in range(k):
                best_indices = remaining_scores.argmax(axis=1)
                score = remaining_scores[rows, best_indices]
                remaining_scores[rows, best_indices] = -np.inf
                pairs = pa.table(
                    {
                        "item": items["item"],
                        "other": candidates["item"].take(best_indices),
                        "score": score,
                    }
                )
                results.append(pairs.filter(score >= min_similarity - _TOLERANCE))
        return pa.concat_tables(results)

    item_type = left.schema["item"].dataType.simpleString()
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left, right = (
        df.select(*(F.col(name).alias(name) for name in df.columns))
        for df in (left, right)
    )
    tiles = left.groupBy(*tile_keys).cogroup(right.groupBy(*tile_keys))
    return tiles.applyInArrow(
        select_top_pairs, f"item {item_type}, other {item_type}, score double"
    )


def _enumerate_term_subsets(items: DataFrame, min_reach: float) -> DataFrame:
    """List each item's term subsets with a ``reach`` of at least ``min_reach``, hashed as ``set`` and ``proportions``.

    Subsets are built one term at a time. A term is skipped only if the remaining terms can still meet ``min_reach``.
    """

    def make_subset(
        reach: Column, terms_hash: Column, proportions_hash: Column
    ) -> Column:
        return F.struct(
            reach.alias("reach"),
            terms_hash.alias("set"),
            proportions_hash.alias("proportions"),
        )

    def expand_subsets(subsets: Column, entry: Column) -> Column:
        squared_weight = entry["weight"] * entry["weight"]

        def add_term(subset: Column) -> Column:
            proportions_hash = F.xxhash64(
                subset["proportions"], entry["term"], entry["occurrences"]
            )
            return make_subset(
                subset["reach"] + squared_weight,
                F.xxhash64(subset["set"], entry["term"]),
                proportions_hash,
            )

        without_term = F.filter(
            subsets,
            lambda subset: subset["reach"] + entry["reach"] - squared_weight
            >= min_reach,
        )
        return F.concat(without_term, F.transform(subsets, add_term))

    empty_hash = F.lit(0).cast("bigint")
    subsets = F.aggregate(
        "terms",
        F.array(make_subset(F.lit(0.0), empty_hash, empty_hash)),
        expand_subsets,
    )
    return items.select("item", F.inline(subsets)).filter(F.col("reach") >= min_reach)


def _with_cosine(candidates: DataFrame, vectors: DataFrame) -> DataFrame:
    weight_maps = vectors.withColumn(
        "weights", F.map_from_arrays("terms.term", "terms.weight")
    )
    item_weights = F.col("item_weights")
    other_weights = F.col("other_weights")
    shared_terms = F.array_intersect(
        F.map_keys(item_weights), F.map_keys(other_weights)
    )
    cosine = F.aggregate(
        shared_terms,
        F.lit(0.0),
        lambda acc, term: acc + item_weights[term] * other_weights[term],
    )
    return join_pair_values(candidates, weight_maps, "weights").select(
        "item", "other", cosine.alias("similarity")
    )
