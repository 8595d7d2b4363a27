"""Jaccard set similarity join that avoids an all-pairs comparison.

Three filters run in sequence, each more expensive and more precise than the last. MinHash LSH assigns
similar sets to a shared bucket. A 128-bit bitmap signature (the ``outline`` column) prunes most false
positives. The remaining candidates are compared element by element, so every similarity is exact.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockhouse.operators.joins import (
    lookup_join,
    join_pair_values,
    tiled_join,
    semi_join,
)
from stockhouse.sources.scratch import materialize, materialize_with_metrics

# Buckets with more sets than this use prefix filtering instead of a full self-join.
LARGE_BUCKET_THRESHOLD = 64

# Probabilities that a pair exactly at the threshold collides in a given band, and in no band at all.
_BAND_RATE = 1 / 6
_MISS_RATE = 0.002
_TOLERANCE = 1e-9


def find_similar_sets(
    sets_df: DataFrame, min_similarity: float, crowd: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Return pairs ``item < other`` whose Jaccard ``similarity`` is at least ``min_similarity``.

    ``sets_df`` must have an ``item`` and a non-empty array of distinct ``elements``. Buckets with more than
    ``crowd`` sets use prefix filtering. The false negative rate is 1 in 500 for pairs exactly at
    ``min_similarity``, and much lower for more similar pairs.
    """
    hashed_df = sets_df.withColumn(
        "hashes", F.transform("elements", lambda element: F.xxhash64(element))
    )
    hashes = F.col("hashes")
    sets_df = materialize(
        hashed_df.select(
            "item",
            "elements",
            _bitmap_signature(hashes).alias("outline"),
            _lsh_band_keys(hashes, min_similarity).alias("bands"),
        )
    )

    buckets_df = sets_df.select("item", F.explode("bands").alias("bucket"))
    collisions_df = lookup_join(
        buckets_df,
        buckets_df.groupBy("bucket").count().filter(F.col("count") > 1),
        ["bucket"],
        "inner",
    )
    signatures_df = sets_df.select("item", "outline")
    is_large_bucket = F.col("count") > crowd
    bucket_members_df, metrics = materialize_with_metrics(
        collisions_df.join(signatures_df, "item"), crowded=F.count_if(is_large_bucket)
    )

    small_buckets_df = bucket_members_df.filter(~is_large_bucket)
    candidates_df = _filter_by_bitmap(
        small_buckets_df.join(
            _alias_as_other(small_buckets_df, "bucket"), "bucket"
        ).filter("item < other"),
        min_similarity,
    )
    if metrics["crowded"]:
        candidates_df = candidates_df.union(
            _filter_by_bitmap(
                _prefix_filter_pairs(
                    sets_df, bucket_members_df.filter(is_large_bucket), min_similarity
                ),
                min_similarity,
            )
        )

    pairs_df = join_pair_values(candidates_df, sets_df, "elements")
    intersection_size = F.size(F.array_intersect("item_elements", "other_elements"))
    similarity = intersection_size / (
        F.size("item_elements") + F.size("other_elements") - intersection_size
    )
    return pairs_df.select("item", "other", similarity.alias("similarity")).filter(
        F.col("similarity") >= min_similarity
    )


def _bitmap_signature(hashes: Column) -> Column:
    """Build a struct of the set's ``size`` and a bitmap of two 64-bit words, where each element toggles one bit."""

    def build_xor_bitmap(word_hashes: Column) -> Column:
        one = F.lit(1).cast("bigint")
        zero = F.lit(0).cast("bigint")
        return F.aggregate(
            word_hashes,
            zero,
            lambda acc, value: acc.bitwiseXOR(
                F.call_function("shiftleft", one, value % 64)
            ),
        )

    return F.struct(
        F.size(hashes).alias("size"),
        build_xor_bitmap(F.filter(hashes, lambda value: value < 0)).alias("low"),
        build_xor_bitmap(F.filter(hashes, lambda value: value >= 0)).alias("high"),
    )


def _alias_as_other(df: DataFrame, key: str) -> DataFrame:
    return df.select(
        key, F.col("item").alias("other"), F.col("outline").alias("other_outline")
    )


def _filter_by_bitmap(pairs_df: DataFrame, min_similarity: float) -> DataFrame:
    """Drop pairs whose bitmap Hamming distance exceeds the symmetric difference size that ``min_similarity`` allows."""
    signature = F.col("outline")
    other_signature = F.col("other_outline")
    hamming_distance = sum(
        F.bit_count(signature[word].bitwiseXOR(other_signature[word]))
        for word in ("low", "high")
    )
    max_distance = (signature["size"] + other_signature["size"]) * (
        (1 - min_similarity) / (1 + min_similarity)
    ) + _TOLERANCE
    return pairs_df.filter(hamming_distance <= max_distance).select("item", "other")


def _lsh_band_keys(hashes: Column, min_similarity: float) -> Column:
    """Compute one bucket key per LSH band. Two sets share a key if all MinHash values in that band match."""
    min_similarity = min(min_similarity, 0.9)
    hashes_per_band = max(math.floor(math.log(_BAND_RATE, min_similarity)), 1)
    num_bands = math.ceil(
        math.log(_MISS_RATE) / math.log1p(-(min_similarity**hashes_per_band))
    )
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, (num_bands, hashes_per_band), dtype=np.uint64
    ) | np.uint64(1)

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(batch: pa.Array) -> pa.Array:
        values = batch.flatten().to_numpy().view(np.uint64)
        offsets = batch.offsets.to_numpy()
        keys = np.zeros((len(batch), num_bands), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            keys[:, band] += (
                np.minimum.reduceat(values * multiplier, offsets[:-1] - offsets[0])
                * multiplier
            )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * num_bands, keys.view(np.int64).ravel()
        )

    return compute_band_keys(hashes)


def _prefix_filter_pairs(
    sets_df: DataFrame, large_buckets_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Return candidate pairs in large buckets that share one of their rarest elements, as all similar pairs must.

    Implements the prefix filter from Xiao et al., "Efficient similarity joins for near duplicate
    detection" (2008): the smaller set in a pair only needs to index a prefix about half as long.
    """
    elements_df = semi_join(sets_df, large_buckets_df, ["item"]).select(
        "item", F.size("elements").alias("size"), F.explode("elements").alias("element")
    )
    frequency_rank = (
        F.row_number().over(Window.partitionBy("item").orderBy("count", "element")) - 1
    )
    ranked_df = lookup_join(
        elements_df, elements_df.groupBy("element").count(), ["element"]
    ).withColumn("rest", 1 - frequency_rank / F.col("size") + _TOLERANCE)
    probe_prefixes_df = materialize(
        ranked_df.filter(F.col("rest") >= min_similarity)
        .join(large_buckets_df.select("item", "bucket", "outline"), "item")
        .select(F.xxhash64("bucket", "element").alias("key"), "item", "outline", "rest")
    )
    index_prefixes_df = _alias_as_other(
        probe_prefixes_df.filter(
            F.col("rest") >= 2 * min_similarity / (1 + min_similarity)
        ),
        "key",
    )
    return tiled_join(probe_prefixes_df, index_prefixes_df, "key").filter(
        F.col("other_outline.size") <= F.col("outline.size")
    )
