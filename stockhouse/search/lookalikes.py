"""Product substitutes and near-duplicate detection for the catalogue.

Products with identical text are grouped into one item, identified by their smallest product id, so
comparing a large group of exact duplicates costs no more than comparing a single product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse.dimensions import catalogue
from stockhouse.functions.text import normalize_text, trigrams
from stockhouse.operators.cosine import nearest_neighbours
from stockhouse.operators.groups import top_per_key
from stockhouse.operators.jaccard import find_similar_sets
from stockhouse.operators.joins import lookup_join, tiled_join
from stockhouse.search.texts import compute_term_weights
from stockhouse.sources.scratch import materialize


def _with_item_groups(products: DataFrame, text_col: str) -> DataFrame:
    """Group products by identical text and add each group's id (``item``) and size (``copies``)."""
    items = products.groupBy(text_col).agg(
        F.min("product_id").alias("item"), F.count("*").alias("copies")
    )
    joined = lookup_join(
        products, items.filter(F.col("copies") > 1), [text_col]
    ).fillna({"copies": 1})
    return materialize(
        joined.select(
            "product_id",
            text_col,
            F.coalesce("item", "product_id").alias("item"),
            "copies",
        )
    )


def find_substitutes(
    texts: DataFrame, top_k: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Return each product's ``top_k`` nearest neighbours by cosine similarity of term weights.

    The search is exact: similarities are not approximated and no neighbour is missed.
    """
    members = _with_item_groups(texts, "search_text")
    is_representative = F.col("product_id") == F.col("item")
    weights = materialize(
        compute_term_weights(texts)
        .join(members.filter(is_representative), "product_id", "left_semi")
        .withColumnsRenamed({"product_id": "item", "product_count": "frequency"})
    )
    duplicated_items = members.filter(is_representative & (F.col("copies") > 1)).join(
        weights.filter("weight > 0"), "item", "left_semi"
    )
    neighbours = nearest_neighbours(weights, top_k, min_similarity).union(
        duplicated_items.select("item", "item", F.lit(1.0))
    )

    # Keep one extra member per item, since self-matches are filtered out below.
    top_members = top_per_key(members, ["item"], ["product_id"], top_k + 1).select(
        F.col("item").alias("other"), F.col("product_id").alias("similar_product_id")
    )
    candidates = lookup_join(
        members.select("item", "product_id"),
        lookup_join(neighbours, top_members, ["other"], "inner"),
        ["item"],
        "inner",
    )
    top_matches = top_per_key(
        candidates.filter("product_id != similar_product_id"),
        ["product_id"],
        [F.desc("similarity"), "similar_product_id"],
        top_k,
    )
    return top_matches.select("product_id", "similar_product_id", "similarity")


def find_near_duplicates(products: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Return product pairs whose normalized names have a trigram Jaccard similarity of at least ``min_similarity``."""
    names = catalogue(products, "product_name").select(
        "product_id", normalize_text(F.col("product_name")).alias("name")
    )
    members = _with_item_groups(names.filter(F.length("name") >= 3), "name")
    items = members.filter(F.col("product_id") == F.col("item"))
    similar_items = find_similar_sets(
        items.select("item", trigrams(F.col("name")).alias("elements")), min_similarity
    )
    item_pairs = similar_items.union(
        items.filter(F.col("copies") > 1).select("item", "item", F.lit(1.0))
    )

    left_id = F.col("product_id")
    right_id = F.col("other_id")
    left_matches = materialize(
        lookup_join(members.select("item", left_id), item_pairs, ["item"], "inner")
    )
    return (
        tiled_join(
            left_matches,
            members.select(F.col("item").alias("other"), left_id.alias("other_id")),
            "other",
        )
        .filter((F.col("item") != F.col("other")) | (left_id < right_id))
        .select(
            F.least(left_id, right_id).alias("product_id_a"),
            F.greatest(left_id, right_id).alias("product_id_b"),
            "similarity",
        )
    )
