"""Keyword and fuzzy search for a batch of queries in a single pass over the catalogue.

The queries are a short caller-supplied list, so they are embedded in the plan as literals to avoid a join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse.functions.text import terms
from stockhouse.operators.groups import top_per_key

MAX_HITS = 20


def _explode_search_scores(
    searches: Sequence[str], score_column: str, scorer
) -> Column:
    """Build a generator of ``(search, score)`` rows; ``scorer`` maps a query's lowercased words to a score column."""
    if not searches or not all(search.split() for search in searches):
        raise ValueError("give at least one search, and no empty one")
    structs = (
        F.struct(
            F.lit(search).alias("search"),
            scorer(search.lower().split()).alias(score_column),
        )
        for search in dict.fromkeys(searches)
    )
    return F.inline(F.array(*structs))


def keyword_search(
    texts: DataFrame, searches: Sequence[str], hits: int = MAX_HITS
) -> DataFrame:
    """Find products whose text has every query word as a substring, ranked by first-word position, then text length."""
    text = F.col("search_text")

    def get_match_position(words: list[str]) -> Column:
        return F.when(
            F.least(F.lit(True), *map(text.contains, words)), F.instr(text, words[0])
        )

    matches = texts.select(
        "*", _explode_search_scores(searches, "found_at", get_match_position)
    ).dropna(subset="found_at")
    top_hits = top_per_key(
        matches, ["search"], ["found_at", F.length(text), "product_id"], hits
    )
    totals = matches.groupBy("search").agg(F.count("*").alias("total_matches"))
    return top_hits.join(totals, "search").select(
        "search", "position", "product_id", "product_name", "total_matches"
    )


def fuzzy_search(
    texts: DataFrame, searches: Sequence[str], hits: int = MAX_HITS, max_edits: int = 2
) -> DataFrame:
    """Find products with a term within ``max_edits`` of each query word, ranked by total Levenshtein distance."""

    def min_edit_distance(word: str) -> Column:
        distances = F.transform(
            "terms", lambda term: F.levenshtein(term, F.lit(word), max_edits)
        )
        return F.array_min(F.array_remove(distances, -1))

    tokenized = texts.select(
        "product_id", F.array_distinct(terms(F.col("search_text"))).alias("terms")
    )
    matches = tokenized.select(
        "product_id",
        _explode_search_scores(
            searches, "distance", lambda words: sum(map(min_edit_distance, words))
        ),
    ).dropna()
    return top_per_key(matches, ["search"], ["distance", "product_id"], hits).select(
        "search", "position", "product_id", "distance"
    )
