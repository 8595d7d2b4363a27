"""Find logged queries for which keyword search returns no results.

Both the search log and the catalogue are large, and a query word may match any substring of a term. They are
joined on character n-grams (``piece``): a text can contain a word only if it contains all of the word's n-grams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse.functions.text import terms
from stockhouse.operators.groups import top_per_key
from stockhouse.operators.joins import lookup_join, tiled_join, semi_join
from stockhouse.sources.scratch import materialize

_NGRAM_LENGTH = 6

# Number of texts sampled for a query's rarest n-gram in the first pass. This resolves most queries,
# and only the rest are checked against every text that contains the n-gram.
_INITIAL_CANDIDATES = 32


def find_zero_result_queries(searches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return queries that no single ``search_text`` fully matches, with the product most often opened instead.

    Queries are normalized to lower-case, space-separated words (``wording``). ``unknown_words`` counts
    a query's distinct words that appear in no text. Null searches and those without words are ignored.
    """
    normalized_query = F.array_join(terms(F.lower("search_text")), " ").alias("wording")
    open_counts = (
        searches.select(normalized_query, "opened_product_id")
        .groupBy("wording", "opened_product_id")
        .count()
    )
    product_rank = F.when(
        F.isnotnull("opened_product_id"),
        F.struct((-F.col("count")).alias("rank"), "opened_product_id"),
    )
    query_stats = open_counts.groupBy("wording").agg(
        F.sum("count").alias("searches"), F.min(product_rank).alias("top")
    )
    queries = materialize(
        query_stats.filter("wording != ''").withColumn(
            "number", F.monotonically_increasing_id()
        )
    )

    words = queries.select(
        "number", F.explode(_distinct_words("wording")).alias("wording")
    )
    unmatched = materialize(
        find_unmatched_queries(
            queries.select("wording").union(words.select("wording")), texts
        )
    )
    unknown_counts = semi_join(words, unmatched, ["wording"]).groupBy("number").count()
    return (
        queries.join(unmatched, "wording", "left_semi")
        .join(unknown_counts, "number", "left")
        .select(
            "wording",
            "searches",
            F.coalesce("count", F.lit(0)).cast("int").alias("unknown_words"),
            F.col("top.opened_product_id").alias("top_product_id"),
            F.coalesce(-F.col("top.rank"), F.lit(0)).alias("top_product_opens"),
        )
    )


def find_unmatched_queries(
    queries: DataFrame, texts: DataFrame, first_tries: int = _INITIAL_CANDIDATES
) -> DataFrame:
    """Return each distinct query (``wording``) for which no ``search_text`` contains all of its words."""
    distinct_queries = materialize(
        queries.distinct().withColumn("request", F.monotonically_increasing_id())
    )
    longest_ngrams = F.regexp_extract_all(
        "word", F.lit(f"(?s)(?=(^.{{1,{_NGRAM_LENGTH}}}|.{{{_NGRAM_LENGTH}}}))."), 1
    )
    words = distinct_queries.select(
        "request", F.explode(_distinct_words("wording")).alias("word")
    )
    query_ngrams = words.select(
        "request", F.explode(F.array_distinct(longest_ngrams)).alias("piece")
    )

    texts = materialize(
        texts.select("search_text")
        .dropna()
        .distinct()
        .withColumn("text_no", F.monotonically_increasing_id())
    )
    ngram_index = materialize(_build_ngram_index(texts, query_ngrams))
    doc_frequencies = lookup_join(
        query_ngrams, ngram_index.groupBy("piece").count(), ["piece"]
    )
    rarest_ngrams = (
        doc_frequencies.groupBy("request")
        .agg(F.min(F.struct("count", "piece")).alias("rarest"))
        .select("request", "rarest.*")
    )
    keyed_queries = materialize(distinct_queries.join(rarest_ngrams, "request"))

    def with_texts(postings: DataFrame) -> DataFrame:
        return lookup_join(postings, texts, ["text_no"], "inner").select(
            "piece", "search_text"
        )

    def drop_matched(queries_df: DataFrame, candidates: DataFrame) -> DataFrame:
        matched = candidates.filter(
            F.forall(
                _distinct_words("wording"),
                lambda word: F.col("search_text").contains(word),
            )
        )
        return queries_df.join(
            matched.select("request").distinct(), "request", "left_anti"
        )

    sampled_postings = top_per_key(
        ngram_index, ["piece"], [F.xxhash64("text_no")], first_tries
    )
    unmatched = materialize(
        drop_matched(
            keyed_queries,
            lookup_join(
                keyed_queries, with_texts(sampled_postings), ["piece"], "inner"
            ),
        )
    )
    unresolved = unmatched.filter(F.col("count") > first_tries)
    all_candidates = materialize(
        with_texts(semi_join(ngram_index, unresolved, ["piece"]))
    )
    return drop_matched(
        unmatched, tiled_join(unresolved, all_candidates, "piece")
    ).select("wording")


def _build_ngram_index(texts: DataFrame, query_ngrams: DataFrame) -> DataFrame:
    """Build an inverted index from query n-gram (``piece``) to ``text_no``. Each distinct term is split only once."""
    text_terms = texts.select(
        "text_no",
        F.explode(F.array_distinct(terms(F.col("search_text")))).alias("term"),
    )
    longest_ngrams = F.regexp_extract_all(
        "term", F.lit(f"(?s)(?=(.{{1,{_NGRAM_LENGTH}}}))."), 1
    )
    term_ngrams = (
        text_terms.select("term")
        .distinct()
        .select(
            F.xxhash64("term").alias("term_hash"),
            F.explode(longest_ngrams).alias("longest"),
        )
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.length("longest"))))
        .select("term_hash", F.left("longest", "length").alias("piece"))
    )
    matched_ngrams = materialize(
        semi_join(term_ngrams, query_ngrams, ["piece"]).distinct()
    )
    hashed_terms = text_terms.select("text_no", F.xxhash64("term").alias("term_hash"))
    return (
        lookup_join(hashed_terms, matched_ngrams, ["term_hash"], "inner")
        .select("piece", "text_no")
        .distinct()
    )


def _distinct_words(query_col: str) -> Column:
    return F.array_distinct(F.split(query_col, " "))
