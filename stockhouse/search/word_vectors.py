"""Word and subword vectors learned from the catalogue and search click-through data.

- Every catalogue word and category has a deterministic random vector. A word's vector is a weighted sum of
  its own and those of its categories. Its magnitude grows the more specific the word is to one category.
- A glossary word takes the vector of its definition.
- A query word's vector combines the catalogue words shared by most products opened after searching for it.
  This captures synonyms, slang and translations, while generic words such as "cheap" stay near zero.
- Character n-gram vectors are learned in the same ways, to handle out-of-vocabulary words.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockhouse.dimensions import catalogue
from stockhouse.functions.text import lower_and_trim
from stockhouse.operators.joins import lookup_join, anti_join
from stockhouse.sources.scratch import materialize_in_small_partitions, materialize

DIMENSIONS = 64

# Baseline weight of a word, even one that carries no category signal, such as a colour.
_BASE_VECTOR_WEIGHT = 0.2
# Weight of a word's category vectors relative to its own vector.
_TOPIC_WEIGHT = 0.7
# Discount for a word shared by all products in a category, such as its name, since it does not distinguish them.
_FREQUENCY_DISCOUNT = 0.7
# Pseudo-count added to denominators so that rare words are not overweighted.
_SMOOTHING = 2

_WORD_PATTERN = r"\p{IsThai}{1,80}|[\p{L}\p{M}&&\P{IsThai}]{1,80}"
_NGRAM_LENGTH = 4
# Distinguishes n-grams from whole words in the vocabulary.
_NGRAM_PREFIX = "#"
# Substring lengths to try when segmenting an unknown word into known words.
_SUBWORD_LENGTHS = range(3, 17)


def learn_word_vectors(
    products: DataFrame, searches: DataFrame, glossary: DataFrame
) -> DataFrame:
    """Learn a ``vector`` per ``word``. The logged ``searches`` and the ``(word, meaning)`` glossary may be empty."""
    named_products, searches = materialize_in_small_partitions(
        catalogue(products, "product_name", "category"),
        searches.select("opened_product_id", "search_text"),
    )
    product_words = materialize(
        named_products.withColumn(
            "word", _explode_words(F.concat_ws(" ", "product_name", "category"))
        ).drop("product_name")
    )
    catalogue_vectors = materialize(_build_catalogue_vectors(product_words))

    definitions = glossary.select(
        F.lower("word").alias("piece"), _explode_words(F.col("meaning")).alias("word")
    )
    known_vectors = materialize(
        catalogue_vectors.union(
            anti_join(
                _sum_weighted_vectors(
                    definitions, catalogue_vectors, "piece", F.lit(1)
                ).toDF(*catalogue_vectors.columns),
                catalogue_vectors,
                ["word"],
            )
        )
    )
    search_vectors = materialize(
        _build_search_log_vectors(searches, product_words, catalogue_vectors)
    )

    ngram_vectors = known_vectors.select(
        F.explode(_char_ngrams(F.col("word"))).alias("word"), "vector"
    )
    ngram_vectors = ngram_vectors.groupBy("word").agg(
        _aggregate_per_dimension("avg(vector[{}])").alias("vector")
    )
    return known_vectors.union(
        anti_join(search_vectors, known_vectors, ["word"])
    ).union(anti_join(ngram_vectors, search_vectors, ["word"]))


def embed(texts: DataFrame, key: str, word_vectors: DataFrame) -> DataFrame:
    """Embed each ``search_text`` as the sum of its word vectors, omitting texts with no known word or subword.

    An unknown word is represented by the longest known words it contains plus the mean of its n-gram
    vectors. The subword matching segments unspaced Thai and maps plurals to their singulars.
    """
    words = texts.select(key, _explode_words(F.col("search_text")).alias("word"))
    unknown_words = anti_join(
        words.select("word").distinct(), word_vectors, ["word"]
    ).toDF("whole")
    ngrams = unknown_words.withColumn("grams", _char_ngrams(F.col("whole"))).select(
        "whole", F.explode("grams").alias("word"), (1 / F.size("grams")).alias("share")
    )
    inferred_vectors = _sum_weighted_vectors(
        _segment_unknown_words(unknown_words, word_vectors).union(ngrams),
        word_vectors,
        "whole",
        F.col("share"),
    )
    return _sum_weighted_vectors(
        words, word_vectors.union(inferred_vectors), key, F.lit(1)
    ).toDF(key, "embedding")


def _build_catalogue_vectors(product_words: DataFrame) -> DataFrame:
    counts = materialize(product_words.groupBy("word", "category").count())
    counts = lookup_join(
        counts,
        counts.groupBy("category").agg(F.max("count").alias("most")),
        ["category"],
    )
    relative_freq = F.coalesce(F.col("count") / (F.col("most") + _SMOOTHING), F.lit(0))
    category_share = F.col("count") / (
        F.sum("count").over(Window.partitionBy("word")) + _SMOOTHING
    )
    affinities = counts.withColumn(
        "tie", F.when(F.isnull("category"), 0).otherwise(category_share**2)
    )
    category_vector = _hash_vector(
        "category",
        F.col("tie") * _TOPIC_WEIGHT * (1 - _FREQUENCY_DISCOUNT * relative_freq),
    )
    topics = (
        affinities.withColumn("pull", category_vector)
        .groupBy("word")
        .agg(
            F.max("tie").alias("tie"),
            F.max(relative_freq).alias("commonness"),
            _aggregate_per_dimension("sum(pull[{}])").alias("topic"),
        )
    )
    base_vector = _hash_vector(
        "word", (F.col("tie") + _BASE_VECTOR_WEIGHT) * (1 - F.col("commonness"))
    )
    return topics.select(
        "word",
        F.zip_with(base_vector, "topic", lambda a, b: (a + b).cast("float")).alias(
            "vector"
        ),
    )


def _build_search_log_vectors(
    searches: DataFrame, product_words: DataFrame, catalogue_vectors: DataFrame
) -> DataFrame:
    """Learn vectors for query words and n-grams from the products that shoppers opened.

    Each product counts once per token, so popular products do not dominate.
    """
    query_words = searches.select(
        lower_and_trim(F.col("opened_product_id")).alias("product"),
        _explode_words(F.col("search_text")).alias("word"),
    )
    tokens = F.explode(F.array_append(_char_ngrams(F.col("word")), F.col("word")))
    token_products = materialize(
        query_words.dropna().select("product", tokens.alias("piece")).distinct()
    )
    catalogue_words = product_words.select(
        lower_and_trim(F.col("product_id")).alias("product"), "word"
    )

    cooccurrences = (
        lookup_join(token_products, catalogue_words, ["product"], "inner")
        .groupBy("piece", "word")
        .count()
        .filter("count > 1")
    )
    with_totals = lookup_join(
        cooccurrences,
        token_products.groupBy("piece").agg(F.count("*").alias("products")),
        ["piece"],
        "inner",
    )
    return _sum_weighted_vectors(
        with_totals,
        catalogue_vectors,
        "piece",
        (F.col("count") / (F.col("products") + _SMOOTHING)) ** 2,
    ).toDF(*catalogue_vectors.columns)


def _segment_unknown_words(
    unknown_words: DataFrame, word_vectors: DataFrame
) -> DataFrame:
    """Return the known words within each unknown word (``whole``) and the fraction of it they cover (``share``).

    Matches fully contained in a longer match are dropped.
    """
    positions = unknown_words.select(
        "whole", F.explode(F.sequence(F.lit(1), F.length("whole"))).alias("start")
    )
    spans = positions.withColumn("length", F.explode(F.lit(list(_SUBWORD_LENGTHS))))
    end = F.col("start") + F.col("length")
    substrings = spans.filter(end <= F.length("whole") + 1).withColumn(
        "word", F.substr("whole", "start", "length")
    )
    preceding_window = (
        Window.partitionBy("whole")
        .orderBy("start", F.desc("length"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = lookup_join(substrings, word_vectors, ["word"], "left_semi").withColumn(
        "covered", F.max(end).over(preceding_window)
    )
    maximal_matches = matches.filter(end > F.coalesce("covered", F.lit(0)))
    return maximal_matches.select(
        "whole", "word", (F.col("length") / F.length("whole")).alias("share")
    )


def _sum_weighted_vectors(
    df: DataFrame, word_vectors: DataFrame, key: str, weight: Column
) -> DataFrame:
    weighted = lookup_join(
        df.withColumn("weight", weight), word_vectors, ["word"], "inner"
    )
    return weighted.groupBy(key).agg(
        _aggregate_per_dimension("sum(weight * vector[{}])").alias("vector")
    )


def _explode_words(text: Column) -> Column:
    """Explode text into distinct lower-case runs of Thai or non-Thai letters, splitting very long runs."""
    return F.explode(
        F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0))
    )


def _char_ngrams(word: Column) -> Column:
    ngrams = F.regexp_extract_all(
        F.concat(F.lit("<"), word, F.lit(">")), F.lit(f"(?=(.{{{_NGRAM_LENGTH}}}))."), 1
    )
    return F.transform(
        F.array_distinct(ngrams), lambda ngram: F.concat(F.lit(_NGRAM_PREFIX), ngram)
    )


def _hash_vector(text_col: str, scale: Column) -> Column:
    """Build a deterministic random vector, where each bit of the text's hash sets the sign of one dimension."""
    axes = F.sequence(F.lit(0), F.lit(DIMENSIONS - 1))
    return F.transform(
        axes, lambda axis: (F.getbit(F.xxhash64(text_col), axis) * 2 - 1) * scale
    )


def _aggregate_per_dimension(sql_template: str) -> Column:
    return F.expr(
        f"array({', '.join(map(sql_template.format, range(DIMENSIONS)))})"
    ).cast("array<float>")
