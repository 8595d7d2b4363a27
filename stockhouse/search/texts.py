"""Product search texts and their inverted index."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse.dimensions import PRODUCT, current
from stockhouse.functions.text import terms
from stockhouse.functions.times import moment
from stockhouse.jobs.search_sync import with_search_text
from stockhouse.operators.intervals import valid_at
from stockhouse.operators.joins import lookup_join
from stockhouse.sources.scratch import materialize
from stockhouse.sources.sections import CURRENT
from stockhouse.sources.warehouse import Warehouse


def product_texts(products: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Materialize the id, name and ``search_text`` of every named product, using current or ``as_of`` versions."""
    versions = (
        current(products) if as_of is None else products.filter(valid_at(moment(as_of)))
    )
    named_products = PRODUCT.newest(
        versions, "product_name", "brand", "category"
    ).dropna(subset="product_name")
    return materialize(
        with_search_text(named_products).select(
            "product_id", "product_name", "search_text"
        )
    )


def compute_term_weights(texts: DataFrame) -> DataFrame:
    """Compute the TF-IDF ``weight`` per term and product, with ``occurrences`` as the term frequency."""
    term_frequencies = (
        texts.select("product_id", F.explode(terms(F.col("search_text"))).alias("term"))
        .groupBy("term", "product_id")
        .agg(F.count("*").alias("occurrences"))
    )
    doc_frequencies = (
        texts.select(
            F.explode(F.array_distinct(terms(F.col("search_text")))).alias("term")
        )
        .groupBy("term")
        .agg(F.count("*").alias("product_count"))
    )
    idf = F.log(texts.agg(F.count("*")).scalar() / F.col("product_count"))
    return lookup_join(term_frequencies, doc_frequencies, ["term"], "inner").withColumn(
        "weight", F.col("occurrences") * idf
    )


def build_term_index(warehouse: Warehouse, run_key: str) -> DataFrame:
    """Store the term weights sorted by term, so that a lookup skips all but a few row groups."""
    index = warehouse.table("search_terms")
    weights = compute_term_weights(
        product_texts(warehouse.table("dim_products_history").read([CURRENT]))
    )
    index.rewrite(
        weights.repartitionByRange("term", "product_id").sortWithinPartitions(
            "term", "product_id"
        ),
        run_key,
    )
    return index.read()


def read_term_postings(warehouse: Warehouse, term: str) -> DataFrame:
    """Read the postings for one term from the stored index."""
    return warehouse.read("search_terms").filter(F.col("term") == term)
