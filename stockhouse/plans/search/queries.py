"""The search table, its indexes and predefined search queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stockhouse.dimensions import PRODUCT
from stockhouse.functions.times import moment
from stockhouse.jobs.search_sync import sync_search_index
from stockhouse.operators.intervals import valid_at
from stockhouse.plans.dates import RUN_TIME, NEW_YEAR
from stockhouse.search import keywords, lookalikes, semantic
from stockhouse.search.texts import build_term_index, product_texts
from stockhouse.search.unanswered import find_zero_result_queries
from stockhouse.sources.warehouse import Warehouse, read_table, read_tables

KEYWORD_SEARCHES = [
    "kettle",
    "organic tea",
    "500 ml",
    "compact kitchen",
    "café",
    "หม้อ",
    "100%",
]
MISSPELT_SEARCHES = [
    "ketle",
    "grocey",
    "orgnic noodels",
    "shampo",
    "kichen clasic",
    "elite cafe",
    "กะทะ",
]
MEANING_SEARCHES = [
    *("pot", "soap", "trousers", "garden hoe", "kettles", "pants", "saucepan"),
    *("กาต้มน้ำ", "กาต้มน้ำไฟฟ้า", "น้ำผึ้ง", "เลื่อย"),
]


def search_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search table after syncs at NEW_YEAR and RUN_TIME that quarantine conflicts, then one that does not."""
    warehouse = Warehouse.temporary(spark, data_dir)
    valid_at_new_year = warehouse.read(PRODUCT.table).filter(valid_at(moment(NEW_YEAR)))
    sync_search_index(warehouse, NEW_YEAR, valid_at_new_year, set_conflicts_aside=True)
    sync_search_index(warehouse, RUN_TIME, set_conflicts_aside=True)
    sync_search_index(warehouse, RUN_TIME + timedelta(minutes=1))
    return warehouse.read("product_search_index")


def search_term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the weighted inverted index from terms to products."""
    return build_term_index(Warehouse.temporary(spark, data_dir), RUN_TIME.isoformat())


def product_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hits for each keyword query."""
    return keywords.keyword_search(
        product_texts(read_table(spark, data_dir, PRODUCT.table)), KEYWORD_SEARCHES
    )


def fuzzy_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 fuzzy matches for each misspelt query."""
    return keywords.fuzzy_search(
        product_texts(read_table(spark, data_dir, PRODUCT.table)), MISSPELT_SEARCHES
    )


def semantic_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most semantically similar products for each English or Thai query.

    Embeddings are computed for the catalogue as of NEW_YEAR, then refreshed incrementally at RUN_TIME.
    """
    warehouse = Warehouse.temporary(spark, data_dir)
    encoder = semantic.CatalogueEncoder.train(warehouse, "catalogue")
    products = warehouse.read(PRODUCT.table)
    semantic.refresh_embeddings(
        warehouse,
        product_texts(products, as_of=NEW_YEAR),
        encoder,
        NEW_YEAR.isoformat(),
    )
    semantic.refresh_embeddings(
        warehouse, product_texts(products), encoder, RUN_TIME.isoformat()
    )
    return semantic.semantic_search(
        warehouse.read("product_embeddings"), encoder, MEANING_SEARCHES
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five substitutes for each product."""
    return lookalikes.find_substitutes(
        product_texts(read_table(spark, data_dir, PRODUCT.table))
    )


def near_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products with near-duplicate names."""
    return lookalikes.find_near_duplicates(read_table(spark, data_dir, PRODUCT.table))


def unanswered_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zero-result queries and the product that shoppers most often opened instead."""
    searches, products = read_tables(spark, data_dir, "product_searches", PRODUCT.table)
    return find_zero_result_queries(searches, product_texts(products))
