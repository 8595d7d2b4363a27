"""Semantic product search across Thai and English.

Texts are embedded as vectors, and a search returns the products nearest to the query embedding.
Any ``Encoder`` can produce the embeddings. The built-in one needs no download: it learns related
words from the catalogue and shopper vocabulary from the search log. It cannot embed a word that
shares no subwords with either source or with the optional glossary; that requires a pretrained
model.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse.operators.groups import top_per_key
from stockhouse.search.keywords import MAX_HITS
from stockhouse.search.word_vectors import embed, learn_word_vectors
from stockhouse.sources.scratch import materialize_in_small_partitions
from stockhouse.sources.warehouse import Warehouse


class Encoder(Protocol):
    """Encodes texts as embeddings. Changing ``name`` causes every product to be re-embedded."""

    name: str

    def encode(self, texts: DataFrame, key: str) -> DataFrame:
        """Return the ``key`` and ``embedding`` of each row whose ``search_text`` can be encoded."""


@dataclass(frozen=True)
class CatalogueEncoder:
    """Sums word vectors learned from the warehouse's catalogue, ``product_searches`` and ``search_glossary``."""

    name: str
    word_vectors: DataFrame

    @classmethod
    def train(cls, warehouse: Warehouse, name: str) -> "CatalogueEncoder":
        """Train and store the word vectors, or load those already stored under this name."""
        table = warehouse.table("word_vectors")
        if table.report(name) is None:
            sources = map(
                warehouse.read,
                ["dim_products_history", "product_searches", "search_glossary"],
            )
            table.rewrite(learn_word_vectors(*sources), name)
        return cls(name, table.written(name))

    def encode(self, texts: DataFrame, key: str) -> DataFrame:
        return embed(texts, key, self.word_vectors)


@dataclass(frozen=True)
class ModelEncoder:
    """Uses a pretrained model. ``load`` runs once per task and returns a function mapping texts to a matrix."""

    name: str
    load: Callable[[], Callable[[list[str]], np.ndarray]]

    def encode(self, texts: DataFrame, key: str) -> DataFrame:
        load_model = self.load

        def embed_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = load_model()
            for batch in batches:
                vectors = np.asarray(
                    model(batch["search_text"].to_pylist()), np.float32
                )
                yield pa.record_batch(
                    {
                        key: batch[key],
                        "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
                    }
                )

        return texts.select(key, "search_text").mapInArrow(
            embed_batches, f"{key} string, embedding array<float>"
        )


def refresh_embeddings(
    warehouse: Warehouse, texts: DataFrame, encoder: Encoder, run_key: str
) -> dict:
    """Sync ``product_embeddings`` with the product texts, embedding only new and changed ones."""
    table = warehouse.table("product_embeddings")
    join_keys = ["product_id", "fingerprint"]
    fingerprint = F.sha2(F.concat_ws("\n", F.lit(encoder.name), "search_text"), 256)
    (incoming,) = materialize_in_small_partitions(
        texts.withColumn("fingerprint", fingerprint)
    )
    existing = table.read().select(*join_keys, "embedding")
    changed = incoming.join(existing, join_keys, "left_anti")
    refreshed = (
        incoming.join(existing, join_keys)
        .withColumn("embedded", F.lit(False))
        .unionByName(
            changed.join(
                encoder.encode(changed, "product_id"), "product_id", "left"
            ).withColumn("embedded", F.lit(True))
        )
    )
    return table.rewrite(
        refreshed.drop("search_text"),
        run_key,
        counts={"rows_embedded": F.count_if("embedded")},
    )


def semantic_search(
    embeddings: DataFrame,
    encoder: Encoder,
    queries: Sequence[str],
    hits: int = MAX_HITS,
) -> DataFrame:
    """Return the top ``hits`` products per query by cosine similarity (``score``), using one exhaustive scan.

    A query that cannot be encoded yields a single row with a null position and product.
    """
    queries_df = embeddings.sparkSession.createDataFrame(
        pa.table({"search": pa.array(sorted(set(queries)), pa.string())})
    )
    encoded = encoder.encode(
        queries_df.withColumn("search_text", F.lower("search")), "search"
    )
    query_vectors = {
        query: np.divide(vector, np.linalg.norm(vector))
        for query, vector in encoded.collect()
        if any(vector)
    }

    def select_top_hits_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = (
                batch["embedding"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), -1)
                .astype(float)
            )
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-30)
            for query, query_vector in query_vectors.items():
                scores = np.around(vectors @ query_vector, 9)
                top_indices = np.flatnonzero(scores >= np.sort(scores)[-hits:][0])
                matches = batch.drop_columns("embedding").take(top_indices)
                yield matches.append_column(
                    "search", [query] * len(top_indices)
                ).append_column("score", scores[top_indices])

    candidates = (
        embeddings.dropna(subset="embedding")
        .select("product_id", "product_name", "embedding")
        .mapInArrow(
            select_top_hits_per_batch,
            "product_id string, product_name string, search string, score double",
        )
    )
    ranked = top_per_key(candidates, ["search"], [F.desc("score"), "product_id"], hits)
    return queries_df.join(ranked, "search", "left").select(
        "search", "position", "product_id", "product_name", "score"
    )
