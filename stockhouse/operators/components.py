"""Connected components by randomised contraction.

Each iteration maps every node to the node with the lowest hash among itself and its neighbours. This
shrinks any graph, even a long chain, by a constant fraction on average (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). An iteration is one aggregation and two joins, so
the edges of a high-degree node are never collected in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse.operators.joins import lookup_join
from stockhouse.sources.scratch import materialize, materialize_with_metrics

# Session config: once at most this many edges remain, stop contracting and finish in a single task.
FINAL_EDGES = "spark.stockhouse.finalEdges"
_DEFAULT_FINAL_EDGES = 200_000


def find_linked_groups(df: DataFrame, node_col: str, link_key: Column) -> DataFrame:
    """Group nodes that are connected, directly or transitively, by a shared non-null ``link_key``.

    Returns one row per node with ``group_id`` (the smallest node in its group) and ``group_size``.
    Nodes that share a link key each get an edge to the smallest of them, rather than pairwise edges.
    """
    node_links = df.select(F.col(node_col).alias("a"), link_key.alias("link")).dropna()
    hubs = (
        node_links.groupBy("link")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b < last")
    )
    roots = find_component_roots(
        lookup_join(node_links, hubs, ["link"], "inner").select("a", "b")
    )

    groups = roots.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    node_groups = lookup_join(roots, groups, ["root"]).withColumnRenamed(
        "node", node_col
    )
    return (
        df.select(node_col)
        .dropna()
        .distinct()
        .join(node_groups, node_col, "left")
        .select(
            node_col,
            F.coalesce("group_id", node_col).alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to a ``root`` that uniquely identifies its connected component."""
    max_final_edges = int(
        edges.sparkSession.conf.get(FINAL_EDGES, str(_DEFAULT_FINAL_EDGES))
    )
    contractions = []
    while True:
        distinct_edges = (
            edges.filter("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        edges, metrics = materialize_with_metrics(distinct_edges, edges=F.count("*"))
        if metrics["edges"] <= max_final_edges:
            break
        min_endpoint = F.least(
            *(
                F.struct(
                    F.xxhash64(F.lit(len(contractions)), endpoint).alias("rank"),
                    F.col(endpoint).alias("root"),
                )
                for endpoint in "ab"
            )
        )
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
        )
        contractions.append(
            materialize(
                candidates.groupBy("node").agg(F.min("first")["root"].alias("root"))
            )
        )
        edges = _replace_with_roots(
            _replace_with_roots(edges, "a", contractions[-1]), "b", contractions[-1]
        )

    roots = materialize(_find_roots_in_single_task(edges))
    for contraction in reversed(contractions):
        roots = materialize(_replace_with_roots(contraction, "root", roots))
    return roots


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        df,
        roots.select(F.col("node").alias(column), F.col("root").alias("_root")),
        [column],
    )
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")


def _find_roots_in_single_task(edges: DataFrame) -> DataFrame:
    """Find component roots by pointer jumping in a single task. The edge list must already be known to be small."""

    def compute_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        endpoints = pa.concat_arrays(
            [batch[endpoint] for endpoint in "ab" for batch in batches]
        ).dictionary_encode()
        a, b = endpoints.indices.to_numpy().reshape(2, -1)
        root = np.arange(len(endpoints.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": endpoints.dictionary, "root": endpoints.dictionary.take(root)}
        )

    node_type = dict(edges.dtypes)["a"]
    return edges.coalesce(1).mapInArrow(
        compute_roots, f"node {node_type}, root {node_type}"
    )
