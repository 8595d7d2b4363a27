"""Retrieve the top-k documents from a stored index for each query in a DataFrame.

Queries are hashed into blocks of bounded size. A join on term selects the posting lists each block needs,
and a shuffle co-locates them by segment. Each task runs MaxScore over its segments and retains every
query's top hits between them, so pruning becomes more effective as it proceeds.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse.llm.batches import Batches, map_batches
from stockhouse.llm.max_score import (
    NUMBER,
    TopKCollector,
    PairPostingList,
    Segment,
    TermPostingList,
)
from stockhouse.llm.search_index import DIRECTORY_TERM, SearchIndex, to_term_list
from stockhouse.operators.groups import top_per_key
from stockhouse.operators.joins import lookup_join
from stockhouse.sources.scratch import materialize, materialize_with_metrics

HITS = 10

# Approximate total number of query terms per block.
BLOCK_TERMS = 500_000


def search(
    index: SearchIndex,
    queries: DataFrame,
    top_k: int = HITS,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return ``(item_id, rank, doc_id, score)`` for the top documents of each query in ``queries (item_id, text)``.

    Results are identical to exhaustive scoring. Each distinct query term counts once, only positive scores
    are hits, and ties are broken by ascending id. Rows that share an ``item_id`` are merged into one query.
    A query with a null id or no indexed terms returns no hits. Other columns are ignored.
    """
    task_hits = _top_hits_per_task(index, queries, top_k, block_terms)
    scored_docs = task_hits.select(
        "item_id", F.inline(F.arrays_zip("doc_ids", "scores")).alias("doc_id", "score")
    )
    top_hits = top_per_key(scored_docs, ["item_id"], [F.desc("score"), "doc_id"], top_k)
    return top_hits.select(
        "item_id", F.col("position").alias("rank"), "doc_id", "score"
    )


def postings_read(index: SearchIndex, queries: DataFrame, top_k: int = HITS) -> int:
    """Count the postings that ``search`` scans or probes, to measure the benefit of an index's term pairs."""
    return (
        _top_hits_per_task(index, queries, top_k, BLOCK_TERMS)
        .agg(F.sum("postings_read"))
        .first()[0]
        or 0
    )


def _top_hits_per_task(
    index: SearchIndex, queries: DataFrame, top_k: int, block_terms: int
) -> DataFrame:
    if top_k < 1:
        raise ValueError("ask for at least one hit")

    def search_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, block_rows in groupby(rows, itemgetter("block")):
            collectors = defaultdict(lambda: TopKCollector(top_k))
            for _, segment_rows in groupby(block_rows, itemgetter("segment")):
                for item_id, posting_lists, segment in _iter_segment_queries(
                    segment_rows
                ):
                    collectors[item_id].search(posting_lists, segment)
            if collectors:
                columns = {
                    name: list(map(attrgetter(name), collectors.values()))
                    for name in ("doc_ids", "scores", "postings_read")
                }
                yield pa.record_batch({"item_id": list(collectors), **columns})

    posting_lists = _select_posting_lists(index, queries, top_k, block_terms)
    postings_by_segment = posting_lists.repartition(
        "block", "segment"
    ).sortWithinPartitions("block", "segment")
    return map_batches(
        postings_by_segment,
        search_partition,
        "item_id long, doc_ids array<long>, scores array<long>, postings_read long",
    )


def _select_posting_lists(
    index: SearchIndex, queries: DataFrame, top_k: int, block_terms: int
) -> DataFrame:
    """Select each block's term postings (with the querying ``items``), its pair postings and all segment directories."""
    terms, metrics = materialize_with_metrics(
        index.weighted_terms(queries), terms=F.count("*")
    )
    block = F.pmod(
        F.xxhash64("item_id"), F.lit(metrics["terms"] // block_terms + 1)
    ).alias("block")
    required_terms = terms.groupBy(block, "term", "weight").agg(
        F.collect_list("item_id").alias("items")
    )
    directories = terms.select(block, F.lit(DIRECTORY_TERM).alias("term")).distinct()
    required_terms = materialize(
        required_terms.unionByName(directories, allowMissingColumns=True)
    )

    pairs = lookup_join(
        index.pairs(), required_terms.select("block", "term"), ["term"], "inner"
    )
    pairs = lookup_join(
        pairs,
        required_terms.select("block", F.col("term").alias("partner")),
        ["block", "partner"],
        "left_semi",
    )
    # Apart from its maximum impact, a pair list only seeds the threshold, so its first top_k entries suffice.
    truncated_pairs = pairs.withColumn(
        "numbers", F.substring("numbers", 1, top_k * NUMBER.itemsize)
    )
    return lookup_join(index.postings(), required_terms, ["term"], "inner").unionByName(
        truncated_pairs, allowMissingColumns=True
    )


def _iter_segment_queries(
    rows: Iterable[dict],
) -> Iterator[tuple[int, list[TermPostingList], Segment]]:
    """Iterate over the queries with terms in one segment's rows, each with its posting lists by ascending weight."""
    segment, term_rows = Segment(), []
    for row in rows:
        if row["partner"] is not None:
            pair = PairPostingList(
                np.frombuffer(row["numbers"], NUMBER), row["max_impact"]
            )
            segment.pairs.setdefault(row["term"], {})[row["partner"]] = pair
        elif row["term"] == DIRECTORY_TERM:
            segment.doc_ids = np.frombuffer(row["numbers"], "<i8")
        else:
            term_rows.append(row)

    postings_by_item = defaultdict(list)
    for row in sorted(term_rows, key=itemgetter("weight", "term")):
        postings = to_term_list(row)
        for item_id in row["items"]:
            postings_by_item[item_id].append(postings)
    return (
        (item_id, posting_lists, segment)
        for item_id, posting_lists in postings_by_item.items()
    )
