"""Test MaxScore search with term-pair upper bounds against brute-force BM25 scoring."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from stockhouse.llm.max_score import (
    NUMBER,
    SATURATION,
    TopKCollector,
    Segment,
    TermPostingList,
    intersection,
    get_pair_postings,
    prefix_upper_bounds,
)
from stockhouse.llm.queries import best_documents_per_item, read_table
from stockhouse.llm.ranked_search import postings_read, search
from stockhouse.llm.search_index import BM25Ranking, SearchIndex, build_search_index
from tests.llm.corpus import documents, random_text, run_reference_sql
from tests.outages import losing_executors
from tests.support import assert_same_table, collect_multiset


def _make_queries(spark, rows: list):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def _tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _brute_force(
    rows: list, items: list, top_k: int, ranking: BM25Ranking = BM25Ranking()
) -> Counter:
    doc_terms = [
        (doc_id, Counter(_tokenize(text)))
        for doc_id, text in set(rows)
        if doc_id is not None and _tokenize(text)
    ]
    doc_freq = Counter(term for _, tf in doc_terms for term in tf)
    total_length = sum(tf.total() for _, tf in doc_terms)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(_tokenize(text) if item_id is not None else ())

    def bm25_score(terms: set, tf: Counter) -> int:
        length_norm = (
            100
            - ranking.b_percent
            + ranking.b_percent * tf.total() * len(doc_terms) // total_length
        )
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + ranking.k1_tenths * length_norm))
            for term in terms & tf.keys()
        )

    results = Counter()
    for item_id, terms in query_terms.items():
        top_docs = sorted((-bm25_score(terms, tf), doc_id) for doc_id, tf in doc_terms)[
            :top_k
        ]
        results.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, start=1)
            if neg_score
        )
    return results


def _make_skewed_texts(rng: random.Random, count: int, max_words: int) -> list[str]:
    vocabulary = random_text(random.Random(0), 300).split()
    weights = [1 / rank for rank in range(1, 301)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, max_words)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def corpus() -> tuple[list, list]:
    """Return documents with a large duplicate group, and queries. Both include edge cases."""
    rng = random.Random(5)
    edge_cases = [None, "", "?! _", "É é\xa0É x_y X9", "ก🔥 \x00 9"]
    texts = _make_skewed_texts(rng, 300, 120)
    texts += [texts[0]] * 150 + edge_cases + [f"{texts[1] * 3000} needle"]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    rows += [rows[2], (rows[3][0], texts[4]), (None, texts[5])]
    items = list(
        enumerate(
            [
                *_make_skewed_texts(rng, 40, 25),
                texts[0],
                texts[2],
                "NEEDLE unheard",
                " ".join(texts[:99]),
                *edge_cases,
            ]
        )
    )
    return rows, [*items, items[0], (1, texts[7]), (None, texts[8])]


@pytest.fixture(scope="module")
def index(spark, corpus, tmp_path_factory) -> SearchIndex:
    """Build an index with many small segments, using only half of the queries."""
    (rows, items), index_dir = corpus, str(tmp_path_factory.mktemp("index"))
    build_search_index(
        documents(spark, rows),
        index_dir,
        _make_queries(spark, items[::2]),
        segment_bytes=12_000,
    )
    return SearchIndex(spark, index_dir)


@pytest.mark.parametrize("hits, block_terms", [(1, 10**6), (10, 100), (2000, 10**6)])
def test_search_matches_brute_force(
    spark, corpus, index, hits, block_terms, side_by_side, request
):
    rows, items = corpus
    actual = side_by_side(
        request,
        lambda hits, block_terms: collect_multiset(
            search(index, _make_queries(spark, items), hits, block_terms)
        ),
    )
    assert actual == _brute_force(rows, items, hits)


def test_indexing_and_search_survive_executor_loss(spark, corpus, tmp_path):
    (rows, items), ranking = corpus, BM25Ranking(k1_tenths=20, b_percent=100)
    with losing_executors(spark):
        index = build_search_index(
            documents(spark, rows), str(tmp_path), _make_queries(spark, items), ranking
        )
        actual = collect_multiset(search(index, _make_queries(spark, items)))
    assert actual == _brute_force(rows, items, 10, ranking)


@pytest.mark.parametrize("seed", range(20))
def test_pair_bounds_are_valid_and_tighter_than_per_term_bounds(seed):
    rng = np.random.default_rng(seed)
    saturations = rng.integers(1, 4, (8, 60)) * (
        rng.random((8, 60)) < np.linspace(0.8, 0.02, 8)[:, None]
    )
    saturations[range(8), range(8)] = 5
    postings = [
        TermPostingList(
            str(n),
            n + 1,
            np.flatnonzero(row).astype(NUMBER),
            row[row > 0].astype(SATURATION),
            5 * (n + 1),
        )
        for n, row in enumerate(saturations)
    ]
    segment = Segment(rng.permutation(60))
    scores = np.cumsum(saturations * np.arange(1, 9)[:, None], axis=0)
    for first, second in combinations(postings, 2):
        segment.pairs.setdefault(first.term, {})[second.term] = intersection(
            first, second
        )

    pair_bounds = prefix_upper_bounds(postings, get_pair_postings(postings, segment))
    term_bounds = prefix_upper_bounds(postings, {})
    assert (
        (scores.max(axis=1) <= pair_bounds[1:]).all()
        and (pair_bounds <= term_bounds).all()
        and pair_bounds[-1] < term_bounds[-1]
    )
    collector = TopKCollector(3)
    collector.search(postings, segment)
    assert (
        list(zip(-collector.scores, collector.doc_ids))
        == sorted(zip(-scores[-1], segment.doc_ids))[:3]
    )


def test_pair_bound_prunes_segment_that_per_term_bounds_cannot():
    def make_postings(term: str, doc_number: int, saturation: int) -> TermPostingList:
        return TermPostingList(
            term,
            1,
            np.array([doc_number], NUMBER),
            np.array([saturation], SATURATION),
            saturation,
        )

    def count_postings_read(with_pair: bool) -> int:
        collector = TopKCollector(1)
        disjoint = [make_postings("a", 0, 6), make_postings("b", 1, 6)]
        collector.search([make_postings("a", 0, 10)], Segment(np.array([1])))
        collector.search(
            disjoint,
            Segment(
                np.array([2, 3]),
                {"a": {"b": intersection(*disjoint)}} if with_pair else {},
            ),
        )
        assert collector.doc_ids.tolist() == [1]
        return collector.postings_read

    assert (
        count_postings_read(with_pair=True),
        count_postings_read(with_pair=False),
    ) == (1, 3)


def test_pair_bounds_reduce_postings_read_on_sample_data(spark, data_root, tmp_path):
    docs, items = (
        read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "benchmark")
    )
    pair_index, baseline_index = (
        build_search_index(docs, str(tmp_path / str(limit)), items, max_pairs=limit)
        for limit in (10_000, 0)
    )
    assert postings_read(pair_index, items) < 0.9 * postings_read(baseline_index, items)


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, "word")]), ([(1, "word")], []), ([(1, None), (2, "?")], [(1, "word")])],
)
def test_empty_documents_or_queries_return_no_hits(
    spark, tmp_path_factory, rows, items, side_by_side, request
):
    root = tmp_path_factory.mktemp("empty")

    def index_and_search(rows, items):
        index = build_search_index(
            documents(spark, rows),
            str(root / str(len(rows))),
            _make_queries(spark, items),
        )
        return search(index, _make_queries(spark, items)).collect()

    assert side_by_side(request, index_and_search) == []


def test_sample_data_matches_reference_sql(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    assert_same_table(
        best_documents_per_item(spark, sf_dir).toArrow(),
        run_reference_sql("best_documents_per_item", sf_dir),
    )
