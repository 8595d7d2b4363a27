"""Tests comparing the parity-sketch join with brute-force pairwise Jaccard similarity."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stockhouse.llm import jaccard_join
from stockhouse.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from stockhouse.llm.parity_sketch import (
    Similarity,
    Sketches,
    fold_sketch,
    shingle_sets,
    spanning_links,
)
from stockhouse.llm.queries import similar_document_groups
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    random_text,
    run_reference_sql,
)
from tests.support import assert_same_table, collect_multiset


def _shingles(text: str | None, size: int) -> set:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[pos : pos + size])
        for pos in range(max(len(words) - size + 1, bool(words)))
    }


def _brute_force(rows: list, similarity: Similarity) -> Counter:
    shingles = {
        doc_id: _shingles(text, similarity.shingle_words) for doc_id, text in rows
    }
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            overlap := len(shingles[a] & shingles[b])
        ) and 100 * overlap >= similarity.percent * len(shingles[a] | shingles[b]):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return Counter(
        (doc_id, len(shingles[doc_id]), group_ids[doc_id]) for doc_id, _ in rows
    )


def _apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def _make_near_duplicate_texts(rng: random.Random) -> list[str]:
    """Generate chain and star clusters near the similarity threshold across size bands, plus texts sharing a passage."""
    texts = []
    for n_words in [*range(1, 30), 45, 70, 110, 170, 260, 400, 5000]:
        texts.append(random_text(rng, n_words))
        for _ in range(4):
            texts.append(
                _apply_random_edits(rng, texts[-1], rng.randint(0, 1 + n_words // 25))
            )
    base_text = random_text(rng, 120)
    passage = random_text(rng, 100)
    texts += [
        _apply_random_edits(rng, base_text, rng.randint(1, 9)) for _ in range(120)
    ]
    texts += [f"{passage} {random_text(rng, rng.randint(5, 40))}" for _ in range(40)]
    return [
        *texts,
        None,
        "",
        " \n",
        "É B",
        "é b",
        "É\tb",
        "É\xa0b",
        "a " * 50,
        "a " * 9,
        "w" * 99,
        "w" * 98 + "x",
    ]


@pytest.mark.parametrize(
    "similarity, chunk",
    [(Similarity(4, 85), 2**19), (Similarity(), 2000), (Similarity(1, 50), 9000)],
)
def test_groups_match_brute_force(spark, similarity, chunk, side_by_side, request):
    def compute_actual_and_expected(similarity, chunk):
        rng = random.Random(chunk)
        texts = _make_near_duplicate_texts(rng)
        rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
        rows.append(rows[60])
        return collect_multiset(
            find_near_duplicate_groups(documents(spark, rows), similarity, chunk)
        ), _brute_force(rows, similarity)

    actual, expected = side_by_side(request, compute_actual_and_expected)
    assert actual == expected


def test_hamming_distance_never_exceeds_symmetric_difference():
    rng, similarity = random.Random(6), Similarity()
    base_text = random_text(rng, 80)
    shingles = shingle_sets(
        pa.array(
            [_apply_random_edits(rng, base_text, n_edits) for n_edits in range(40)]
        ),
        5,
    )
    bits = Sketches(shingles, np.full(len(shingles), 6), similarity).bits()
    for a, b in combinations(range(len(shingles)), 2):
        folded_a, folded_b = (
            np.frombuffer(fold_sketch(bits[row]), np.uint64) for row in (a, b)
        )
        distance = np.bitwise_count(bits[a] ^ bits[b]).sum()
        assert (
            np.bitwise_count(folded_a ^ folded_b).sum()
            <= distance
            <= len(np.setxor1d(shingles[a], shingles[b]))
        )


def test_near_duplicate_group_emits_only_spanning_tree_edges():
    base_text = random_text(random.Random(7), 200)
    shingles = shingle_sets(
        pa.array([f"{base_text} {index}" for index in range(500)]), 5
    )
    assert len(spanning_links(shingles, np.arange(500), 8, Similarity())) == 499


def _capture_first_arguments(monkeypatch, func_name: str) -> list:
    """Spy on a ``jaccard_join`` function and return a list that records the first argument of each call."""
    captured = []
    original = getattr(jaccard_join, func_name)
    monkeypatch.setattr(
        jaccard_join,
        func_name,
        lambda df, *args: captured.append(df) or original(df, *args),
    )
    return captured


def test_cross_tile_comparison_skips_pages_sharing_only_boilerplate(spark, monkeypatch):
    rng = random.Random(9)
    similarity = Similarity(4, 85)
    boilerplate = random_text(rng, 200)
    rows = [(doc_id, f"{boilerplate} {random_text(rng, 23)}") for doc_id in range(300)]
    rows += [(300 + doc_id, f"{rows[doc_id][1]} more") for doc_id in range(5)]

    link_inputs, cross_tile_inputs = (
        _capture_first_arguments(monkeypatch, func_name)
        for func_name in ("_links", "_cross_tiles")
    )
    assert collect_multiset(
        find_near_duplicate_groups(documents(spark, rows), similarity, 5000)
    ) == _brute_force(rows, similarity)
    n_chunk_rows, n_cross_tile_rows = (tiled_df.count() for tiled_df in link_inputs)
    assert n_cross_tile_rows < len(rows) / 2 < n_chunk_rows
    assert {row.doc_id for row in cross_tile_inputs[0].collect()} <= {
        *range(5),
        *range(300, 305),
    }


def test_keeps_one_row_per_near_duplicate_group(spark):
    rng = random.Random(8)
    text = random_text(rng, 60)
    other_text = random_text(rng, 60)
    expected = [
        (1, text),
        (4, other_text),
        (5, None),
        (6, None),
        (None, text),
        (None, text),
    ]
    duplicate_id_rows = [(4, other_text), (4, "zzz is the greater text")]
    result = drop_near_duplicates(
        documents(
            spark,
            [*expected, (2, f"{text} more"), (3, text.upper()), *duplicate_id_rows],
        )
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(expected)
    assert_extra_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_groups_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_table(
        similar_document_groups(spark, data_dir).toArrow(),
        run_reference_sql("similar_document_groups", data_dir),
    )
