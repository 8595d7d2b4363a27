"""Test SimHash grouping against reference fingerprints and a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations
from math import comb

import pytest
from xxhash import xxh64_intdigest

from stockhouse.llm import simhash
from stockhouse.llm.queries import fingerprint_groups
from stockhouse.llm.simhash import (
    SimHashConfig,
    to_hex,
    find_hamming_pairs,
    drop_simhash_duplicates,
    fingerprints,
    simhash_groups,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    random_text,
    read_sample_rows,
)
from tests.outages import losing_executors
from tests.support import make_df, collect_multiset

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two Words",
    "É B c",
    "é b C",
    "a\xa0b\x0bc\x1cd",
    "🔥 ก \x00",
    "a b " * 40,
    "w" * 5000,
]


def _fingerprint(text: str | None, shingle_size: int) -> int:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def _connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def _hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def _cluster_by_distance(values, radius: int) -> set[frozenset]:
    return _connected_components(
        values,
        (
            pair
            for pair in combinations(values, 2)
            if _hamming_distance(*pair) <= radius
        ),
    )


def _brute_force(rows: list, config: SimHashConfig) -> Counter:
    doc_fingerprints = [
        (doc_id, _fingerprint(text, config.shingle_words))
        for doc_id, text in set(rows)
        if doc_id is not None
    ]
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(doc_fingerprints, reverse=True)
    }
    component_ids = {
        value: min(map(min_doc_ids.get, group))
        for group in _cluster_by_distance(min_doc_ids, config.radius)
        for value in group
    }
    return Counter(
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in doc_fingerprints
    )


def _found(docs, config: SimHashConfig) -> Counter:
    groups = simhash_groups(docs, config)
    return collect_multiset(
        groups.select("doc_id", to_hex(groups.fingerprint), "component_id")
    )


@pytest.mark.parametrize("closeness", [SimHashConfig(3, 2), SimHashConfig(1, 3)])
def test_groups_match_brute_force(spark, closeness, side_by_side, request):
    def compute_actual_and_expected(closeness):
        rng = random.Random(1)
        texts = list(EDGE_CASE_TEXTS)
        for n_words in (3, 4, 30, 300, 900):
            texts.append(random_text(rng, n_words))
            for _ in range(25):
                texts.append(f"{texts[-1]} {random_text(rng, rng.randint(0, 2))}")
        rows = list(
            zip(
                rng.sample(range(-500, 500), len(texts) + 1),
                [*texts, random_text(rng, 70_000)],
            )
        )
        rows += [
            rows[20],
            (rows[20][0], "another text under that id"),
            (None, texts[20]),
        ]
        return _found(documents(spark, rows), closeness), _brute_force(rows, closeness)

    actual, expected = side_by_side(request, compute_actual_and_expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10
    assert actual == expected


@pytest.mark.parametrize("radius", range(5))
def test_hamming_pairs_are_within_radius_and_yield_expected_components(
    spark, radius, side_by_side, request
):
    rng, values = random.Random(2), [0, 2**63, 2**64 - 1]
    for _ in range(200):
        flipped_bits = rng.sample([0, 63, *range(20, 34)], rng.randint(1, 5))
        values.append(rng.choice(values) ^ sum(2**bit for bit in flipped_bits))
    values = {value - 2**64 * (value >= 2**63) for value in values}
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )

    pairs = side_by_side(
        request,
        lambda radius: collect_multiset(find_hamming_pairs(fingerprints_df, radius)),
    )
    assert all(
        count == 1 and 0 < _hamming_distance(*pair) <= radius
        for pair, count in pairs.items()
    )
    assert _connected_components(values, pairs) == _cluster_by_distance(values, radius)


def test_generates_each_variant_within_hamming_radius_once(spark):
    variants = collect_multiset(
        simhash._generate_bit_variants(
            make_df(spark, "fingerprint bigint", [(-5,)]), flips=2
        ),
        "variant",
    )
    assert Counter(
        _hamming_distance(-5, variant) for (variant,) in variants.elements()
    ) == {n: comb(64, n) for n in range(3)}
    assert set(variants.values()) == {1}


def test_fingerprint_bit_is_zero_on_tie(spark):
    fingerprints_df = fingerprints(documents(spark, [(1, "a b")]), shingle_words=1)
    assert fingerprints_df.first().fingerprint % 2**64 == xxh64_intdigest(
        b"a", 42
    ) & xxh64_intdigest(b"b", 42)


def test_deduplication_keeps_lowest_doc_id_per_group(spark):
    rng = random.Random(3)
    text = random_text(rng, 3000)
    other_text = random_text(rng, 60)
    expected = [
        (1, text),
        (4, other_text),
        (4, other_text),
        (5, None),
        (None, text),
        (2, "other text under a dropped id"),
    ]
    duplicates = [
        (2, f"{text} more"),
        (6, ""),
        *((doc_id, text.upper()) for doc_id in range(10, 40)),
    ]
    result = drop_simhash_duplicates(documents(spark, expected + duplicates)).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(expected)
    assert_extra_columns_preserved(result)


def test_groups_skewed_duplicates_and_edit_chain_despite_executor_loss(spark):
    rng = random.Random(21)
    config = SimHashConfig(shingle_words=3)
    edit_chain = [random_text(rng, 600)]
    for _ in range(40):
        edit_chain.append(f"{edit_chain[-1]} {random_text(rng, 2)}")
    texts = [
        *edit_chain,
        *[random_text(rng, 30)] * 100,
        *(random_text(rng, 30) for _ in range(150)),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    with losing_executors(spark):
        actual = _found(documents(spark, rows), config)
    assert actual == _brute_force(rows, config)


def test_empty_input_returns_no_groups(spark):
    assert _found(documents(spark, []), SimHashConfig()) == {}


def test_sample_data_matches_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(data_root / "sf0.01", "documents")
    ]
    assert collect_multiset(
        fingerprint_groups(spark, str(data_root / "sf0.01"))
    ) == _brute_force(rows, SimHashConfig(3, 2))
