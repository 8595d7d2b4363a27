"""Test fuzzy, similarity and semantic search against brute-force results."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockhouse.functions.text import trigrams
from stockhouse.operators.cosine import nearest_neighbours
from stockhouse.operators.jaccard import find_similar_sets
from stockhouse.plans.search import queries
from stockhouse.search import lookalikes, semantic
from stockhouse.search.texts import (
    build_term_index,
    product_texts,
    read_term_postings,
    compute_term_weights,
)
from stockhouse.search.unanswered import find_unmatched_queries
from stockhouse.search.word_vectors import learn_word_vectors
from stockhouse.sources.scratch import SMALL_TASK_ROWS_CONF, materialize
from stockhouse.sources.warehouse import Warehouse, read_tables
from tests.support import day, make_df, collect_multiset, run_reference_query

TEXTS_SCHEMA = "product_id string, product_name string, search_text string"


def _load_product_texts(data_dir) -> dict[str, str]:
    return {
        row["product_id"]: row["text"]
        for row in run_reference_query("product_texts", data_dir).to_pylist()
    }


def _make_texts_df(spark, texts: dict[str, str]):
    return make_df(
        spark, TEXTS_SCHEMA, [(product, text, text) for product, text in texts.items()]
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(r"[^ \t\r\n]+", text)


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_fuzzy_search(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = Counter()
    texts = _load_product_texts(data_dir)
    for query in queries.MISSPELT_SEARCHES:
        costs = {
            key: [
                min(_edit_distance(word, term) for term in _tokenize(text) or ["?" * 9])
                for word in query.split()
            ]
            for key, text in texts.items()
        }
        ranked = sorted(
            (sum(cost), product) for product, cost in costs.items() if max(cost) <= 2
        )
        expected.update(
            (query, position, product, cost)
            for position, (cost, product) in enumerate(ranked[:20], 1)
        )
    assert collect_multiset(queries.fuzzy_product_search(spark, data_dir)) == expected


def _assert_exact_neighbours(actual_df, texts: dict[str, str]):
    term_counts = {product: Counter(_tokenize(text)) for product, text in texts.items()}
    doc_freqs = Counter(term for terms in term_counts.values() for term in terms)
    tfidf = np.array(
        [
            [terms[term] * math.log(len(texts) / n) for term, n in doc_freqs.items()]
            for terms in term_counts.values()
        ]
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True).clip(min=1e-30)
    similarities = tfidf @ tfidf.T
    index = {product: i for i, product in enumerate(texts)}
    np.fill_diagonal(similarities, 0)

    actual = defaultdict(dict)
    for product, neighbour, similarity in actual_df.collect():
        assert neighbour not in actual[product]
        assert similarity == pytest.approx(
            similarities[index[product], index[neighbour]]
        )
        actual[product][neighbour] = similarity
    assert actual
    for product, row in zip(texts, similarities, strict=True):
        assert sorted(actual[product].values()) == pytest.approx(
            sorted(row[row >= 0.5 - 1e-9])[-5:]
        )


def _make_overlapping_texts() -> dict[str, str]:
    rng = random.Random(5)
    words = [f"w{number}" for number in range(25)]
    return {
        f"P{n}": " ".join(
            rng.choices(words, range(1, 26), k=rng.randint(1, 9))
            + [f"code{n // 3}"] * (n % 2)
        )
        for n in range(250)
    }


def test_substitutes_in_sample_catalogue(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    _assert_exact_neighbours(
        queries.similar_products(spark, data_dir), _load_product_texts(data_dir)
    )


def test_substitutes_with_duplicate_and_zero_weight_texts(spark):
    texts = {f"copy{n}": "all red kettle" for n in range(30)} | {
        f"other{n}": f"all thing{n}" for n in range(60)
    }
    texts |= {
        "near": "all red red kettle",
        "bare": "all",
        "bare too": "all",
        "one": "all rare",
        "two": "all rare",
    }
    _assert_exact_neighbours(
        lookalikes.find_substitutes(_make_texts_df(spark, texts)), texts
    )


def _make_weights_df(spark, texts: dict[str, str]):
    return compute_term_weights(_make_texts_df(spark, texts)).withColumnsRenamed(
        {"product_id": "item", "product_count": "frequency"}
    )


def test_neighbours_are_exact_with_high_frequency_terms(spark):
    texts = _make_overlapping_texts()
    _assert_exact_neighbours(
        nearest_neighbours(_make_weights_df(spark, texts), 5, 0.5, crowd=12), texts
    )


@pytest.mark.parametrize("max_set_terms", [2, 5])
def test_neighbours_are_exact_with_mixed_text_lengths(
    spark, monkeypatch, max_set_terms
):
    monkeypatch.setattr("stockhouse.operators.cosine._TERMS_PER_STEP", 4)
    texts = _make_overlapping_texts()
    actual_df = nearest_neighbours(
        _make_weights_df(spark, texts), 5, 0.5, crowd=12, max_set_terms=max_set_terms
    )
    _assert_exact_neighbours(actual_df, texts)


def test_neighbours_are_exact_when_similar_long_texts_span_multiple_tiles(spark):
    rng = random.Random(7)
    words = [f"w{number}" for number in range(40)]
    texts = {f"P{n}": " ".join(rng.sample(words, 20)) for n in range(2400)}
    _assert_exact_neighbours(
        lookalikes.find_substitutes(_make_texts_df(spark, texts)), texts
    )


def _assert_near_duplicates(actual_df, names: dict[str, str]):
    shingles = {
        key: {name[i : i + 3] for i in range(len(name) - 2)}
        for key, name in names.items()
        if len(name) >= 3
    }
    jaccard_scores = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(sorted(shingles), 2)
    }
    expected = Counter(
        (*pair, similarity)
        for pair, similarity in jaccard_scores.items()
        if similarity >= 0.8
    )
    actual = collect_multiset(actual_df)
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 0
    assert not any(names[a] == names[b] for a, b, _ in expected - actual)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_near_duplicates(spark, data_root, awkward_dir, tables):
    data_dir = awkward_dir if tables == "awkward" else str(data_root / "sf0.01")
    catalogue = run_reference_query("catalogue", data_dir).to_pylist()
    names = {
        row["product_id"]: " ".join(_tokenize((row["product_name"] or "").lower()))
        for row in catalogue
    }
    _assert_near_duplicates(queries.near_duplicate_products(spark, data_dir), names)


def test_near_duplicates_in_oversized_buckets(spark):
    rng = random.Random(6)
    names = {
        f"P{n}": f"stainless steel 🔥 kettle {''.join(rng.choices('abcdefg', k=rng.randint(2, 6)))}"
        for n in range(150)
    }
    texts_df = _make_texts_df(spark, names)
    sets_df = texts_df.select(
        texts_df["product_id"].alias("item"),
        trigrams(texts_df["search_text"]).alias("elements"),
    )
    _assert_near_duplicates(find_similar_sets(sets_df, 0.8, crowd=4), names)


def test_semantic_search_matches_products_across_languages(spark, data_root):
    translations = {
        "pot": "หม้อ",
        "trousers": "กางเกง",
        "garden hoe": "จอบ",
        "กาต้มน้ำ": "Kettle",
        "น้ำผึ้ง": "Honey",
        "เลื่อย": "Saw",
    }
    unlisted_queries = {
        "kettles": ["Kettle"],
        "กาต้มน้ำไฟฟ้า": ["Kettle"],
        "pants": ["กางเกง"],
        "saucepan": ["หม้อ", "กระทะ"],
    }
    hits = queries.semantic_product_search(spark, str(data_root / "sf0.1")).collect()
    for query, word in translations.items():
        assert (
            sum(word in hit.product_name for hit in hits if hit.search == query) >= 16
        )
    for query, words in unlisted_queries.items():
        assert (
            sum(
                word in hit.product_name
                for hit in hits
                if hit.search == query
                for word in words
            )
            >= 16
        )


def test_held_out_queries_match_category_of_clicked_product(spark, data_root):
    products_df, searches_df = read_tables(
        spark, str(data_root / "sf0.1"), "dim_products_history", "product_searches"
    )
    is_held_out = F.crc32(F.lower(F.trim("search_text"))) % 40 == 0
    vectors_df = learn_word_vectors(
        products_df,
        searches_df.filter(~is_held_out),
        make_df(spark, "search_glossary", []),
    )
    encoder = semantic.CatalogueEncoder("held out", materialize(vectors_df))
    warehouse = Warehouse.temporary(spark)
    semantic.refresh_embeddings(warehouse, product_texts(products_df), encoder, "run")

    categories = dict(
        products_df.filter("is_current").select("product_id", "category").collect()
    )
    labels = {
        row.search_text: categories.get(row.opened_product_id)
        for row in searches_df.filter(is_held_out).collect()
    }
    labels = {query: category for query, category in labels.items() if category}
    hits = semantic.semantic_search(
        warehouse.read("product_embeddings"), encoder, list(labels), hits=3
    ).collect()
    assert len(
        {
            hit.search
            for hit in hits
            if categories.get(hit.product_id) == labels[hit.search]
        }
    ) > 0.75 * len(labels)


def test_same_category_words_have_similar_embeddings_without_glossary_or_search_log(
    spark, data_root
):
    warehouse = Warehouse.temporary(spark, str(data_root / "sf0.1"))
    warehouse.table("product_searches").rewrite(
        make_df(spark, "product_searches", []), "forget"
    )
    encoder = semantic.CatalogueEncoder.train(warehouse, "catalogue only")
    unseen_products = {
        "kitchen": "kettle",
        "grocery": "noodles",
        "care": "razor",
        "tools": "pliers",
        "clothing": "jacket",
    }
    semantic.refresh_embeddings(
        warehouse, _make_texts_df(spark, unseen_products), encoder, "run"
    )
    expected = {
        "หม้อ": "kitchen",
        "น้ำปลา": "grocery",
        "สบู่": "care",
        "ค้อน": "tools",
        "กางเกง": "clothing",
    }
    expected |= {
        "razors": "care",
        "jackett": "clothing",
        "กางเกงขายาว": "clothing",
        "qqqq": None,
    }
    hits_df = semantic.semantic_search(
        warehouse.read("product_embeddings"), encoder, list(expected), hits=1
    )
    assert {hit.search: hit.product_id for hit in hits_df.collect()} == expected


def test_only_new_and_changed_products_are_embedded(spark, warehouse_with):
    warehouse = warehouse_with()
    encoder = semantic.ModelEncoder(
        "letters",
        lambda: lambda texts: [[text.count(c) for c in "abc"] for text in texts],
    )
    catalogues = [
        {"kept": "a", "changed": "a", "gone": "b"},
        {"kept": "a", "changed": "bb", "new": "bc"},
    ]
    reports = [
        semantic.refresh_embeddings(
            warehouse, _make_texts_df(spark, texts), encoder, str(texts)
        )
        for texts in catalogues
    ]
    assert [report["rows_embedded"] for report in reports] == [3, 2]
    hits_df = semantic.semantic_search(
        warehouse.read("product_embeddings"), encoder, ["B"]
    )
    assert collect_multiset(hits_df, "position", "product_id") == Counter(
        [(1, "changed"), (2, "new"), (3, "kept")]
    )


def test_training_and_embedding_in_small_tasks_produce_the_same_vectors(
    spark, warehouse_with
):
    brands = ["".join(letters) for letters in combinations("abcdefghijklmn", 4)]
    source_dir = warehouse_with(
        dim_products_history=[
            (n, f"P{n}", f"{brand} pen", "Office", None, 1, day(1), None, True)
            for n, brand in enumerate(brands)
        ],
        product_searches=[(n, day(2), "biro", f"P{n}") for n in range(100)],
    ).source_dir

    def train_and_embed(rows_per_task: int) -> Warehouse:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", 1)
        session.conf.set(SMALL_TASK_ROWS_CONF, rows_per_task)
        warehouse = Warehouse.temporary(session, source_dir)
        encoder = semantic.CatalogueEncoder.train(warehouse, "run")
        semantic.refresh_embeddings(
            warehouse,
            product_texts(warehouse.read("dim_products_history")),
            encoder,
            "run",
        )
        assert session.conf.get("spark.sql.shuffle.partitions") == "1"
        return warehouse

    baseline = train_and_embed(10**6)
    partitioned = train_and_embed(120)
    for table, key_col, vector_col in [
        ("word_vectors", "word", "vector"),
        ("product_embeddings", "product_id", "embedding"),
    ]:
        rows_per_file = collect_multiset(
            partitioned.table(table).written("run"), "_metadata.file_path"
        )
        assert max(rows_per_file.values()) < rows_per_file.total() / 5
        expected, actual = (
            dict(warehouse.read(table).select(key_col, vector_col).collect())
            for warehouse in (baseline, partitioned)
        )
        assert actual.keys() == expected.keys()
        np.testing.assert_allclose(
            [actual[key] for key in expected], list(expected.values()), atol=1e-6
        )


def test_term_lookup_reads_postings_from_stored_index(warehouse_with):
    names = ["Red red Pen", "Blue Pen"]
    warehouse = warehouse_with(
        dim_products_history=[
            (n, f"P{n}", name, None, None, 1, day(1), None, True)
            for n, name in enumerate(names)
        ]
    )
    build_term_index(warehouse, "run")
    (hit,) = read_term_postings(warehouse, "red").collect()
    assert (hit.product_id, hit.weight) == ("P0", pytest.approx(2 * math.log(2)))


def test_queries_unmatched_in_first_pass_are_checked_against_remaining_texts(spark):
    rng = random.Random(11)

    def make_random_text(max_words: int, max_word_length: int) -> str:
        return " ".join(
            "".join(rng.choices("ab%🔥", k=rng.randint(1, max_word_length)))
            for _ in range(rng.randint(1, max_words))
        )

    texts = [make_random_text(3, 14) for _ in range(150)]
    search_queries = {make_random_text(3, 8) for _ in range(600)}
    unmatched_df = find_unmatched_queries(
        make_df(spark, "wording string", list(zip(search_queries))),
        make_df(spark, "search_text string", list(zip(texts))),
        first_tries=1,
    )
    expected = {
        query
        for query in search_queries
        if not any(all(word in text for word in query.split()) for text in texts)
    }
    assert (
        collect_multiset(unmatched_df) == Counter(zip(expected))
        and 100 < len(expected) < len(search_queries) - 100
    )
