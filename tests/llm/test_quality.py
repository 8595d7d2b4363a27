"""Test text quality metrics and boilerplate removal."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from stockhouse.llm.quality import QualityRules, evaluate_quality
from stockhouse.llm.queries import quality_verdicts
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    random_text,
    run_reference_sql,
)
from tests.support import assert_same_table, make_df


def _expected_metrics(text: str) -> tuple:
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_for_edge_case_texts(spark):
    rng = random.Random(9)
    fragments = ["a ", "b ", "a", "\n", "\r\n", "\x0b", "\xa0", "🔥 ", "<#> ", "$|"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(150)]
    texts += [
        None,
        " ",
        "a a a",
        "a a a a",
        "x y " * 60_000,
        random_text(rng, 49),
        random_text(rng, 50),
    ]
    result = evaluate_quality(
        documents(spark, list(enumerate(texts))), host="doc_id"
    ).collect()
    assert len(result) == len(texts)
    for row in result:
        expected = _expected_metrics(row.text or "")
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == expected
        assert (
            row.base_failed
            == (expected[0] < 50 or 2 * expected[4] > expected[0])
            == (not row.kept)
        )
    assert_extra_columns_preserved(result)


def test_removes_boilerplate_per_host_and_rejects_documents_with_little_text_left(
    spark,
):
    rng = random.Random(10)
    notice = random_text(rng, 70)
    bodies = [random_text(rng, 60) for _ in range(9)]
    dup_line = random_text(rng, 8)
    cases = [
        (1, "a", f"Page 1 of 20\n{bodies[0]}\n\n{notice}", f"{bodies[0]}\n", True),
        (2, "a", f"{notice}\n page  7 OF 9\r\n{bodies[1]}", bodies[1], True),
        (3, "a", f"Page 3 of 20\n{notice}\nlittle else", "little else", False),
        (4, "b", f"{notice}\n{bodies[2]}", f"{notice}\n{bodies[2]}", True),
        *[
            (
                5,
                "a",
                f"{dup_line}\n{dup_line}\n{bodies[3]}",
                f"{dup_line}\n{dup_line}\n{bodies[3]}",
                True,
            )
        ]
        * 3,
        (6, "a", f"{dup_line}\n{bodies[4]}", f"{dup_line}\n{bodies[4]}", True),
        *(
            (doc_id, None, f"Menu\n{bodies[doc_id - 2]}", bodies[doc_id - 2], True)
            for doc_id in (7, 8, 9, 9)
        ),
        (None, "a", notice, notice, True),
        (10, "a", None, None, False),
    ]
    docs = make_df(
        spark,
        "doc_id bigint, source string, text string, kept string",
        [(*case[:3], "clash") for case in cases],
    )
    result = evaluate_quality(docs, QualityRules(max_line_documents=2)).select(
        "doc_id", "source", "text", "clean_text", "kept"
    )
    assert Counter(map(tuple, result.collect())) == Counter(cases)

    lenient_result = evaluate_quality(
        docs, QualityRules(max_line_documents=2, max_line_share=0.6)
    )
    assert {
        row.doc_id for row in lenient_result.filter("n_boilerplate_lines > 0").collect()
    } == {7, 8, 9}


def test_quality_filter_matches_brute_force_line_counts_per_host(spark):
    rng = random.Random(12)
    templates = [f"{random_text(rng, rng.choice([1, 8, 60]))} {{}}" for _ in range(40)]

    def random_line() -> str:
        shared = rng.choice(templates).format(rng.randrange(999))
        return rng.choice(
            [
                shared,
                shared.upper(),
                f" {shared}\t",
                "",
                random_text(rng, rng.randint(1, 40)),
            ]
        )

    def normalize(line: str) -> str:
        return " ".join(re.sub("[0-9]+", "0", line.lower()).split())

    rows = [
        (
            doc_id,
            rng.choice(["a", "a", "b", None]),
            "\n".join(random_line() for _ in range(6)),
        )
        for doc_id in range(300)
    ]
    doc_freq = Counter(
        (host, line)
        for _, host, text in rows
        for line in set(map(normalize, text.split("\n")))
        if line
    )
    expected = {}
    for doc_id, host, text in rows:
        removed_chars = sum(
            len(line) + 1
            for line in text.split("\n")
            if doc_freq[host, normalize(line)] > 5
        )
        n_words, *_, n_repeated = _expected_metrics(text)
        expected[doc_id] = n_words >= max(50, 2 * n_repeated) and not (
            removed_chars and len(text) - removed_chars < max(150, 0.3 * len(text))
        )
    result = evaluate_quality(
        make_df(spark, "doc_id bigint, source string, text string", rows)
    ).collect()
    assert {row.doc_id: row.kept for row in result} == expected
    assert (
        sum(row.kept for row in result)
        > 20
        < sum(not (row.kept or row.base_failed) for row in result)
    )


def test_rejects_heavily_duplicated_page_regardless_of_host_size(spark):
    rng = random.Random(11)
    over_limit = random_text(rng, 60)
    at_limit = random_text(rng, 60)
    text = (
        F.when(F.col("id") < 101, over_limit)
        .when(F.col("id") < 201, at_limit)
        .otherwise("Menu")
    )
    docs = spark.range(120_000).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("source"), text.alias("text")
    )
    pages = (
        evaluate_quality(docs)
        .filter("doc_id < 201")
        .select("text", "clean_text", "kept")
    )
    assert Counter(map(tuple, pages.collect())) == {
        (over_limit, "", False): 101,
        (at_limit, at_limit, True): 100,
    }


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, []), host="row").collect() == []


def test_sample_data_matches_reference_sql_and_good_documents_are_kept(
    spark, data_root
):
    sf_dir = str(data_root / "sf0.01")
    result = quality_verdicts(spark, sf_dir).toArrow()
    assert_same_table(
        result.drop_columns("kept"), run_reference_sql("text_measures", sf_dir)
    )
    assert result["kept"].to_pylist().count(True) > 0.98 * result[
        "base_failed"
    ].to_pylist().count(False)
