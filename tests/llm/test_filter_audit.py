"""Tests comparing the filter audit with a brute-force run of every filter permutation."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from stockhouse.llm.filter_audit import (
    TEXT_FILTERS,
    audit_filter_orders,
    contingency_cells,
    evaluate_filters,
)
from stockhouse.llm.queries import filter_order_effects
from tests.llm.corpus import documents, run_reference_sql
from tests.outages import losing_executors
from tests.support import (
    assert_same_table,
    get_executed_plan,
    make_df,
    collect_multiset,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def _run_filter_permutations(rows: list[dict], filters: list[str]) -> Counter:
    steps = []
    for site in {row["site"] or "" for row in rows}:
        site_rows = [row for row in rows if (row["site"] or "") == site]
        for order in permutations(filters):
            remaining, already_removed = site_rows, []
            for step, name in enumerate(order, start=1):
                removed, remaining = [row for row in remaining if row[name]], [
                    row for row in remaining if not row[name]
                ]
                n_redundant = sum(bool(row[name]) for row in already_removed)
                n_unique = sum(
                    [other for other in filters if row[other]] == [name]
                    for row in site_rows
                )
                n_liked_removed = sum(bool(row["liked"]) for row in removed)
                steps.append(
                    (
                        site,
                        ">".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        n_liked_removed,
                        name,
                    )
                )
                already_removed = already_removed + removed
    shapley = Counter()
    for site, _, _, _, removed, *_, name in steps:
        shapley[site, name] += removed
    return Counter((*fields, shapley[fields[0], name], name) for *fields, name in steps)


@pytest.mark.parametrize(
    "filters",
    [["cell"], ["cell", "kept", "step"], ["cell", "kept", "step", "counts", "part"]],
)
def test_audit_steps_match_brute_force(spark, filters):
    rng, flags = random.Random(4), [*filters, "liked"]
    rows = [
        {
            "site": rng.choice(["big", "big", "big", "", None]),
            **{name: rng.choice([True, False, None]) for name in flags},
        }
        for _ in range(400)
    ]
    rows += [rows[0], {"site": "spotless", **dict.fromkeys(flags, False)}]
    flags_df = make_df(
        spark, ", ".join(["site string", *(f"{name} boolean" for name in flags)]), rows
    )
    audit = audit_filter_orders(
        flags_df, dict(zip(filters, filters)), {"liked_lost": "liked"}, "site", ">"
    )
    assert collect_multiset(audit) == _run_filter_permutations(rows, filters)


def test_filter_thresholds_and_edge_cases(spark):
    def make_text(n_words: int, n_distinct: int) -> str:
        return " ".join(f"w{index % n_distinct}" for index in range(n_words))

    cases = [
        (1, make_text(200, 100), ""),
        (2, make_text(199, 100), "A"),
        (3, make_text(200, 99), "B"),
        (4, "AAA" + "🔥" * 96 + "É", "A"),
        (5, "AAA" + "🔥" * 96, "AC"),
        (6, "a\xa0a\xa0a\xa0a|", "AD"),
        (7, "a\x0bA\x0ca\rA", "AC"),
        (8, make_text(200, 100), "E"),
        (1, make_text(200, 100), ""),
        (None, make_text(200, 100), ""),
        (9, None, "A"),
        (10, "", "AE"),
        (11, f"{make_text(300_000, 300_000)} #", "D"),
    ]
    docs = documents(spark, [case[:2] for case in cases]).withColumns(
        {
            "lang": F.when(F.col("doc_id") != 8, "en"),
            **dict.fromkeys(["words", "digest", "first", "part"], F.lit("own")),
        }
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(2, 1, None), (2, 0, 0), (2, 1, 0), (3, None, 1), (None, 1, 1), (99, 1, 1)],
    )
    result = evaluate_filters(docs, labels).collect()
    failed_filters = Counter(
        (row.doc_id, "".join(code for code, name in TEXT_FILTERS.items() if row[name]))
        for row in result
    )
    assert failed_filters == Counter((doc_id, codes) for doc_id, _, codes in cases)
    assert [
        [row.doc_id for row in result if row[label]]
        for label in ("is_good", "is_toxic")
    ] == [[2], [3]]


def test_large_group_uses_partial_aggregation_before_shuffle(spark):
    flags_df = spark.range(0, 100_000, 1, 4).selectExpr(
        "'all' AS part", "id % 2 = 0 AS even", "id < 10 AS low"
    )
    cells = contingency_cells(flags_df, ["even", "low"], [], "part")
    assert {row.cell: row.counts for row in cells.collect()} == {
        0: [49_995],
        1: [5],
        2: [49_995],
        3: [5],
    }
    assert "partial_count" in get_executed_plan(cells)


def test_empty_input_returns_empty_audit(spark):
    docs = documents(spark, []).withColumn("lang", F.lit("en"))
    assert (
        audit_filter_orders(
            evaluate_filters(docs, make_df(spark, LABELS_SCHEMA, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "filters, losses", [({}, {}), ({"A": "flag"}, {"kept": "flag"})]
)
def test_rejects_empty_filters_or_conflicting_column_names(spark, filters, losses):
    with pytest.raises(ValueError):
        audit_filter_orders(
            make_df(spark, "part string, flag boolean", []), filters, losses
        )


def test_sample_audit_matches_reference_sql_under_executor_loss(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    with losing_executors(spark):
        audit = filter_order_effects(spark, data_dir).toArrow()
    assert_same_table(audit, run_reference_sql("filter_order_effects", data_dir))
