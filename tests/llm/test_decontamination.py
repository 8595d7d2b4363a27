"""Tests for detecting benchmark leaks, verbatim or with substituted values. All questions are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from stockhouse.llm import decontamination
from stockhouse.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from stockhouse.llm.documents import select_keyed_text
from stockhouse.llm.queries import benchmark_leaks
from stockhouse.llm.templates import SlotType, to_template, tokenize
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import make_df, collect_multiset

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{0} walks {1} {2} to the market and meets {3} there. How many {2} has {4} walked when {5} is back at home?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 12, "miles", "Bob", "Alice", "she"
)
SHORT_QUESTION = "which river flows through the old town"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "?!"),
    (4, None),
    (5, ""),
    (None, ORIGINAL_QUESTION),
]


def test_tokenize_assigns_slot_types():
    tokens = tokenize(
        pa.array(["Émile pays €1,250.50 for two 3kg—“HAMS”, he says", "", "1", "2"])
    )
    expected_types = (
        "NAME NONE UNIT NUMBER NONE NUMBER NUMBER UNIT NONE PRONOUN NONE NUMBER NUMBER"
    )
    assert [SlotType(slot).name for slot in tokens.slots] == expected_types.split()
    assert tokens.bounds.tolist() == [0, 11, 11, 12, 13]


def test_merges_joined_tokens_of_same_type_into_one_slot():
    template = to_template(
        tokenize(pa.array(["Mary Ann has twenty-five", "one, two. Bob", ""]))
    )
    assert [
        SlotType(slot).name for slot in template.slots
    ] == "NAME NONE NUMBER NUMBER NUMBER NAME".split()
    assert (template.places.tolist(), template.bounds.tolist()) == (
        [0, 2, 3, 5, 6, 7, 8],
        [0, 3, 6, 6],
    )


def test_detects_only_copies_and_consistent_variants(spark):
    rng = random.Random(13)
    variant = QUESTION_TEMPLATE.format("Chen", "3.5", "km", "Dara", "Chen", "he")
    leak_cases = {
        1: (f"{random_text(rng, 40_000)} {ORIGINAL_QUESTION}", 1, 0),
        2: (ORIGINAL_QUESTION.upper().replace(" ", "\n ").replace("?", ""), 1, 0),
        3: (variant, 1, 4),
        4: (
            f"{variant} {QUESTION_TEMPLATE.format('Eve', 'seven', 'yards', 'Chen', 'Eve', 'she')}",
            1,
            4,
        ),
        5: (variant.replace("there.", "there, as always."), 1, 4),
        6: (f"Quiz: {SHORT_QUESTION.capitalize()}?", 2, 0),
    }
    clean_rows = [
        (10, QUESTION_TEMPLATE.format("Chen", 4, "km", "Dara", "Eve", "he")),
        (11, QUESTION_TEMPLATE.format("Chen", 4, "km", "Chen", "Chen", "he")),
        (12, f"{ORIGINAL_QUESTION[:50]} {random_text(rng, 20)}"),
        (13, SHORT_QUESTION[:17]),
        (14, SHORT_QUESTION[17:]),
        (15, None),
        (16, ""),
        (1, "same id, other text"),
        (None, ORIGINAL_QUESTION),
    ]
    docs = documents(
        spark,
        [
            *((doc_id, case[0]) for doc_id, case in leak_cases.items()),
            (3, variant),
            *clean_rows,
        ],
    )
    leaks = sorted(
        find_leaks(docs, make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)).collect()
    )
    assert [(leak.doc_id, leak.item_id, leak.changed_slots) for leak in leaks] == [
        (doc_id, *case[1:]) for doc_id, case in leak_cases.items()
    ]
    assert (leaks[0].first_token, leaks[0].coverage) == (40_000, 1.0)

    result = drop_contaminated(
        docs, make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(clean_rows)
    assert_extra_columns_preserved(result)


def test_detects_short_items_and_unsegmented_scripts_at_first_occurrence(spark):
    thai = "แม่ค้ามีมะม่วงสิบสองผลขายไปห้าผลแม่ค้าเหลือมะม่วงกี่ผล"
    items = [
        (1, "Who wrote Moby Dick?"),
        (2, thai),
        (3, "Photosynthesis"),
        (4, "谁写了红楼梦"),
    ]
    contaminated_texts = [
        "Quiz: who wrote Moby Dick? Yes, who wrote Moby Dick?",
        f"โจทย์วันนี้{thai}ตอบเจ็ด",
        "on photosynthesis",
        "请问谁写了红楼梦ok",
    ]
    clean_texts = [
        "Who wrote Great Expectations?",
        f"{thai[:20]}วางอยู่บนโต๊ะ",
        "红楼梦",
    ]
    leaks = find_leaks(
        documents(spark, list(enumerate(contaminated_texts + clean_texts, start=1))),
        make_df(spark, BENCHMARK_SCHEMA, items),
    )
    assert collect_multiset(leaks, "doc_id", "item_id", "first_token") == Counter(
        [(1, 1, 1), (2, 2, 11), (3, 3, 1), (4, 4, 2)]
    )


def test_shared_instruction_produces_no_leaks_or_join_matches(spark):
    rng = random.Random(19)
    instruction = random_text(rng, 17)
    items = [
        (item_id, f"{instruction} {random_text(rng, 2 + item_id % 20)}")
        for item_id in range(150)
    ]
    items += [
        (item_id, f"{instruction} what is {item_id} plus {item_id + 1}?")
        for item_id in range(150, 160)
    ]
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items)
    instruction_only_rows = [(doc_id, instruction) for doc_id in range(150)]
    overlapping_rows = [
        (200, items[0][1]),
        (201, items[19][1].removeprefix(instruction)),
        (202, " ".join(items[5][1].split()[:18])),
    ]
    assert collect_multiset(
        find_leaks(
            documents(spark, instruction_only_rows + overlapping_rows), benchmark
        ),
        "doc_id",
        "item_id",
    ) == {(200, 0): 1, (201, 19): 1}

    benchmark_windows = decontamination._distinctive_windows(
        select_keyed_text(benchmark.toDF("doc_id", "text")), LeakRules()
    )
    assert decontamination._matching_windows(
        select_keyed_text(documents(spark, instruction_only_rows)), benchmark_windows
    ).isEmpty()


def test_random_variant_leaks_match_brute_force_template_search(spark):
    rng = random.Random(20)
    names = ["Alice", "Bob", "Mary Ann", "Jean-Luc", "Dara"]
    numbers = ["5", "3.5", "1,200", "twenty-five", "two hundred"]
    slot_values = {
        "a": names,
        "b": names,
        "n": numbers,
        "m": numbers,
        "u": ["km", "miles", "hours"],
    }
    templates = [
        " ".join(
            [
                *(
                    f"{random_text(rng, rng.randint(2, 3))} {{{slot}}}"
                    for slot in rng.sample("aabnnmuu", 8)
                ),
                "end",
            ]
        )
        for _ in range(25)
    ]

    def fill_template(template: str, **fixed_values: str) -> str:
        def get_slot_value(slot: re.Match) -> str:
            return (
                fixed_values[slot[1]]
                if fixed_values
                else (
                    rng.choice(slot_values[slot[1]])
                    if rng.random() < 0.1
                    else defaults[slot[1]]
                )
            )

        defaults = {slot: rng.choice(choices) for slot, choices in slot_values.items()}
        return re.sub(r"\{(.)\}", get_slot_value, template)

    def matches_template(template: str, text: str) -> bool:
        slots = re.findall(r"\{(.)\}", template)
        match = re.search(re.sub(r"\{.\}", "(.+?)", template), text)
        bindings = set(zip(slots, match.groups())) if match else set()
        return (
            len(bindings) == len(slot_values)
            and dict(bindings)["a"] != dict(bindings)["b"]
        )

    items = [
        (
            item_id,
            fill_template(
                template, a="Eve", b="Tom Lee", n="7", m="thirty-one", u="kg"
            ),
        )
        for item_id, template in enumerate(templates)
    ]
    rows = [
        (
            doc_id,
            f"{random_text(rng, 30)} {fill_template(rng.choice(templates))} {random_text(rng, 9)}",
        )
        for doc_id in range(300)
    ]
    expected = Counter(
        (doc_id, item_id)
        for doc_id, text in rows
        for item_id, template in enumerate(templates)
        if matches_template(template, text)
    )
    assert 100 < len(expected) < 250
    assert (
        collect_multiset(
            find_leaks(documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)),
            "doc_id",
            "item_id",
        )
        == expected
    )


@pytest.mark.parametrize(
    "rows, items",
    [([], BENCHMARK_ITEMS), ([(1, ORIGINAL_QUESTION)], []), ([(1, "")], [(1, "")])],
)
def test_empty_corpus_or_benchmark_drops_no_rows(spark, rows, items):
    assert drop_contaminated(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
    ).count() == len(rows)


def test_sample_leaks_match_exact_substring_search(spark, data_root):
    data_dir = data_root / "sf0.01"
    items = read_sample_rows(data_dir, "benchmark")
    expected = {
        (doc["doc_id"], item["item_id"])
        for doc in read_sample_rows(data_dir, "documents")
        for item in items
        if item["text"] in doc["text"]
    }
    assert {
        (leak.doc_id, leak.item_id)
        for leak in benchmark_leaks(spark, str(data_dir)).collect()
    } == expected
