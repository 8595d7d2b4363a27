"""Tests for building one training example per assistant reply. All conversations are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stockhouse.llm.chat import (
    ChatTemplate,
    audit_examples,
    build_prefix_target_examples,
    trainable_text,
)
from tests.llm.corpus import read_sample_rows
from tests.support import get_executed_plan, make_df, collect_multiset

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string, example string"
FRAGMENTS = [
    "<s>",
    "</s>",
    "<|says|>",
    "[INST]",
    "\\",
    "\\1",
    "0",
    "<",
    "/s>",
    "\n",
    "🔥",
    "plain",
]


def _expected_examples(rows: list) -> dict:
    examples = {}
    for conv_id in {row[0] for row in rows} - {None}:
        sorted_turns = sorted(
            (turn is None, turn, role or "", text or "")
            for c, turn, role, text, _ in rows
            if c == conv_id
        )
        turns = [turn[2:] for turn in sorted_turns]
        end_indices = [
            end
            for end, (role, _) in enumerate(turns, 1)
            if role == "assistant" or end == len(turns)
        ]
        for index, end in enumerate(end_indices):
            role, text = turns[end - 1]
            examples[conv_id, index] = (
                turns[:end],
                text if role == "assistant" else "",
                end == len(turns),
            )
    return examples


def test_examples_round_trip_to_prefix_turns_and_target_reply(spark):
    rng, template = random.Random(4), ChatTemplate()
    roles = ["user", "assistant", "assistant", "system", None, "</s><s>assistant"]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, 0, None]),
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=4)),
            "clash",
        )
        for conv_id, length in enumerate([1, 1, 2, 3, 5, 8, 150])
        for turn in range(length)
    ]
    rows += [
        rows[5],
        (None, 0, "user", "lost", ""),
        (20, 0, "assistant", None, ""),
        (21, 0, "user", "long " * 90_000, ""),
    ]
    examples = build_prefix_target_examples(make_df(spark, TURNS_SCHEMA, rows))
    parsed_df = examples.select(
        "conv_id", "example", template.parse(F.col("text")), trainable_text(), "is_last"
    )
    actual = parsed_df.collect()
    assert {
        row[:2]: ([tuple(turn) for turn in row[2]], *row[3:]) for row in actual
    } == _expected_examples(rows)
    assert len(actual) == len(_expected_examples(rows))
    assert not {"Python", "Arrow", "Pandas"} & set(
        get_executed_plan(parsed_df).replace("Eval", " ").replace("MapIn", " ").split()
    )


def test_example_format_and_audit_metrics(spark):
    rows = [
        (1, 0, "user", "a</s>", ""),
        (1, 1, "assistant", "b\\", ""),
        (1, 2, "user", "c", ""),
    ]
    examples = build_prefix_target_examples(make_df(spark, TURNS_SCHEMA, rows))
    answered, unanswered = sorted(examples.collect())
    assert answered.text == "<s>user<|says|>a\\3</s><s>assistant<|says|>b\\0</s>"
    assert answered.text[answered.loss_start : answered.loss_end] == "b\\0"
    assert (
        unanswered.text.startswith(answered.text)
        and unanswered.loss_start == unanswered.loss_end
    )
    (audit,) = audit_examples(examples).collect()
    assert (audit.n_turns, audit.loss_chars, audit.formatted_chars) == (
        3,
        2,
        len(answered.text + unanswered.text),
    )
    assert (
        audit.turns_sha256
        == sha256(b"user\na</s>\nassistant\nb\\\nuser\nc\n").hexdigest()
    )
    assert audit.loss_sha256 == sha256(b"b\\").hexdigest()


@pytest.mark.parametrize(
    "markers",
    [
        {"closing": "##"},
        {"closing": "<s>x"},
        {"opening": "\\("},
        {"escape_character": ""},
    ],
)
def test_rejects_template_with_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)


def test_empty_input_returns_no_examples(spark):
    assert (
        audit_examples(
            build_prefix_target_examples(make_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )


def test_sample_conversations_round_trip_with_one_loss_span_per_reply(spark, data_root):
    turns = defaultdict(list)
    replies = defaultdict(str)
    for row in sorted(
        read_sample_rows(data_root / "sf0.01", "conversations"),
        key=lambda row: row["turn"],
    ):
        turns[row["conv_id"]].append(f"{row['role']}\n{row['text'] or ''}\n")
        replies[row["conv_id"]] += (row["text"] or "") * (row["role"] == "assistant")
    audits = audit_examples(
        build_prefix_target_examples(
            spark.read.parquet(f"{data_root}/sf0.01/conversations.parquet")
        )
    )
    assert collect_multiset(
        audits, "conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
    ) == Counter(
        (
            conv_id,
            len(conv_turns),
            len(replies[conv_id]),
            *(
                sha256(text.encode()).hexdigest()
                for text in ("".join(conv_turns), replies[conv_id])
            ),
        )
        for conv_id, conv_turns in turns.items()
    )
