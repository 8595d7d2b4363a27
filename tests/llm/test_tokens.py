"""Test that the caching encoder produces the same token IDs as the `tokenizers` library."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stockhouse.llm import tokens
from stockhouse.llm.batches import iter_text_blocks
from stockhouse.llm.queries import PACKING_TOKENIZER, SHARD_TOKENIZER

# Edge cases for pre-tokenization and normalization.
TEXT_FRAGMENTS = [
    *"  \n\n\t\r.,!?#'",
    "word",
    "Éß",
    "ÿ",
    "'s",
    "'LL",
    "12",
    "é",
    "̸",
    "İ",
    "ΟΣ",
    "หม้อ",
    "🔥",
    "\x00",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    " ",
    " ",
    "　",
    "<|endoftext|>",
    "<|startoftext|>",
    "x" * 40,
]


def _read_tokenizer_definition(name: str) -> str:
    return Path(tokens.get_tokenizer_path(name)).read_text(encoding="utf-8")


def _assert_same_ids(definition: str, texts: list[str]) -> None:
    encoder = tokens.Encoder(definition)
    reference = Tokenizer.from_str(definition)
    for block in iter_text_blocks([pa.record_batch({"text": texts})], 5000):
        encoded = encoder.encode(block["text"], end_id=7)
        for text, start, end in zip(
            block["text"].to_pylist(), encoded.bounds, encoded.bounds[1:]
        ):
            assert encoded.ids[start:end].tolist() == [
                *reference.encode(text, add_special_tokens=False).ids,
                7,
            ], text


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, SHARD_TOKENIZER])
def test_edge_case_texts_match_reference_ids_despite_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 100)
    rng = random.Random(1)
    _assert_same_ids(
        _read_tokenizer_definition(name),
        [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14)))
            for _ in range(6000)
        ],
    )


@pytest.mark.parametrize("texts", [[""], ["", ""], ["a"], [" ", "\n"]])
def test_encodes_empty_and_near_empty_blocks(texts):
    _assert_same_ids(_read_tokenizer_definition(SHARD_TOKENIZER), texts)


def test_context_dependent_tokenizer_encodes_whole_texts():
    definition = json.loads(_read_tokenizer_definition(SHARD_TOKENIZER))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    _assert_same_ids(json.dumps(definition), ["Some words, then.\nMore"])


def test_sentences_end_at_terminal_punctuation_or_newline():
    definition = _read_tokenizer_definition(SHARD_TOKENIZER)
    encoded = tokens.Encoder(definition).encode(
        pa.array(["", "First one. Is 3.5 next? Title\nLast"]), end_id=0
    )
    prefixes = [
        Tokenizer.from_str(definition).decode(encoded.ids[1:end].tolist())
        for end in encoded.sentence_ends
    ]
    assert prefixes == [
        "First one.",
        "First one. Is 3.5 next?",
        "First one. Is 3.5 next? Title",
    ]


def test_blocks_are_independent_of_input_batching():
    rows = pa.record_batch(
        {"text": ["x" * size for size in (3, 0, 50, 9, 9, 1, 20, 2)]}
    )
    results = [
        [block.to_pylist() for block in iter_text_blocks(batches, 20)]
        for batches in ([rows], [rows[:1], rows[1:4], rows[4:]])
    ]
    assert results[0] == results[1] and sum(results[0], []) == rows.to_pylist()
