"""Encode texts with a ``tokenizers`` vocabulary, caching each distinct word's token ids per worker."""

import json
import os
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stockhouse.llm.batches import (
    binary_slices,
    is_any_of,
    is_between,
    to_bytes_and_offsets,
    span_hashes,
    worker_state,
)

# Token ids are always serialised as little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")

# Per-worker cache limits: number of words and bytes per word. A full cache takes about 40 MB.
_REMEMBERED_WORDS = 800_000
_MAX_CACHED_WORD_LENGTH = 32

# Trailing punctuation to split from a word, and words that no supported pre-tokenizer splits further.
_PUNCTUATION = b"!#$%&)*,.:;?"
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Normalizer and pre-tokenizer steps known never to cross the boundaries from ``find_word_starts``.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_LOCAL_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition (a few megabytes) so executors do not need a copy of the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@dataclass(frozen=True)
class EncodedBatch:
    """Concatenated token ids for a batch of texts, with the offsets of text boundaries and sentence ends."""

    ids: np.ndarray
    bounds: np.ndarray
    sentence_ends: np.ndarray


class _WordCache:
    """Cache of packed token ids per word, indexed by sorted hashes. Flat arrays use a third of a dict's memory."""

    def __init__(self):
        # The empty word is a sentinel with the maximum hash, so every binary search lands on a valid row.
        self._entries = pa.record_batch(
            {"word": [b""], "ids": pa.array([b""], pa.large_binary())}
        )
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def ids_of(
        self, distinct_words: pa.Array, encode_word: Callable[[bytes], bytes]
    ) -> pa.Array:
        data, offsets = to_bytes_and_offsets(distinct_words)
        hashes = span_hashes(data, offsets[:-1], offsets[1:])
        candidates = self._entries.take(
            self._rows[np.searchsorted(self._hashes, hashes)]
        )
        is_miss = pc.not_equal(candidates["word"], distinct_words)
        misses = pc.indices_nonzero(is_miss).to_numpy()
        new_words = distinct_words.take(misses)
        new_ids = pa.array(
            [encode_word(word) for word in new_words.to_numpy(zero_copy_only=False)],
            pa.large_binary(),
        )

        cacheable = np.flatnonzero(np.diff(offsets)[misses] <= _MAX_CACHED_WORD_LENGTH)
        self._remember(
            pa.record_batch({"word": new_words, "ids": new_ids}).take(cacheable),
            hashes[misses][cacheable],
        )
        return pc.replace_with_mask(candidates["ids"], is_miss, new_ids)

    def _remember(self, entries: pa.RecordBatch, hashes: np.ndarray) -> None:
        if len(self._entries) > _REMEMBERED_WORDS:
            # Evict the newest entries, since words first seen late are the rarest.
            self._entries = self._entries[: _REMEMBERED_WORDS * 3 // 4]
            is_retained = self._rows < len(self._entries)
            self._hashes, self._rows = (
                self._hashes[is_retained],
                self._rows[is_retained],
            )
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        self._rows = np.insert(self._rows, positions, len(self._entries) + order)
        self._entries = pa.concat_batches([self._entries, entries])


class Encoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Most words in a corpus repeat, so texts are split into words and only cache misses are tokenized.
    If the tokenizer might cross word boundaries, texts are encoded whole and no sentence ends are marked.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(definition))
        self._model = self._tokenizer.model
        self._spelling = (
            [self._as_model_sees(chr(code)) for code in range(256)]
            if self._by_word
            else []
        )
        self._memory = _WordCache()

    def encode(self, texts: pa.Array, end_id: int) -> EncodedBatch:
        """Encode non-null texts, appending ``end_id`` to each."""
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[find_word_starts(data)] = True
        boundaries = np.flatnonzero(is_boundary)

        words = binary_slices(data, boundaries).dictionary_encode()
        id_bytes, byte_offsets = to_bytes_and_offsets(
            self._memory.ids_of(words.dictionary, self._learn).take(words.indices)
        )
        word_token_offsets = byte_offsets // TOKEN_ID.itemsize
        text_token_offsets = word_token_offsets[
            np.searchsorted(boundaries, text_offsets)
        ]

        sentence_end_indices = _find_sentence_ends(data, boundaries)
        end_ids_before = (
            np.searchsorted(
                text_offsets, boundaries[sentence_end_indices], side="right"
            )
            - 1
        )
        return EncodedBatch(
            ids=np.insert(id_bytes.view(TOKEN_ID), text_token_offsets[1:], end_id),
            bounds=text_token_offsets + np.arange(len(text_token_offsets)),
            sentence_ends=word_token_offsets[sentence_end_indices] + end_ids_before,
        )

    def _learn(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._by_word and _LATIN_WORD.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _as_model_sees(self, char: str) -> str:
        normalizer = self._tokenizer.normalizer
        normalized = char if normalizer is None else normalizer.normalize_str(char)
        return "".join(
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )


def get_worker_encoder(definition: str) -> Encoder:
    """Return this worker process's single-threaded encoder, whose word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    state = worker_state()
    if state.get("definition") != definition:
        state.update(definition=definition, encoder=Encoder(definition))
    return state["encoder"]


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return split offsets in UTF-8 text: at whitespace after a visible character and before trailing punctuation."""
    previous = data[2:-1]
    current = data[3:]
    is_letter = is_between(data | 0x20, "a", "z")
    # Non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    after_visible = (
        (previous > ord(" "))
        & (data[1:-2] != 0xC2)
        & ~is_between(data[:-3], "\xe1", "\xe3")
    )
    is_line_end = after_visible & (current == ord("\n"))
    is_boundary = (
        is_line_end
        | (after_visible & (current == ord(" ")))
        | (is_letter[2:-1] & is_any_of(current, _PUNCTUATION))
    )
    is_boundary[1:] |= is_line_end[:-1] & is_letter[4:]
    return np.flatnonzero(is_boundary) + 3


def _find_sentence_ends(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return the indices of boundaries before a line break or between sentence-ending punctuation and a space."""
    before = data[boundaries[1:-1] - 1]
    after = data[boundaries[1:-1]]
    return (
        np.flatnonzero(
            (after == ord("\n")) | (is_any_of(before, b".!?") & (after == ord(" ")))
        )
        + 1
    )


def _supports_per_word_encoding(definition: dict) -> bool:
    def get_steps(stage: str) -> list[dict]:
        return (
            definition[stage].get(f"{stage.replace('_', '')}s", [definition[stage]])
            if definition[stage]
            else []
        )

    def matches_any(step: dict, known_steps: list[dict]) -> bool:
        return any(settings.items() <= step.items() for settings in known_steps)

    steps = get_steps("normalizer") + get_steps("pre_tokenizer")
    delimiters = set(_PUNCTUATION + b" \n")
    boundary_sensitive_tokens = [
        token
        for token in definition["added_tokens"]
        if token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or delimiters & set(token["content"].encode())
    ]
    return (
        any(
            matches_any(step, _SPLITTING_STEPS)
            for step in get_steps("pre_tokenizer")[:1]
        )
        and all(matches_any(step, _SPLITTING_STEPS + _LOCAL_STEPS) for step in steps)
        and not boundary_sensitive_tokens
        and not definition["model"].get("dropout")
    )
