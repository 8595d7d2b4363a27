"""Tokenize texts into templates, replacing numbers, names, units and pronouns with typed placeholders."""

from dataclasses import dataclass, replace
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockhouse.llm.batches import (
    binary_slices,
    is_any_of,
    is_between,
    mix_hashes,
    to_bytes_and_offsets,
    span_hashes,
)


class SlotType(IntEnum):
    """A token's placeholder type. ``NAME`` covers any capitalised word that has no other type."""

    NONE = 0
    PRONOUN = 1
    NUMBER = 2
    UNIT = 3
    NAME = 4


# Words and symbols for each slot type. Numerals and names are detected separately.
SLOT_WORDS = {
    SlotType.PRONOUN: "he she him her his hers himself herself",
    SlotType.NUMBER: """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
        sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
        hundred thousand million billion dozen
    """,
    SlotType.UNIT: """
        $ € £ ¥ dollar dollars cent cents euro euros yen % percent ° degree degrees
        mm cm km meter meters metre metres kilometer kilometers kilometre kilometres
        inch inches foot feet yard yards mile miles mph
        mg kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
        ml liter liters litre litres cup cups gallon gallons
        second seconds minute minutes hour hours day days week weeks month months year years
    """,
}

_GAP, _LETTER, _DIGIT, _SIGN = np.arange(4, dtype=np.uint8)
_UNIT_SIGNS = [
    word.encode() for word in SLOT_WORDS[SlotType.UNIT].split() if not word.isalpha()
]
# UTF-8 prefixes and byte lengths of non-ASCII punctuation and spaces: Latin-1, General Punctuation and CJK.
_PUNCTUATION = {b"\xc2": 2, b"\xe2\x80": 3, b"\xe3\x80": 3}
# UTF-8 lead and second bytes of scripts written without spaces: Thai, Lao, Burmese and Khmer.
_UNSPACED_LETTERS = {"\xe0": b"\xb8\xb9\xba\xbb", "\xe1": b"\x80\x81\x82\x9e\x9f"}
_LETTERS_PER_WORD = 4


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens for a batch of texts, with per-text offsets in ``bounds``.

    ``values`` holds hashes of the lowercased tokens, and ``symbols`` the keys used to match windows.
    ``heads`` holds the hash of the last word for names, and the value for other tokens. ``places`` holds
    positions in the original token sequence, followed by the end offset. ``is_joined`` marks tokens
    separated from the previous one by a single space or hyphen. ``per_word`` is each text's average
    number of tokens per word.
    """

    symbols: np.ndarray
    values: np.ndarray
    heads: np.ndarray
    slots: np.ndarray
    is_joined: np.ndarray
    places: np.ndarray
    bounds: np.ndarray
    per_word: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split non-null texts into words, numerals and unit symbols, and scripts without spaces into characters.

    Punctuation is dropped.
    """
    data, text_offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    byte_classes = _classify_bytes(data)
    unspaced_starts = _find_unspaced_letters(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    for char_starts in (
        unspaced_starts,
        np.flatnonzero(is_between(data, "\xe3", "\xe9")),
    ):
        is_boundary[char_starts] = is_boundary[char_starts + 3] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != _GAP)

    words = binary_slices(data, boundaries).take(token_indices).view(pa.string())
    lowercase_bytes, word_offsets = to_bytes_and_offsets(pc.utf8_lower(words))
    hashes = span_hashes(lowercase_bytes, word_offsets[:-1], word_offsets[1:])
    starts = boundaries[token_indices]

    slots = pc.utf8_is_title(words).to_numpy(zero_copy_only=False) * np.int8(
        SlotType.NAME
    )
    slots[byte_classes[starts] == _DIGIT] = SlotType.NUMBER
    lookup_hashes, lookup_slots = _build_slot_lookup()
    lookup_indices = pc.index_in(hashes, lookup_hashes)
    slots[pc.indices_nonzero(lookup_indices.is_valid()).to_numpy()] = lookup_slots[
        lookup_indices.drop_null().to_numpy()
    ]

    is_joined = (starts - np.roll(boundaries[token_indices + 1], 1) == 1) & is_any_of(
        data[starts - 1], b" -"
    )
    token_offsets = np.searchsorted(starts, text_offsets)
    lengths = np.maximum(np.diff(token_offsets), 1)
    tokens_per_word = lengths / (
        lengths
        - np.diff(np.searchsorted(unspaced_starts, text_offsets))
        * (1 - 1 / _LETTERS_PER_WORD)
    )
    return Tokens(
        hashes,
        hashes,
        hashes,
        slots,
        is_joined,
        np.arange(len(hashes) + 1),
        token_offsets,
        tokens_per_word,
    )


def to_template(tokens: Tokens) -> Tokens:
    """Replace each slot's symbol with the placeholder for its type.

    Joined number, unit or name tokens of the same type, such as "twenty-five", are merged into one slot.
    """
    slots = tokens.slots
    is_continuation = np.zeros(len(slots) + 1, bool)
    is_continuation[1:-1] = (
        tokens.is_joined[1:]
        & (slots[1:] == slots[:-1])
        & (slots[1:] > SlotType.PRONOUN)
    )
    is_continuation[tokens.bounds] = False
    positions = np.flatnonzero(~is_continuation)

    slots = slots[positions[:-1]]
    last_hashes = tokens.values[positions[1:] - 1]
    hashes = last_hashes.copy()
    continuation_indices = np.flatnonzero(is_continuation)
    np.add.at(
        hashes,
        np.searchsorted(positions, continuation_indices) - 1,
        mix_hashes(tokens.values[continuation_indices - 1]),
    )
    placeholders = mix_hashes(np.arange(len(SlotType), dtype=np.uint64))
    return replace(
        tokens,
        symbols=np.where(slots == SlotType.NONE, hashes, placeholders[slots]),
        values=hashes,
        heads=np.where(slots == SlotType.NAME, last_hashes, hashes),
        slots=slots,
        is_joined=tokens.is_joined[positions[:-1]],
        places=positions,
        bounds=np.searchsorted(positions, tokens.bounds),
    )


def _find_unspaced_letters(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each letter from a script written without spaces."""
    starts = np.flatnonzero(
        is_between(data, min(_UNSPACED_LETTERS), max(_UNSPACED_LETTERS))
    )
    matches = [
        (data[starts] == ord(lead_byte)) & is_any_of(data[starts + 1], second_bytes)
        for lead_byte, second_bytes in _UNSPACED_LETTERS.items()
    ]
    return starts[np.logical_or.reduce(matches)]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    is_numeric = is_between(data, "0", "9")
    is_numeric[1:-1] |= is_numeric[:-2] & is_numeric[2:] & is_any_of(data[1:-1], b".,")
    byte_classes = (
        is_between(data | 0x20, "a", "z") | (data >= 0x80)
    ) * _LETTER + is_numeric * _DIGIT

    def classify_by_prefix(prefix: bytes, length: int, byte_class: np.uint8) -> None:
        starts = np.flatnonzero(data[: max(len(data) - length + 1, 0)] == prefix[0])
        for offset, byte in enumerate(prefix):
            starts = starts[data[starts + offset] == byte]
        byte_classes[starts[:, None] + np.arange(length)] = byte_class

    for prefix, length in _PUNCTUATION.items():
        classify_by_prefix(prefix, length, _GAP)
    for sign in _UNIT_SIGNS:
        classify_by_prefix(sign, len(sign), _SIGN)
    return byte_classes


@cache
def _build_slot_lookup() -> tuple[pa.Array, np.ndarray]:
    slot_by_word = {
        word: slot for slot, words in SLOT_WORDS.items() for word in words.split()
    }
    data, offsets = to_bytes_and_offsets(pa.array(list(slot_by_word)))
    return pa.array(span_hashes(data, offsets[:-1], offsets[1:])), np.array(
        list(slot_by_word.values()), np.int8
    )
