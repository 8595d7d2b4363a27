"""Normalize leetspeak, spaced-out letters and elongated words with a noisy-channel model.

The language model is a character 4-gram model of words, fitted on the whole corpus. The channel model
gives the candidate replacements for each observed character and their costs. Each ambiguous span is
expanded into a candidate lattice, and exact Viterbi decoding finds the lowest-cost path. Costs are in nats.

A 4-gram model cannot distinguish rare spellings from obfuscation, so the corpus's common words act as an
additional prior. Common words are left unchanged. So are plausibly legitimate spans, such as numbers or
words with a doubled letter, unless decoding them produces a new common word.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse.llm.batches import (
    Batches,
    lengths_to_offsets,
    is_white_space,
    map_batches,
    sorted_distinct,
    find_true_spans,
    iter_text_blocks,
)
from stockhouse.llm.documents import text_or_empty
from stockhouse.sources.scratch import materialize_with_metrics

# Maps each leetspeak character to the letters it can represent; an asterisk masks any vowel.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
_OPENING, _CLOSING = "(*\"'", "!*+|.,:;?)\"'"

_SUBSTITUTION_COST = 1.5
_SYMBOL_IN_WORD_COST = 6.0
_SPACER_COST = 0.3
_SINGLE_LETTER_COST = 1.5
_ELONGATION_COST = 0.7
_DOUBLING_COST = 4.0

# Symbol encoding: 0 is a word boundary, 1-26 are a-z, and all other letters share the remaining symbols.
_ALPHABET_SIZE = 40
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _ALPHABET_SIZE ** (_NGRAM_ORDER - 1)

# Common words have a relative frequency of at least 1e-6, which caps the vocabulary at a million words.
_MIN_WORD_FREQUENCY = 1e-6
_MIN_WORD_COUNT = 3
_SHORTEST_WORD, _LONGEST_WORD = 3, 30

# These patterns match a span's shape, which encodes letters as "a", lookalikes as "1", lookalikes that
# are also punctuation as "!", and everything else as a space.
_WORD_PATTERN = re.compile("a+")
_SPACED_OUT_PATTERN = re.compile("(?<![a1])[a1](?:[ !]+[a1](?![a1])){2,}")
_GAP_PATTERN = re.compile("[ !]+")
_OBFUSCATION_PATTERN = re.compile("a1|1a|a!+a|(?<![a1])a(?:[ !]+a(?![a1])){3}")

_REPEAT_PATTERN = re.compile(r"(.)(?=\1)", re.DOTALL)
_ELONGATION_PATTERN = re.compile(r"([^\W\d_])\1\1")


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram costs per (context, symbol), plus the vocabulary of common words."""

    costs: np.ndarray
    common_words: frozenset[str]


class Candidate(NamedTuple):
    """A possible decoding of one lattice position. ``symbol`` is ``None`` for a deletion."""

    output: str
    symbol: int | None
    cost: float


Candidates = tuple[Candidate, ...]


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the model on character 4-gram and word counts, pre-aggregated in each task and summed by Spark."""

    def count_ngrams_and_words(batches: Batches) -> Batches:
        ngram_counts = np.zeros(_ALPHABET_SIZE**_NGRAM_ORDER, np.int64)
        for block in iter_text_blocks(batches):
            codes = _code_points(
                " ".join([*pc.utf8_lower(block["text"]).to_pylist(), ""])
            )
            symbols = _symbol_table().take(codes, mode="clip")
            np.add.at(ngram_counts, _encode_ngrams(symbols), 1)
            cleaned = np.where(symbols, codes, ord(" ")).tobytes().decode("utf-32-le")
            words, word_counts = (
                pc.ascii_split_whitespace(pa.array([cleaned.strip()]))
                .flatten()
                .value_counts()
                .flatten()
            )
            yield pa.record_batch(
                {
                    "gram": pa.nulls(len(words), pa.int64()),
                    "word": words,
                    "n": word_counts,
                }
            )
        ngrams = np.flatnonzero(ngram_counts)
        yield pa.record_batch(
            {
                "gram": ngrams,
                "word": pa.nulls(len(ngrams), pa.string()),
                "n": ngram_counts[ngrams],
            }
        )

    partial_counts = map_batches(
        docs.select(text_or_empty().alias("text")),
        count_ngrams_and_words,
        "gram long, word string, n long",
    )
    totals, metrics = materialize_with_metrics(
        partial_counts.groupBy("gram", "word").agg(F.sum("n").alias("n")),
        words=F.sum(F.when(F.col("word") != "", F.col("n"))),
    )
    is_common = F.col("n") >= max(
        (metrics["words"] or 0) * _MIN_WORD_FREQUENCY, _MIN_WORD_COUNT
    )
    words = (
        totals.filter(
            is_common & F.length("word").between(_SHORTEST_WORD, _LONGEST_WORD)
        )
        .select("word")
        .toArrow()
    )
    ngrams = totals.filter("gram > 0").select("gram", "n").toArrow()
    return LanguageModel(
        _smoothed_costs(ngrams["gram"].to_numpy(), ngrams["n"].to_numpy()),
        frozenset(words["word"].to_pylist()),
    )


class Decoder:
    """Deobfuscates text using a language model."""

    def __init__(self, model: LanguageModel):
        self._costs = memoryview(model.costs)
        self._common = model.common_words
        self._skeletons = set(_collapse_repeats(" ".join(self._common)).split())
        self._restored = lru_cache(maxsize=2**15)(self._restore_span)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and replace each ambiguous span with its most likely decoding. Texts must be non-null."""
        lowered = pc.utf8_lower(texts)
        concatenated = "".join(lowered.to_pylist())
        offsets = lengths_to_offsets(pc.utf8_length(lowered).to_numpy())
        starts, ends = find_ambiguous_spans(_code_points(concatenated), offsets)
        parts = []
        cursor = 0
        length_deltas = np.zeros(len(offsets), np.int64)
        for start, end in zip(starts.tolist(), ends.tolist()):
            if (decoded := self._restored(concatenated[start:end])) is not None:
                parts += concatenated[cursor:start], decoded
                length_deltas[offsets.searchsorted(end)] += len(decoded) - (end - start)
                cursor = end
        restored = "".join([*parts, concatenated[cursor:]])
        new_offsets = (offsets + length_deltas.cumsum()).tolist()
        return pa.array(
            [restored[start:end] for start, end in zip(new_offsets, new_offsets[1:])],
            pa.string(),
        )

    def cheapest_path(self, lattice: Iterable[Candidates]) -> tuple[float, str]:
        """Return the Viterbi path's cost and text. The best path per context is kept as a linked list of outputs."""
        paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for candidates in lattice:
            next_paths: dict[int, tuple[float, tuple]] = {}
            for context, (cost, backpointer) in paths.items():
                for output, symbol, channel_cost in candidates:
                    next_context = context
                    total_cost = cost + channel_cost
                    if symbol is not None:
                        ngram = context * _ALPHABET_SIZE + symbol
                        next_context = ngram % _NUM_CONTEXTS if symbol else 0
                        total_cost = total_cost + self._costs[ngram]
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = (total_cost, (output, backpointer))
            paths = next_paths
        outputs, (cost, backpointer) = [], paths[0]
        while backpointer:
            output, backpointer = backpointer
            outputs.append(output)
        return cost, "".join(reversed(outputs))

    def _restore_span(self, span: str) -> str | None:
        """Return the decoded span, or ``None`` if it should stay unchanged under the common-word prior."""
        stripped = span.lstrip(_OPENING).rstrip(_CLOSING)
        if stripped in self._common:
            return None
        is_elongated = _ELONGATION_PATTERN.search(span)
        # Removing doubled letters can only produce a common word if both match after collapsing repeats.
        if (
            stripped.isalpha()
            and not is_elongated
            and LOOKALIKES.keys().isdisjoint(span)
        ):
            if _collapse_repeats(stripped) not in self._skeletons:
                return None
        _, decoded = self.cheapest_path(build_lattice(span))
        if decoded == span:
            return None
        if is_elongated or _OBFUSCATION_PATTERN.search(_shape(span)):
            return decoded
        return decoded if self._common & (_words(decoded) - _words(span)) else None


def build_lattice(span: str) -> Iterator[Candidates]:
    """Yield candidates for each character or whole gap between spaced-out characters, then a final word boundary."""
    shape = _shape(span)
    gaps = dict(
        gap.span()
        for match in _SPACED_OUT_PATTERN.finditer(shape)
        for gap in _GAP_PATTERN.finditer(shape, *match.span())
    )
    word_start = len(span) - len(span.lstrip(_OPENING))
    word_end = len(span.rstrip(_CLOSING))
    pos = 0
    while pos < len(span):
        if pos in gaps:
            yield _build_candidates(
                span[pos : gaps[pos]], _SINGLE_LETTER_COST, _SPACER_COST
            )
            pos = gaps[pos]
            continue
        char, deletion_cost = span[pos], None
        if pos and char == span[pos - 1] and shape[pos] != " ":
            if char * 3 in span[max(pos - 2, 0) : pos + 2]:
                deletion_cost = _ELONGATION_COST
            # "ee" and "oo" are distinct vowels, so collapsing them would change the word.
            elif char not in "eo":
                deletion_cost = _DOUBLING_COST
        yield _build_candidates(
            char,
            (
                _SYMBOL_IN_WORD_COST
                if char in LOOKALIKES and word_start <= pos < word_end
                else 0.0
            ),
            deletion_cost,
        )
        pos += 1
    yield (Candidate("", 0, 0.0),)


def find_ambiguous_spans(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of spans that may have more than one decoding.

    ``codes`` holds the code points of the concatenated texts. Spans are whitespace-delimited, except
    that a run of spaced-out characters stays in one span.
    """
    shape = _shape_table().take(codes, mode="clip")
    is_letter = shape == ord("a")
    is_lookalike = shape == ord("1")
    is_ambiguous = is_lookalike | (shape == ord("!"))
    is_ambiguous[1:] |= is_letter[1:] & (codes[1:] == codes[:-1])
    in_span = ~is_white_space(codes)

    starts, ends = find_true_spans(is_letter | is_lookalike, offsets)
    is_single_char = ends - starts == 1
    triples = np.flatnonzero(
        is_single_char[:-2] & is_single_char[1:-1] & is_single_char[2:]
    )
    first_positions = starts[triples]
    last_positions = starts[triples + 2]
    in_same_text = offsets.searchsorted(
        first_positions, "right"
    ) == offsets.searchsorted(last_positions, "right")
    for first, last in zip(first_positions[in_same_text], last_positions[in_same_text]):
        in_span[first:last] = is_ambiguous[first] = True

    starts, ends = find_true_spans(in_span, offsets)
    span_indices = sorted_distinct(
        starts.searchsorted(np.flatnonzero(is_ambiguous), "right") - 1
    )
    return starts[span_indices], ends[span_indices]


@lru_cache(maxsize=2**12)
def _build_candidates(
    written: str, cost_if_kept: float, cost_if_dropped: float | None
) -> Candidates:
    unchanged = Candidate(
        written, int(_symbol_table()[min(ord(written[0]), 0xFFFF)]), cost_if_kept
    )
    letters = dict.fromkeys(
        letter for char in written for letter in LOOKALIKES.get(char, "")
    )
    candidates = unchanged, *(
        Candidate(letter, ord(letter) - ord("a") + 1, _SUBSTITUTION_COST)
        for letter in letters
    )
    return (
        candidates
        if cost_if_dropped is None
        else (*candidates, Candidate("", None, cost_if_dropped))
    )


def _smoothed_costs(ngrams: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
    """Compute the negative log probability of each symbol given each context, with Witten-Bell smoothing."""
    counts = np.zeros(_ALPHABET_SIZE**_NGRAM_ORDER)
    counts[ngrams] = ngram_counts
    probs = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
    for order in range(1, _NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[_ALPHABET_SIZE] * order).sum(axis=0)
        n_continuations = np.maximum(
            np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
        )
        probs = (order_counts + n_continuations * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + n_continuations
        )
    costs = -np.log(probs).astype(np.float32).ravel()
    costs[0] = 0
    return costs


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _collapse_repeats(word: str) -> str:
    return _REPEAT_PATTERN.sub("", word)


def _shape(span: str) -> str:
    return _shape_table().take(_code_points(span), mode="clip").tobytes().decode()


def _words(span: str) -> set[str]:
    return {
        span[slice(*match.span())] for match in _WORD_PATTERN.finditer(_shape(span))
    }


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    """Map each code point in the Basic Multilingual Plane to its symbol. Combining marks count as letters."""
    codes = np.arange(0x10000)
    is_letter = [unicodedata.category(chr(code))[0] in "LM" for code in codes]
    table = np.where(is_letter, 27 + codes % (_ALPHABET_SIZE - 27), 0).astype(np.uint8)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


@lru_cache(maxsize=1)
def _shape_table() -> np.ndarray:
    table = np.where(_symbol_table(), ord("a"), ord(" ")).astype(np.uint8)
    for char in LOOKALIKES:
        table[ord(char)] = ord("!" if char in _OPENING + _CLOSING else "1")
    return table


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol and its context as one integer. Contexts never cross a word boundary."""
    ngrams = symbols.astype(np.int32)
    previous = np.ones_like(symbols)
    for lag in range(1, _NGRAM_ORDER):
        previous = np.roll(symbols, lag) * (previous > 0)
        ngrams += previous * np.int32(_ALPHABET_SIZE**lag)
    return ngrams
