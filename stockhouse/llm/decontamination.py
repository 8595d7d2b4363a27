"""Detect benchmark items in documents, including variants with different numbers, names or units.

Items and documents are split into token windows (n-grams), both verbatim and as templates, and
joined on the window hash. Aligned matches form an occurrence, which is a leak if it is verbatim,
or if it covers enough of the item and fills the item's slots consistently.

Boilerplate shared by many items, such as an instruction, does not identify any of them. Matching and
scoring therefore use *item-specific* tokens, and windows without any are excluded from the join.

Almost all corpus windows have no match. A fixed-size Bloom filter discards them map-side,
so the benchmark can be any size and the corpus is never shuffled.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockhouse.llm.batches import Batches, map_batches, iter_text_blocks, window_hashes
from stockhouse.llm.documents import DOC_KEY, select_keyed_text, exclude_documents
from stockhouse.llm.templates import SlotType, Tokens, to_template, tokenize
from stockhouse.operators.joins import lookup_join
from stockhouse.sources.scratch import materialize, materialize_with_metrics

_WINDOW_SCHEMA = """
    doc_id long, text_hash long, tokens_per_word double, hash long, position long, end long, is_verbatim boolean,
    fillers array<struct<slot: byte, value: long, head: long>>
"""
_WINDOW_KEY = [*DOC_KEY, "is_verbatim", "position"]
# The Bloom filter has 2**26 bits (8 MB). Each hash yields three probe indexes, one per bit shift.
_BLOOM_INDEX_BITS = 26
_BLOOM_PROBE_SHIFTS = (0, 19, 38)


@dataclass(frozen=True)
class LeakRules:
    # An item shorter than this forms a single window.
    window_tokens: int = 8
    # Template windows with fewer total or non-slot tokens would cause false positives, so they are matched
    # verbatim only.
    min_template_tokens: int = 5
    min_fixed_tokens: int = 3
    # Text shared by more than this many distinct items is boilerplate, except in an item that has nothing rarer.
    max_sharing_items: int = 3
    # A leak needs this many item-specific words verbatim, or this coverage of the item with consistent slots.
    min_verbatim_tokens: int = 13
    min_coverage: float = 0.6


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``."""
    return exclude_documents(
        docs, materialize(find_leaks(docs, benchmark, rules).select(*DOC_KEY))
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the best occurrence of each benchmark ``(item_id, text)`` in each document that contains it.

    ``first_token`` is the match's start position, ``coverage`` the fraction of the item matched, and
    ``changed_slots`` the number of item values replaced. Slots are consistent if each value always has
    the same replacement and distinct names stay distinct. Verbatim matching ignores case, punctuation
    and whitespace. Occurrences are ranked by highest coverage, then most verbatim tokens, then
    earliest position.

    Every item with at least one token is searched. Duplicate documents or items produce one row. Null or
    empty texts, and rows with a null id on either side, never match. Other columns are ignored.
    """
    item_windows = _distinctive_windows(
        select_keyed_text(benchmark.select(F.col("item_id").alias("doc_id"), "text")),
        rules,
    )
    occurrences = _score_occurrences(
        _matching_windows(select_keyed_text(docs), item_windows), rules
    )
    is_verbatim = F.col("verbatim_tokens") >= rules.min_verbatim_tokens * F.col(
        "tokens_per_word"
    )
    leaks = occurrences.filter(
        is_verbatim
        | ((F.col("coverage") >= rules.min_coverage) & F.col("is_consistent"))
    )
    position_tiebreaker = (-F.col("first_token")).alias("earliness")
    best_occurrence = F.max(
        F.struct(
            "coverage",
            "verbatim_tokens",
            position_tiebreaker,
            "changed_slots",
            "first_token",
        )
    ).alias("best")
    return (
        leaks.groupBy(*DOC_KEY, "item_id")
        .agg(best_occurrence)
        .select(*DOC_KEY, "item_id", "best.*")
        .drop("earliness")
    )


def _distinctive_windows(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Return the windows that contain item-specific tokens (``own``), with per-item token counts.

    ``own_tokens`` counts item-specific tokens; ``telling_tokens`` also counts their context in those windows.
    """

    def extract_windows(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            for is_verbatim, tokens in _token_variants(block):
                widths = np.minimum(np.diff(tokens.bounds), rules.window_tokens)
                for width in np.unique(widths[widths > 0]).tolist():
                    starts = np.flatnonzero(
                        np.repeat(widths == width, np.diff(tokens.bounds))
                    )
                    yield _build_window_batch(
                        block,
                        tokens,
                        is_verbatim,
                        width,
                        window_hashes(tokens.symbols, width),
                        starts,
                    )

    fixed_token_count = F.size(
        F.filter("fillers", lambda filler: filler.slot == SlotType.NONE.value)
    )
    is_specific = (fixed_token_count >= rules.min_fixed_tokens) & (
        F.size("fillers") >= rules.min_template_tokens
    )
    windows = materialize(
        map_batches(items.distinct(), extract_windows, _WINDOW_SCHEMA).filter(
            F.col("is_verbatim") | is_specific
        )
    )

    item_frequencies = (
        windows.filter("is_verbatim")
        .groupBy("hash")
        .agg(F.count_distinct("text_hash").alias("sharers"))
    )
    windows_with_frequency = lookup_join(
        windows.drop("fillers"), item_frequencies, ["hash"]
    )
    token_positions = windows_with_frequency.select(
        *_WINDOW_KEY, "sharers", F.explode(_covered_positions()).alias("token")
    )
    item_frequency = F.col("commonness")
    by_item = Window.partitionBy(*DOC_KEY)
    item_specific_tokens = (
        token_positions.repartition(*DOC_KEY)
        .withColumn(
            "commonness", F.max("sharers").over(Window.partitionBy(*DOC_KEY, "token"))
        )
        .withColumn(
            "limit",
            F.greatest(
                F.min(item_frequency).over(by_item), F.lit(rules.max_sharing_items)
            ),
        )
        .filter(item_frequency <= F.col("limit"))
    )
    distinctive_windows = materialize(
        windows.join(
            item_specific_tokens.groupBy(*_WINDOW_KEY).agg(
                F.collect_list("token").alias("own")
            ),
            _WINDOW_KEY,
        )
    )
    token_counts = (
        distinctive_windows.filter("is_verbatim")
        .withColumn("token", F.explode(_covered_positions()))
        .groupBy(*DOC_KEY)
        .agg(
            _count_distinct(F.when(_is_item_specific_token(), F.col("token"))).alias(
                "own_tokens"
            ),
            _count_distinct("token").alias("telling_tokens"),
        )
    )
    return lookup_join(distinctive_windows, token_counts, DOC_KEY)


def _matching_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join item windows to matching document windows, adding ``DOC_KEY``, ``found_at`` and ``found_fillers``."""
    item_windows, metrics = materialize_with_metrics(
        item_windows, kinds=F.collect_set(F.struct("is_verbatim", F.size("fillers")))
    )
    window_types = sorted(map(tuple, metrics["kinds"]))
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows)
    )

    def extract_candidate_windows(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            variants = dict(_token_variants(block))
            for is_verbatim, width in window_types:
                hashes = window_hashes(variants[is_verbatim].symbols, width)
                yield _build_window_batch(
                    block,
                    variants[is_verbatim],
                    is_verbatim,
                    width,
                    hashes,
                    _probe_bloom_filter(bloom_filter.value, hashes),
                )

    candidate_windows = map_batches(
        docs, extract_candidate_windows, _WINDOW_SCHEMA
    ).drop("tokens_per_word", "end")
    candidate_windows = candidate_windows.withColumnsRenamed(
        {"position": "found_at", "fillers": "found_fillers"}
    )
    item_windows = item_windows.withColumnsRenamed(
        {"doc_id": "item_id", "text_hash": "item_hash"}
    )
    return lookup_join(
        candidate_windows, item_windows, ["hash", "is_verbatim"], "inner"
    )


def _score_occurrences(matches: DataFrame, rules: LeakRules) -> DataFrame:
    """Group matches that imply a similar item start position into occurrences, and score each one."""
    pair_key = [*DOC_KEY, "item_id", "item_hash"]
    by_start = Window.partitionBy(*pair_key).orderBy("start")
    substitutions = F.zip_with(
        "fillers",
        "found_fillers",
        lambda old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    occurrence_tokens = (
        matches.withColumn(
            "fillings",
            F.filter(
                substitutions,
                lambda substitution: substitution.old.slot > SlotType.PRONOUN.value,
            ),
        )
        .drop("fillers", "found_fillers")
        .repartition(*DOC_KEY, "item_id")
        .withColumn("start", F.col("found_at") - F.col("position"))
        .withColumn(
            "is_apart",
            F.col("start") - F.lag("start").over(by_start) > rules.window_tokens // 2,
        )
        .withColumn("occurrence", F.count_if("is_apart").over(by_start))
        .withColumn("token", F.explode(_covered_positions()))
    )
    token = F.col("token")
    item_specific_token = F.when(_is_item_specific_token(), F.col("token"))
    coverage = F.least(
        _count_distinct(item_specific_token) / F.col("own_tokens"),
        _count_distinct(token) / F.col("telling_tokens"),
    )
    window_substitutions = F.when(token == F.col("position"), F.col("fillings"))
    scored_occurrences = occurrence_tokens.groupBy(
        *pair_key, "own_tokens", "telling_tokens", "tokens_per_word", "occurrence"
    ).agg(
        F.min("found_at").alias("first_token"),
        coverage.alias("coverage"),
        _count_distinct(F.when(F.col("is_verbatim"), item_specific_token))
        .cast("long")
        .alias("verbatim_tokens"),
        F.array_distinct(F.flatten(F.collect_set(window_substitutions))).alias(
            "fillings"
        ),
    )
    name_substitutions = F.filter(
        "fillings", lambda substitution: substitution.old.slot == SlotType.NAME.value
    )
    changed_slots = F.filter(
        "fillings", lambda substitution: substitution.old.head != substitution.new.head
    )
    return scored_occurrences.withColumns(
        {
            "is_consistent": _has_consistent_mapping(F.col("fillings"), "old", "new")
            & _has_consistent_mapping(name_substitutions, "new", "old"),
            "changed_slots": F.size(F.array_distinct(changed_slots.old.head)).cast(
                "long"
            ),
        }
    )


def _has_consistent_mapping(
    substitutions: Column, source_field: str, target_field: str
) -> Column:
    """Check that each ``value`` in ``source_field`` maps to exactly one ``head`` in ``target_field``."""
    pairs = F.transform(
        substitutions,
        lambda substitution: F.struct(
            substitution[source_field].value, substitution[target_field].head
        ),
    )
    return F.size(F.array_distinct(pairs)) == F.size(
        F.array_distinct(substitutions[source_field].value)
    )


def _covered_positions() -> Column:
    return F.sequence("position", F.col("end") - 1)


def _is_item_specific_token() -> Column:
    return F.array_contains("own", F.col("token"))


def _count_distinct(column: Column | str) -> Column:
    return F.size(F.collect_set(column))


def _token_variants(block: pa.RecordBatch) -> Iterable[tuple[bool, Tokens]]:
    tokens = tokenize(block["text"])
    return (True, tokens), (False, to_template(tokens))


def _build_window_batch(
    block: pa.RecordBatch,
    tokens: Tokens,
    is_verbatim: bool,
    width: int,
    hashes: np.ndarray,
    starts: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch of the windows at ``starts`` that lie within one text. Positions index the original tokens."""
    row_indexes = np.searchsorted(tokens.bounds, starts, side="right") - 1
    within_text = starts + width <= tokens.bounds[row_indexes + 1]
    starts, row_indexes = starts[within_text], row_indexes[within_text]
    token_indexes = (starts[:, None] + np.arange(width)).ravel()
    text_start = tokens.places[tokens.bounds[row_indexes]]
    # A verbatim match has the item's original values, so it needs no slot consistency check.
    slots = tokens.slots[token_indexes] * np.int8(not is_verbatim)
    fillers = {
        "slot": slots,
        "value": tokens.values[token_indexes].view(np.int64),
        "head": tokens.heads[token_indexes].view(np.int64),
    }
    return pa.record_batch(
        {
            **{name: block[name].take(row_indexes) for name in DOC_KEY},
            "tokens_per_word": tokens.per_word[row_indexes],
            "hash": hashes[starts].view(np.int64),
            "position": tokens.places[starts] - text_start,
            "end": tokens.places[starts + width] - text_start,
            "is_verbatim": np.full(len(starts), is_verbatim),
            "fillers": pa.ListArray.from_arrays(
                width * np.arange(len(starts) + 1),
                pa.record_batch(fillers).to_struct_array(),
            ),
        }
    )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    bit_indexes = F.array(
        *(
            F.shiftrightunsigned("hash", shift).bitwiseAND(2**_BLOOM_INDEX_BITS - 1)
            for shift in _BLOOM_PROBE_SHIFTS
        )
    )
    bitset_words = (
        windows.select(F.explode(bit_indexes).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(2**_BLOOM_INDEX_BITS // 64, "<i8")
    bitset[bitset_words["word"].to_numpy()] = bitset_words["bits"].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indexes of the hashes that may be in the Bloom filter."""
    candidate_indexes = np.arange(len(hashes))
    for shift in _BLOOM_PROBE_SHIFTS:
        bit_indexes = (hashes.view(np.int64) >> shift) & (2**_BLOOM_INDEX_BITS - 1)
        hits = np.flatnonzero(
            bitset[bit_indexes >> 3] >> (bit_indexes.astype(np.uint8) & 7) & 1
        )
        candidate_indexes = candidate_indexes[hits]
        hashes = hashes[hits]
    return candidate_indexes
