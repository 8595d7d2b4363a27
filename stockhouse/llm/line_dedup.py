"""Deleting later copies of repeated runs of lines, found with a suffix array. Built-in functions only.

1. Lines that occur more than once get ids. A line that occurs once cannot be part of a repeat, so
   it only separates the id sequences.
2. Prefix doubling sorts the suffixes of those sequences.
3. Suffixes that begin with the same run lie side by side, in an interval that the longest common
   prefixes of neighbours mark out. The earliest in an interval is the original, the others copies.
4. Overlapping copies merge into maximal runs, which are cut out of their documents.

Any run of enough words is covered by *tight* runs: the shortest ones of enough words that start, or
that end, at one of its lines. So only intervals of tight runs are needed, and the doubling can stop
at the longest of them without changing the result, however long the whole runs are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockhouse.llm.documents import (
    DOC_KEY,
    select_keyed_text,
    annotate_documents_sparse,
    remove_lines,
)
from stockhouse.llm.suffix_array import (
    assign_ordered_names,
    suffix_ranks,
    with_common_prefixes,
    with_intervals,
)
from stockhouse.operators.joins import lookup_join
from stockhouse.sources.scratch import materialize, materialize_with_metrics

MIN_WORDS = 50

# Breaks before non-blank lines only: blank lines stay or go with the line above them.
_LINE_BREAK = r"\n(?=[^\S\n]*\S)"
_SEED_LINES = 8
_RUNS_SCHEMA = (
    "array<struct<first_line: int, n_lines: int, source_doc_ids: array<long>>>"
)


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Rewrite ``text`` without its ``repeated_runs``, and list them in ``removed_runs``.

    No row is dropped: a document that is all copy is left with an empty text, and a null text stays null.
    """
    found = F.sort_array(
        F.collect_list(F.struct("first_line", "n_lines", "source_doc_ids"))
    ).alias("runs")
    findings = materialize(
        find_repeated_runs(docs, min_words).groupBy(*DOC_KEY).agg(found)
    )

    def rewritten(finding: Column) -> dict[str, Column]:
        lines = F.transform(
            finding.runs,
            lambda run: F.sequence(run.first_line, run.first_line + run.n_lines - 1),
        )
        shortened = remove_lines(F.col("text"), F.flatten(lines), _LINE_BREAK)
        return {
            "text": F.when(finding.isNull(), F.col("text")).otherwise(shortened),
            "removed_runs": F.coalesce(finding.runs, F.array().cast(_RUNS_SCHEMA)),
        }

    return annotate_documents_sparse(docs, findings, rewritten)


def find_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The maximal stretches of copied lines: ``first_line``, ``n_lines`` and the ``source_doc_ids`` of the originals.

    A line is copied if it lies in a run of whole lines, of at least ``min_words`` words together, that
    also starts at an earlier place: in a document with a smaller id, or further up in its own. Lines
    are compared exactly, by 96-bit hash. Blank lines neither count nor break a run, and have no number.
    A repeated row is not a copy of itself. Different texts under one id are ordered by their hash.
    """
    if min_words < 1:
        raise ValueError("a run has at least one word")
    suffixes = _with_minimal_runs(_find_repeated_lines(docs, min_words), min_words)
    suffixes, measured = materialize_with_metrics(suffixes, depth=F.max(F.size("head")))
    ranks = suffix_ranks(suffixes, DOC_KEY, measured["depth"] or 1, _SEED_LINES)
    place = F.struct(*DOC_KEY, "position")
    suffixes = materialize(
        suffixes.join(ranks, [*DOC_KEY, "position"]).filter(F.size("lengths") > 0)
    )

    entries = suffixes.groupBy("rank", "head", "lengths").agg(
        F.min(place).alias("earliest")
    )
    entries = with_common_prefixes(entries).select(
        "rank", "lcp", "earliest", F.explode("lengths").alias("length")
    )
    members = materialize(with_intervals(entries))
    originals = members.groupBy("length", "interval").agg(
        F.min("earliest").alias("original")
    )
    sources = lookup_join(members, originals, ["length", "interval"], "inner").select(
        "rank", "length", "original"
    )
    return _merge_overlapping_runs(
        lookup_join(suffixes, sources, ["rank"], "inner", F.col("original") < place)
    )


def _find_repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """The ``position``, ``symbol`` and ``words`` of the lines that occur twice or more; more words than needed are not counted."""
    line = F.substring_index("line", "\n", 1)
    words = F.least(
        F.size(F.array_remove(F.split("line", r"\s+", min_words + 1), "")),
        F.lit(min_words),
    )
    lines = select_keyed_text(docs).select(
        *DOC_KEY, F.posexplode(F.split("text", _LINE_BREAK)).alias("position", "line")
    )
    lines = materialize(
        lines.select(
            *DOC_KEY,
            "position",
            F.xxhash64(line).alias("high"),
            F.hash(line).alias("low"),
            words.alias("words")
        )
    ).filter("words > 0")
    symbols, _ = assign_ordered_names(
        lines.groupBy("high", "low").count().filter("count > 1").drop("count")
    )
    return lookup_join(lines, symbols, ["high", "low"], "inner").select(
        *DOC_KEY, "position", "words", F.col("name").alias("symbol")
    )


def _with_minimal_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Give each line the ``lengths`` of the tight runs that start there, and the symbols of the longest as ``head``."""
    along = Window.partitionBy(*DOC_KEY).orderBy("position")
    stretch = Window.partitionBy(*DOC_KEY, "stretch")
    counted = (
        lines.repartition(*DOC_KEY)
        .distinct()
        .withColumns(
            {
                "stretch": F.col("position") - F.row_number().over(along),
                "total": F.sum("words").over(along),
            }
        )
    )
    long_enough = counted.withColumn("all_words", F.sum("words").over(stretch)).filter(
        F.col("all_words") >= min_words
    )
    within_reach = stretch.orderBy("total").rangeBetween(0, 2 * min_words)
    seen = long_enough.withColumn(
        "ahead", F.collect_list(F.struct("total", "symbol")).over(within_reach)
    )

    def lines_below(limit: Column) -> Column:
        return F.size(F.filter("ahead", lambda line: line.total < limit))

    shortest = lines_below(F.col("total") - F.col("words") + min_words) + 1
    longest = F.greatest(shortest, lines_below(F.col("total") + min_words))
    lengths = F.when(
        shortest <= F.size("ahead"), F.sequence(shortest, longest)
    ).otherwise(F.array())
    head = F.slice("ahead.symbol", 1, F.coalesce(F.array_max("lengths"), F.lit(0)))
    return seen.withColumn("lengths", lengths).select(
        *DOC_KEY, "position", "symbol", "lengths", head.alias("head")
    )


def _merge_overlapping_runs(copies: DataFrame) -> DataFrame:
    """Merge each document's copied runs where they overlap or touch."""
    order = Window.partitionBy(*DOC_KEY).orderBy("position", "length")
    end = F.col("position") + F.col("length")
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = copies.withColumn("is_apart", F.col("position") > reached)
    numbered = numbered.withColumn("run", F.count_if("is_apart").over(order))
    return (
        numbered.groupBy(*DOC_KEY, "run")
        .agg(
            F.min("position").alias("first_line"),
            (F.max(end) - F.min("position")).alias("n_lines"),
            F.sort_array(F.collect_set("original.doc_id")).alias("source_doc_ids"),
        )
        .drop("run")
    )
