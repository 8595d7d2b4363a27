"""Quality rules: measures of each text, and removal of the lines that a host repeats across its documents.

Built-in functions only. Only hashes of lines are counted, and every grouping aggregates before it
shuffles, so neither a large host nor a ubiquitous line is gathered in one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse.llm.documents import (
    DOC_KEY,
    annotate_documents,
    bind,
    select_keyed_text,
    text_or_empty,
    unique_column_name,
    remove_lines,
)
from stockhouse.operators.joins import lookup_join
from stockhouse.sources.scratch import materialize

_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3
_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


@dataclass(frozen=True)
class QualityRules:
    # A document fails outright with fewer words, or with a greater percentage of them in repeated windows.
    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is boilerplate when it is in more documents of one host than both of these limits allow.
    max_line_documents: int = 5
    max_line_share: float = 0.001
    # However large the host, its share allows a line no more documents than this.
    max_share_documents: int = 100
    # A document that loses lines is depleted when fewer characters, or a smaller share of them, are left.
    min_chars_left: int = 150
    min_share_left: float = 0.3


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Add the ``text_measures``, ``base_failed``, ``clean_text``, ``n_boilerplate_lines`` and the verdict ``kept``.

    ``clean_text`` lacks the host's boilerplate lines, in every document that had them. A document is
    kept unless it fails the base rules or that removal depletes it. Lines are compared in lower case,
    with every number alike and white space collapsed; blank lines never count.

    Rows with a null host count as one host. A repeated row counts once, and a row without an id loses
    no lines. An empty or null text has no words and so fails.
    """
    measures = unique_column_name(docs, "measures")
    # The generator keeps the optimizer from copying the costly expression into each column that uses it.
    measured = docs.withColumn(
        measures, F.explode_outer(F.array(text_measures(text_or_empty())))
    )
    measured = measured.withColumns(
        {name: F.col(measures)[name] for name in _METRIC_COLUMNS}
    ).drop(measures)
    words = F.col("n_words")
    repeats = F.col("n_repeat_words")
    base_failed = (words < rules.min_words) | (
        100 * repeats > rules.max_repeat_percent * words
    )

    def verdict(loss: Column) -> dict[str, Column]:
        left = loss.chars - loss.removed_chars
        depleted = (left < rules.min_chars_left) | (
            left < rules.min_share_left * loss.chars
        )
        return {
            "base_failed": base_failed,
            "clean_text": F.when(loss.isNull(), F.col("text")).otherwise(
                remove_lines(F.col("text"), loss.lines)
            ),
            "n_boilerplate_lines": F.coalesce(F.array_size(loss.lines), F.lit(0)).cast(
                "long"
            ),
            "kept": ~base_failed & (loss.isNull() | ~depleted),
        }

    return annotate_documents(
        measured, _boilerplate_removal_stats(docs, rules, host), verdict
    )


def text_measures(text: Column) -> Column:
    """A struct of counts over the words of a text, which are the stretches between ASCII white space.

    ``word_chars`` counts their code points, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines``
    the non-blank lines that equal an earlier one, and ``n_repeat_words`` the words that lie in any
    three-word window that occurs twice.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    symbols = sum(
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(symbol)))
        for symbol in _SYMBOLS
    )

    def measure(words: Column) -> Column:
        counts = [
            F.size(words),
            F.length(F.concat_ws("", words)),
            symbols,
            bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
            _count_repeated_words(words),
        ]
        return F.struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(_METRIC_COLUMNS, counts)
            )
        )

    return bind(F.array_remove(F.split(text, r"\s"), ""), measure)


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows by hash puts equal ones side by side, so a long text costs n log n and not n²."""

    def window(start: Column) -> Column:
        hashed = F.xxhash64(*(words[start + step] for step in range(_REPEAT_WINDOW)))
        return F.struct(hashed.alias("hash"), start.alias("start"))

    def covered(ordered: Column) -> Column:
        twins = F.filter(
            F.sequence(F.lit(1), F.size(ordered) - 1),
            lambda at: ordered[at].hash == ordered[at - 1].hash,
        )
        in_either = F.transform(
            twins,
            lambda at: F.array(
                *(
                    ordered[at - back].start + step
                    for back in (0, 1)
                    for step in range(_REPEAT_WINDOW)
                )
            ),
        )
        return F.size(F.array_distinct(F.flatten(in_either)))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW), window)
    return F.when(
        F.size(words) > _REPEAT_WINDOW, bind(F.sort_array(windows), covered)
    ).otherwise(0)


def _boilerplate_removal_stats(
    docs: DataFrame, rules: QualityRules, host: str
) -> DataFrame:
    """For each document with boilerplate: those ``lines``, their ``removed_chars`` and its own ``chars``."""
    documents = select_keyed_text(
        docs, F.xxhash64(F.col(host).cast("string")).alias("host")
    )
    normal = F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower("line"), "[0-9]+", "0"), r"\s{2,}|[\t-\r]", " "
        )
    )
    lines = documents.select(
        *DOC_KEY,
        "host",
        F.length("text").alias("chars"),
        F.split("text", "\n").alias("lines")
    ).select(*DOC_KEY, "host", "chars", F.posexplode("lines").alias("line_no", "line"))
    lines = materialize(
        lines.filter(F.col("line").rlike(r"\S")).withColumns(
            {"line_chars": F.length("line") + 1, "line": F.xxhash64(normal)}
        )
    )

    host_sizes = lines.groupBy("host").agg(
        F.count_distinct("doc_id").alias("host_documents")
    )
    spread = lines.groupBy("host", "line").agg(
        F.count_distinct("doc_id").alias("documents")
    )
    frequent = lookup_join(
        spread.filter(F.col("documents") > rules.max_line_documents),
        host_sizes,
        ["host"],
        "inner",
    )
    allowed = F.least(
        rules.max_line_share * F.col("host_documents"), F.lit(rules.max_share_documents)
    )
    boilerplate = frequent.filter(F.col("documents") > allowed)

    removed = lookup_join(
        lines,
        materialize(boilerplate.select("host", "line")),
        ["host", "line"],
        "left_semi",
    )
    lost = removed.groupBy(*DOC_KEY, "chars").agg(
        F.collect_set(F.struct("line_no", "line_chars")).alias("lost")
    )
    removed_chars = F.aggregate(
        "lost.line_chars", F.lit(0).cast("long"), lambda total, chars: total + chars
    )
    return lost.select(
        *DOC_KEY,
        "chars",
        F.col("lost.line_no").alias("lines"),
        removed_chars.alias("removed_chars")
    )
