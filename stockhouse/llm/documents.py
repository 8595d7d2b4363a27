"""Taking documents apart for analysis, and bringing findings back to their rows. Built-in functions only."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The columns that identify a document in intermediate tables.
DOC_KEY = ["doc_id", "text_hash"]

# Size of the filter over document ids, in 64-bit words. It bounds what is broadcast.
_BLOOM_FILTER_WORDS = 2**19

ColumnsFromFinding = Callable[[Column], dict[str, Column]]


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """The stretches of a text between ASCII white space."""
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def ascii_lower(text: Column) -> Column:
    """The text with A to Z, and no other letters, in lower case."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, even if the body uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def remove_lines(text: Column, numbers: Column, line_break: str = "\n") -> Column:
    """The text without the lines of these numbers, counted from 0 at the pattern ``line_break``."""

    def rejoined(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    return bind(F.split(text, line_break), rejoined)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A column name that clashes with none of the rows' own."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def select_keyed_text(docs: DataFrame, *others: Column) -> DataFrame:
    """The ``KEY`` and non-null ``text`` of every row that has an id."""
    return docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
        *others,
    )


def split_by_ids(docs: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``doc_id`` may be in ``wanted``, and those whose id is certainly not.

    No text is shuffled: a Bloom filter of fixed size is broadcast. With very many wanted ids it
    fills up, and more rows merely go on to the exact join that must follow.
    """
    hashed = F.xxhash64(F.col("doc_id").cast("long"))
    word = F.pmod(F.shiftright(hashed, 6), F.lit(_BLOOM_FILTER_WORDS))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(hashed, F.lit(64)).cast("int")
    )
    index = unique_column_name(docs, "filter_word")
    bits = unique_column_name(docs, "filter_bits")
    words = wanted.groupBy(word.alias(index)).agg(F.bit_or(bit).alias(bits))
    probed = docs.join(F.broadcast(words), word == F.col(index), "left")
    passes = F.isnotnull("doc_id") & (F.coalesce(bits, F.lit(0)).bitwiseAND(bit) != 0)
    return probed.filter(passes).drop(index, bits), probed.filter(~passes).drop(
        index, bits
    )


def fetch_documents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The stored rows of ``wanted`` with the ``KEY`` and ``text`` of the documents that they name."""
    return select_keyed_text(split_by_ids(docs, wanted)[0]).join(
        wanted, [name for name in DOC_KEY if name in wanted.columns]
    )


def exclude_documents(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows whose ``KEY`` is not in the stored table ``unwanted``. Most of them are not shuffled."""
    found = unique_column_name(docs, "unwanted")
    marked = annotate_documents_sparse(
        docs,
        unwanted.select(*DOC_KEY).distinct(),
        lambda finding: {found: finding.isNotNull()},
    )
    return marked.filter(~F.col(found)).drop(found)


def annotate_documents(
    docs: DataFrame, findings: DataFrame, columns: ColumnsFromFinding
) -> DataFrame:
    """Set ``columns(finding)`` on every row. ``findings`` has one row per ``KEY`` at most; a missing one is null."""
    finding = unique_column_name(docs, "finding")
    text_hash = unique_column_name(docs, "text_hash")
    same = (F.col("doc_id") == F.col(finding).doc_id) & (
        F.col(text_hash) == F.col(finding).text_hash
    )
    hashed = docs.withColumn(text_hash, F.xxhash64(text_or_empty()))
    joined = hashed.join(findings.select(F.struct("*").alias(finding)), same, "left")
    return joined.withColumns(columns(F.col(finding))).drop(finding, text_hash)


def annotate_documents_sparse(
    docs: DataFrame, findings: DataFrame, columns: ColumnsFromFinding
) -> DataFrame:
    """``annotated`` for stored findings about a minority of the documents: the others are not shuffled."""
    affected, others = split_by_ids(docs, findings)
    untouched = others.withColumns(columns(F.lit(None).cast(findings.schema)))
    return annotate_documents(affected, findings, columns).union(untouched)
