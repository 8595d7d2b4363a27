"""Normalization and tokenization of names and search text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE_SPACE = r" \t\r\n"


def or_default(value: Column, default: str) -> Column:
    """Cast the value to a string, falling back to ``default`` if it is null."""
    return F.coalesce(value.cast("string"), F.lit(default))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def lower_and_trim(text: Column) -> Column:
    """Lowercase the text and trim spaces, returning null if the result is empty."""
    return F.lower(null_if_empty(F.trim(text)))


def normalize_text(text: Column) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), f"[{_WHITE_SPACE}]+", " "))


def search_text(name: Column, brand: Column, category: Column) -> Column:
    """Concatenate and lowercase the name, brand and category. The result is null only if the name is null."""
    space = F.lit(" ")
    return F.lower(
        F.concat(name, space, or_default(brand, ""), space, or_default(category, ""))
    )


def terms(text: Column) -> Column:
    """Tokenize the text on whitespace, keeping duplicates."""
    return F.regexp_extract_all(text, F.lit(f"[^{_WHITE_SPACE}]+"), 0)


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams (substrings of three code points)."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))
