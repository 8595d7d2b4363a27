"""Strict RFC 4180 cell parsing and type validation.

Spark's CSV reader repairs malformed quoting and parses numbers and timestamps leniently. A delivery
with such records must be rejected, so cells are validated against exact patterns instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that source systems use for null values.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


@dataclass(frozen=True)
class CellType:
    """A column's SQL type, its validation pattern and the error code to report for invalid values."""

    sql_type: str
    pattern: str | None = None
    problem: str | None = None

    def read(self, text: Column) -> Column:
        """Parse the text as this type, returning null if it is missing or invalid."""
        if self.pattern is None:
            return text
        return F.when(text.rlike(rf"\A{self.pattern}\z"), text.try_cast(self.sql_type))


TEXT = CellType("string")
PRICE = CellType("double", r"-?\d{1,15}(\.\d+)?", "number")
COUNT = CellType("bigint", r"-?\d{1,18}", "number")
TIME = CellType("timestamp_ntz", r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "time")


def has_valid_quoting(line: Column) -> Column:
    """Check whether the text is exactly one correctly quoted record."""
    return line.rlike(rf"\A{_RECORD_PATTERN}\z")


def ends_in_quoted_cell(line: Column) -> Column:
    """Check whether the text is a prefix of a well-formed record and ends inside a quoted cell."""
    return line.rlike(rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z')


def split_records(text: Column) -> Column:
    """Split file contents into records, dropping the terminating line feeds.

    A line that does not start a well-formed record is returned as its own record.
    """
    return F.regexp_extract_all(
        text, F.lit(rf"({_RECORD_PATTERN}\r?|[^\n]*+)(?:\n|\z)"), 1
    )


def split_cells(line: Column) -> Column:
    """Split a record into cells, preserving quotes. Return null if the quoting is malformed."""
    is_plain = ~(line.contains('"') | line.contains("\n") | line.contains("\r"))
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    return F.when(is_plain, F.split(line, ",")).when(
        has_valid_quoting(line), quoted_cells
    )


def quote(text: Column) -> Column:
    """Quote the text as a CSV cell, escaping embedded quotes."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape embedded quotes."""
    unescaped = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unescaped).otherwise(cell)


def cell_text(cell: Column, missing_tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Return the unquoted cell text, or null if it is one of ``missing_tokens``."""
    return F.when(
        ~cell.isin(*missing_tokens, *(f'"{token}"' for token in missing_tokens)),
        unquote(cell),
    )
