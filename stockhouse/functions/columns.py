"""Small helpers for column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select``, ``agg`` or ``observe``."""
    return [column.alias(name) for name, column in columns.items()]


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check that all of the named columns are non-null."""
    return reduce(and_, map(F.isnotnull, column_names), F.lit(True))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace columns like ``withColumns``, evaluating each expression once per row.

    A one-row generator stops the optimizer from inlining expensive expressions into later filters and joins.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(
        *passthrough_columns,
        F.inline_outer(F.array(F.struct(*columns.values()))).alias(*columns)
    )
