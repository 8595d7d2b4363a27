"""Measure what each filter removes from a corpus under every possible filter order.

A filter's verdict on a document is independent of the order, so a single pass is enough: count the
documents in each group (``part``) by their combination of verdicts. The counts form a contingency
tensor with one pass/fail axis per filter. Each step's metrics are computed by contracting that tensor
with one selector per axis, which picks the passing rows, the failing rows or all rows.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse.functions.columns import alias_columns, with_columns_evaluated_once
from stockhouse.llm.documents import text_or_empty, split_words
from stockhouse.operators.joins import lookup_join
from stockhouse.session import add_package_to_worker_path
from stockhouse.sources.scratch import materialize

# Maps the letter that identifies each filter in an order to its verdict column from ``evaluate_filters``.
TEXT_FILTERS = {
    "A": "too_short",
    "B": "repetitive",
    "C": "shouting",
    "D": "has_symbols",
    "E": "is_copy",
}
LABEL_LOSSES = {"good_lost": "is_good", "toxic_lost": "is_toxic"}

# Each group outputs one row per step of every permutation, so more filters would produce millions of rows.
MAX_FILTERS = 8

_PASS, _FAIL, _ALL = range(3)
_SELECTORS = np.array([[1, 0], [0, 1], [1, 1]], np.int64)
_STEP_COLUMNS = {"part": "string", "filter_order": "string", "step": "int"}
_COUNT_COLUMNS = ["kept", "removed", "redundant", "unique_fails"]


def evaluate_filters(
    docs: DataFrame,
    labels: DataFrame,
    group_col: str = "lang",
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_uppercase_percent: int = 3,
    symbol_pattern: str = "[#$%&*|]",
) -> DataFrame:
    """Return each row's ``doc_id``, ``part``, ``TEXT_FILTERS`` failure flags, ``is_good`` and ``is_toxic``.

    Words are split on ASCII whitespace and are case-sensitive. Null text is treated as empty. A row is a
    duplicate if a smaller id anywhere in the table has the same text, so repeating a row does not flag it,
    and rows with a null id are never flagged. A label is true if it is 1 in any of the document's rows in
    ``labels (doc_id, quality, toxic)``. Each text is read once, in full, and only its digest is shuffled.
    Other columns are ignored.
    """
    text, words = F.col("text"), F.col("words")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col(group_col).alias("part"),
        text_or_empty().alias("text"),
    )
    n_words = F.size(words).cast("long")
    n_uppercase = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    verdicts = {
        "too_short": n_words < min_words,
        "repetitive": 100 * F.size(F.array_distinct(words)).cast("long")
        < min_distinct_percent * n_words,
        "shouting": 100 * n_uppercase
        > max_uppercase_percent * F.length(text).cast("long"),
        "has_symbols": text.rlike(symbol_pattern),
    }
    tokenized = with_columns_evaluated_once(texts, {"words": split_words(text)})
    evaluated = materialize(
        tokenized.select(
            "doc_id",
            "part",
            *alias_columns(verdicts),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    )

    id_bounds = evaluated.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_digests = materialize(id_bounds.filter("first < last").drop("last"))
    doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("is_good"),
        F.bool_or(F.col("toxic") == 1).alias("is_toxic"),
    )
    joined = lookup_join(
        lookup_join(evaluated, duplicate_digests, ["digest"]), doc_labels, ["doc_id"]
    )
    flags = {
        "is_copy": F.col("doc_id") > F.col("first"),
        "is_good": F.col("is_good"),
        "is_toxic": F.col("is_toxic"),
    }
    return joined.select(
        "doc_id",
        "part",
        *verdicts,
        *(_is_true(flag).alias(name) for name, flag in flags.items()),
    )


def audit_filter_orders(
    verdicts: DataFrame,
    filters: Mapping[str, str] = TEXT_FILTERS,
    losses: Mapping[str, str] = LABEL_LOSSES,
    group_col: str = "part",
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and one-based ``step``, with the step's ``filter`` and metrics.

    ``filters`` maps each filter name to the boolean column that flags its failing rows. ``filter_order`` is
    those names joined by ``separator``. Metrics are row counts within the group:

    - ``kept`` and ``removed``: rows remaining after the step, and rows it removes;
    - ``redundant``: rows that fail this filter but were removed by an earlier step;
    - ``unique_fails``: rows that fail only this filter;
    - each key of ``losses``: rows removed by the step for which the mapped column is true;
    - ``shapley``: rows removed by this filter, summed over all orders. Divide by the number of orders to get
      the filter's Shapley value, its share of all removed rows.

    A null verdict counts as a pass and a null group key becomes an empty string. Duplicate rows are counted.
    Steps that remove nothing are reported with zeros, and empty input gives an empty result. Other columns
    are ignored.
    """
    filter_names = list(filters)
    metric_cols = [*_COUNT_COLUMNS, *losses, "shapley"]
    if not 1 <= len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"give from 1 to {MAX_FILTERS} filters")
    if (
        len({*_STEP_COLUMNS, *metric_cols, "filter"})
        < len(_STEP_COLUMNS) + len(metric_cols) + 1
    ):
        raise ValueError("a loss is named like another result column")
    loss_names = list(losses)

    def audit_group(cells: pa.Table) -> pa.Table:
        tensor = np.zeros((2 ** len(filter_names), 1 + len(loss_names)), np.int64)
        tensor[cells["cell"].to_numpy()] = cells["counts"].to_pylist()
        steps = _compute_step_metrics(
            tensor.reshape(*[2] * len(filter_names), -1),
            filter_names,
            loss_names,
            separator,
        )
        return steps.add_column(0, "part", pa.repeat(cells["part"][0], len(steps)))

    add_package_to_worker_path(verdicts.sparkSession)
    column_types = (
        _STEP_COLUMNS | dict.fromkeys(metric_cols, "long") | {"filter": "string"}
    )
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
    cells = contingency_cells(
        verdicts, list(filters.values()), list(losses.values()), group_col
    )
    return cells.groupBy("part").applyInArrow(audit_group, schema)


def contingency_cells(
    verdicts: DataFrame,
    verdict_cols: Sequence[str],
    label_cols: Sequence[str],
    group_col: str,
) -> DataFrame:
    """Aggregate ``counts`` per ``part`` and ``cell``: the total row count, followed by the count for each label.

    ``cell`` is a bitmask of the verdicts, with the first filter as the most significant bit. Map-side
    aggregation means each task shuffles one row per cell of a group, regardless of the group's size.
    """
    cell = sum(
        _is_true(F.col(name)).cast("int") * 2**bit
        for bit, name in enumerate(reversed(verdict_cols))
    )
    counts = F.array(F.count("*"), *(F.count_if(name) for name in label_cols))
    return verdicts.groupBy(
        text_or_empty(group_col).alias("part"), cell.alias("cell")
    ).agg(counts.alias("counts"))


def _compute_step_metrics(
    tensor: np.ndarray, filter_names: list[str], loss_names: list[str], separator: str
) -> pa.Table:
    """Compute one group's metrics for every step of every filter order.

    ``tensor`` has one axis per filter, plus a final axis for the total and per-label counts.
    """
    axes = np.arange(len(filter_names))
    orders = np.array(list(permutations(axes)))
    filter_indices = orders.ravel()
    step = np.tile(axes, len(orders))
    filter_positions = np.repeat(np.argsort(orders), len(axes), axis=0)
    is_current = filter_positions == step[:, None]
    is_earlier = filter_positions < step[:, None]

    def count_rows(earlier: int, current: int, later: int) -> np.ndarray:
        selectors = _SELECTORS[
            np.select([is_earlier, is_current], [earlier, current], later)
        ]
        count_axis, step_axis = len(axes), len(axes) + 1
        operands = (
            operand
            for axis in axes.tolist()
            for operand in (selectors[:, axis], [step_axis, axis])
        )
        return np.einsum(
            tensor, [*axes.tolist(), count_axis], *operands, [count_axis, step_axis]
        )

    removed, *loss_counts = count_rows(_PASS, _FAIL, _ALL)
    return pa.table(
        {
            "filter_order": [
                separator.join(filter_names[axis] for axis in order)
                for order in orders
                for _ in order
            ],
            "step": (step + 1).astype(np.int32),
            "kept": count_rows(_PASS, _PASS, _ALL)[0],
            "removed": removed,
            "redundant": count_rows(_ALL, _FAIL, _ALL)[0] - removed,
            "unique_fails": count_rows(_PASS, _FAIL, _PASS)[0],
            **dict(zip(loss_names, loss_counts)),
            "shapley": np.einsum("s,sf->f", removed, is_current.astype(np.int64))[
                filter_indices
            ],
            "filter": [filter_names[axis] for axis in filter_indices],
        }
    )


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)
