"""Tests that validate sketch estimates against exact results and model predictions against holdout data."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockhouse.functions.times import moment
from stockhouse.models import categories, demand, segments
from stockhouse.plans.dates import LAST_WEEK
from stockhouse.plans.estimates import queries
from stockhouse.sources.warehouse import read_table
from tests.support import (
    day,
    connect_duckdb,
    make_df,
    collect_multiset,
    run_reference_query,
)

WEEK = timedelta(days=7)
INVENTORY_KEYS = ["product_id", "warehouse_id"]
FROM_CDC_WITH_KEYS = (
    "FROM brz_inventory_cdc WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL"
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def _load_changes(data_dir: str) -> pd.DataFrame:
    return run_reference_query("changes", data_dir).to_pandas().sort_values("step")


def test_approx_active_products_within_tolerance(spark, folder):
    exact_counts = connect_duckdb(folder).sql(
        "SELECT warehouse_id, date_trunc('week', changed_at)::DATE AS week, count(*), count(DISTINCT product_id) "
        f"{FROM_CDC_WITH_KEYS} GROUP BY CUBE (warehouse_id, week)"
    )
    expected = {
        (warehouse, week, n_rows): n_products
        for warehouse, week, n_rows, n_products in exact_counts.fetchall()
    }
    actual = queries.approx_active_products(spark, folder).collect()
    assert Counter(row[1:4] for row in actual) == Counter(list(expected))
    scopes = {
        (True, True): "detail",
        (True, False): "warehouse",
        (False, True): "week",
        (False, False): "total",
    }
    for row in actual:
        assert (
            row.scope
            == scopes[row.warehouse_id is not None, row.week_start is not None]
        )
        assert row.products == pytest.approx(expected[row[1:4]], rel=0.05, abs=2)


def test_approx_stock_quantiles_within_tolerance(spark, folder):
    levels_by_warehouse = defaultdict(list)
    distinct_changes = connect_duckdb(folder).sql(
        "SELECT DISTINCT cdc_id, warehouse_id, new_stock_level FROM brz_inventory_cdc"
    )
    for _, warehouse, level in (
        row for row in distinct_changes.fetchall() if None not in row
    ):
        levels_by_warehouse[warehouse].append(level)
    actual = queries.approx_stock_quantiles(spark, folder).collect()
    assert len(actual) == len(levels_by_warehouse)
    for row in actual:
        levels = np.array(levels_by_warehouse[row.warehouse_id])
        assert row[1:5] == (
            len(levels),
            (levels < 10).sum(),
            levels.min(),
            levels.max(),
        )
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), row[5:], strict=True):
            assert estimate in levels
            assert (
                (levels < estimate).mean() - 0.005
                <= quantile
                <= (levels <= estimate).mean() + 0.005
            )


def test_approx_busiest_products_finds_heavy_hitters(spark, folder):
    exact_counts = Counter(
        connect_duckdb(folder)
        .sql(f"SELECT warehouse_id, product_id {FROM_CDC_WITH_KEYS}")
        .fetchall()
    )
    warehouse_totals = Counter(warehouse for warehouse, _ in exact_counts.elements())
    actual = {
        row[:2]: row for row in queries.approx_busiest_products(spark, folder).collect()
    }
    assert {
        key
        for key, n_rows in exact_counts.items()
        if n_rows >= 0.01 * warehouse_totals[key[0]]
    } <= set(actual)
    for key, row in actual.items():
        assert row.warehouse_rows == warehouse_totals[row.warehouse_id]
        assert (
            abs(row.estimated_rows - exact_counts[key])
            <= 0.005 * row.warehouse_rows
            <= exact_counts[key]
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_category_model_beats_majority_class_baseline(spark, data_root, scale):
    predictions = (
        queries.predict_product_category(spark, str(data_root / scale))
        .toArrow()
        .to_pandas()
    )
    train, test = (
        predictions[predictions.split == split] for split in ("train", "test")
    )
    assert (
        set(predictions.predicted_category) <= set(train.category)
        and predictions.confidence.between(0, 1).all()
    )
    assert (test.predicted_category == test.category).mean() >= (
        test.category == train.category.mode()[0]
    ).mean() + 0.25


@pytest.mark.parametrize(
    ("category", "predicted"), [(None, (None, None)), ("Office", ("Office", 1.0))]
)
def test_category_model_handles_minimal_training_data(spark, category, predicted):
    rows = [
        (1, "A", None, category, None, -4, day(1), None, True),
        (5, "B", "Pot", "Kitchen", None, 0, day(1), None, True),
    ]
    predictions_df = categories.predict_categories(
        make_df(spark, "dim_products_history", rows)
    )
    assert collect_multiset(predictions_df, "predicted_category", "confidence") == {
        predicted: 2
    }


def test_forecast_beats_naive_last_week_baseline(spark, folder):
    changes = _load_changes(folder)
    forecasts = (
        queries.forecast_product_outflow(spark, folder)
        .toArrow()
        .to_pandas()
        .set_index("product_id")
    )
    assert sorted(forecasts.index) == sorted(
        set(changes[changes.changed_at < LAST_WEEK].product_id)
    )
    for column, start in (
        ("last_week_units", LAST_WEEK - WEEK),
        ("actual_units", LAST_WEEK),
    ):
        units = (
            changes[changes.changed_at.between(start, start + WEEK, "left")]
            .groupby("product_id")
            .outflow.sum()
        )
        assert (forecasts[column] == units.reindex(forecasts.index, fill_value=0)).all()
    assert forecasts.forecast_units.between(0, np.inf, "left").all()
    log_mae = (
        np.log1p(forecasts).sub(np.log1p(forecasts.actual_units), axis=0).abs().mean()
    )
    assert len(forecasts) < 500 or log_mae.forecast_units < log_mae.last_week_units


def test_risk_model_ranks_better_than_stock_level_baseline(spark, folder):
    changes = _load_changes(folder)
    predictions = (
        queries.predict_low_stock(spark, folder)
        .toArrow()
        .to_pandas()
        .set_index(INVENTORY_KEYS)
    )
    cutoff_levels = (
        changes[changes.changed_at < LAST_WEEK].groupby(INVENTORY_KEYS)["level"].last()
    )
    min_levels = (
        changes[changes.changed_at.between(LAST_WEEK, LAST_WEEK + WEEK, "left")]
        .groupby(INVENTORY_KEYS)["level"]
        .min()
    )
    assert (
        predictions.stock_level.to_dict()
        == cutoff_levels[cutoff_levels >= 10].to_dict()
    )
    assert (
        predictions.went_low == (min_levels.reindex(predictions.index) < 10)
    ).all() and predictions.risk.between(0, 1).all()
    model_rank, baseline_rank = (
        score.rank()[predictions.went_low].mean()
        for score in (predictions.risk, -predictions.stock_level)
    )
    assert predictions.went_low.sum() < 50 or model_rank > baseline_rank


@pytest.mark.parametrize(
    ("model", "estimate"),
    [(demand.forecast_outflow, "forecast_units"), (demand.low_stock_risk, "risk")],
)
def test_predictions_have_no_leakage_from_after_cutoff(
    spark, data_root, model, estimate
):
    cdc_df = read_table(spark, str(data_root / "sf0.001"), "brz_inventory_cdc")
    with_future, without_future = (
        sorted(row[estimate] for row in model(df, LAST_WEEK).collect())
        for df in (cdc_df, cdc_df.where(F.col("changed_at") < moment(LAST_WEEK)))
    )
    assert with_future == pytest.approx(without_future, rel=1e-6)


def test_models_handle_single_row_cdc_log(spark):
    cdc_df = make_df(spark, "brz_inventory_cdc", [(1, "P", "W", 30, day(2))])
    assert collect_multiset(demand.forecast_outflow(cdc_df, LAST_WEEK)) == {
        ("P", 0, 0, 0.0): 1
    }
    assert collect_multiset(demand.low_stock_risk(cdc_df, LAST_WEEK)) == {
        ("P", "W", 30, False, 0.0): 1
    }
    assert segments.weekday_segments(cdc_df).isEmpty()


def test_segments_converge_and_beat_peak_days_baseline(spark, folder):
    changes = _load_changes(folder)
    counts = pd.crosstab(changes.product_id, changes.changed_at.dt.weekday)
    counts = counts[counts.sum(axis=1) >= 20]
    shares = counts.div(counts.sum(axis=1), axis=0)
    actual = (
        queries.weekday_demand_segments(spark, folder)
        .toArrow()
        .to_pandas()
        .set_index("product_id")
        .sort_index()
    )
    assert actual.changes.to_dict() == counts.sum(axis=1).to_dict() and set(
        actual.segment
    ) <= {0, 1, 2, 3}

    def get_centroid_distances(labels) -> np.ndarray:
        return np.linalg.norm(shares - shares.groupby(labels).transform("mean"), axis=1)

    assert actual.distance.to_numpy() == pytest.approx(
        get_centroid_distances(actual.segment)
    )
    min_distances = np.min(
        [
            np.linalg.norm(shares - centroid, axis=1)
            for centroid in shares.groupby(actual.segment).mean().to_numpy()
        ],
        axis=0,
    )
    assert (actual.distance <= min_distances + 1e-9).mean() >= 0.98
    baseline_labels = counts.T.groupby([0, 0, 1, 1, 2, 3, 3]).sum().idxmax()
    assert (actual.distance**2).sum() <= (
        get_centroid_distances(baseline_labels) ** 2
    ).sum() + 1e-9


def test_forecast_trains_on_full_history(spark):
    def forecast(old_outflow: int) -> float:
        outflows = [old_outflow if week < 6 else 3 + week % 4 for week in range(30)]
        cdc_rows = [
            (week, "P", "W", 10_000 - sum(outflows[: week + 1]), day(1) + week * WEEK)
            for week in range(30)
        ]
        return (
            demand.forecast_outflow(
                make_df(spark, "brz_inventory_cdc", cdc_rows), day(1) + 30 * WEEK, 2
            )
            .first()
            .forecast_units
        )

    assert forecast(3) != pytest.approx(forecast(900))


def test_category_model_rejects_too_many_categories_for_hash_width(spark):
    products_df = make_df(
        spark,
        "dim_products_history",
        [(n, str(n), "Pen", str(n), None, 1, day(1), None, True) for n in (1, 2)],
    )
    with pytest.raises(ValueError, match="2 categories"):
        categories.predict_categories(products_df, hash_width=64, max_weights=100)
