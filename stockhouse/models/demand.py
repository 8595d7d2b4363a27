"""Forecast stock outflow and low-stock risk for the week following a cut-off.

Weeks are numbered backwards: week 0 is the seven days from the cut-off and week 1 the seven before it.
Features for week ``n`` use only data from earlier weeks. Models are trained on all past weeks and
applied to week 0, so the outcome being predicted never leaks into training.
"""

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockhouse import change_log
from stockhouse.change_log import LEVEL
from stockhouse.functions.columns import alias_columns
from stockhouse.functions.times import moment, whole_units_between
from stockhouse.operators.timeline import following
from stockhouse.schemas import LOW_STOCK_THRESHOLD, INVENTORY_KEYS
from stockhouse.sources.scratch import materialize_with_metrics

# Default number of preceding weeks used to build an example's features.
LOOKBACK_WEEKS = 8

_WEEK = timedelta(days=7)
_IRLS_ITERATIONS = 3
_MIN_RESIDUAL = 0.05


def _weekly_changes(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the changes with their ``week`` number and a ``closes_week`` flag on each key's last change of a week."""
    _, changes = change_log.build_change_timeline(
        change_log.before(log, cutoff + _WEEK),
        next_change=following(F.col("changed_at")),
    )
    horizon_end = moment(cutoff + _WEEK - timedelta(microseconds=1))
    week, next_week = (
        whole_units_between(F.col(name), horizon_end, _WEEK)
        for name in ("changed_at", "next_change")
    )
    return changes.withColumns(
        {"week": week, "closes_week": ~week.eqNullSafe(next_week)}
    )


def _build_examples(
    changes: DataFrame, keys: list[str], lookback_weeks: int, /, **aggregates: Column
) -> DataFrame:
    """Build one row per key and ``week`` after the key's first week, including weeks with no changes.

    ``weeks`` holds the aggregates for that week and for each lookback week. ``last_active`` holds those
    of the most recent earlier week with a change, even if it is outside the lookback window.
    """
    if lookback_weeks < 1:
        raise ValueError("features need at least one week")
    window = Window.partitionBy(*keys).orderBy(F.desc("week"))
    week = F.col("week")
    weekly = changes.groupBy(*keys, "week").agg(
        F.struct(*alias_columns(aggregates)).alias("figures")
    )
    spans = weekly.withColumn("until", F.lead(week + 1, default=0).over(window))
    gap_filled = spans.select(
        *keys, "figures", F.posexplode(F.sequence(week, "until")).alias("idle", "week")
    )
    week_metrics = F.when(F.col("idle") == 0, F.col("figures"))
    examples = gap_filled.withColumns(
        {
            "weeks": F.array(
                week_metrics,
                *(
                    F.lag(week_metrics, lag).over(window)
                    for lag in range(1, lookback_weeks + 1)
                ),
            ),
            "last_active": F.last(week_metrics, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    return examples.filter(F.isnotnull("last_active"))


def _lagged_metric(name: str, lag_weeks: int) -> Column:
    return F.col("weeks")[lag_weeks][name]


def _recent_log_units(lookback_weeks: int) -> list[Column]:
    return [
        F.log1p(F.coalesce(_lagged_metric("units", lag), F.lit(0)))
        for lag in range(1, lookback_weeks + 1)
    ]


def _fit_linear_model(family: str, examples: DataFrame, weight: Column) -> Column:
    """Fit a GLM of ``label`` on the ``features`` array and return its linear predictor as a column expression."""
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=0.001, tol=1e-3
    )
    model = estimator.fit(
        examples.withColumns(
            {"features": array_to_vector(F.col("features")), "weight": weight}
        )
    )
    coefficients = model.coefficients.toArray().tolist()
    return sum(
        (F.col("features")[index] * coef for index, coef in enumerate(coefficients)),
        F.lit(model.intercept),
    )


def _fit_median_regression(examples: DataFrame) -> Column:
    """Fit a least absolute deviations regression using iteratively reweighted least squares (IRLS)."""
    weight = F.lit(1.0)
    for _ in range(_IRLS_ITERATIONS):
        prediction = _fit_linear_model("gaussian", examples, weight)
        weight = 1 / F.greatest(
            F.abs(F.col("label") - prediction), F.lit(_MIN_RESIDUAL)
        )
    return prediction


def forecast_outflow(
    log: DataFrame, cutoff: datetime, lookback_weeks: int = LOOKBACK_WEEKS
) -> DataFrame:
    """Return each product's forecast and actual outflow for the week from ``cutoff``, plus the prior week's outflow.

    The model is linear on the log scale. Its features are the outflows of the last two weeks and those of
    the last ``lookback_weeks`` sorted by value, which lets it discount inactive weeks and mistyped stock levels.
    """
    lag_features = _recent_log_units(lookback_weeks)
    weekly = _build_examples(
        _weekly_changes(log, cutoff),
        ["product_id"],
        lookback_weeks,
        units=F.sum(change_log.outflow()),
    )
    actual = F.coalesce(_lagged_metric("units", 0), F.lit(0))
    is_training = F.col("week") > 0
    examples, metrics = materialize_with_metrics(
        weekly.select(
            "product_id",
            "week",
            F.coalesce(_lagged_metric("units", 1), F.lit(0)).alias("last_week_units"),
            actual.alias("actual_units"),
            F.log1p(actual).alias("label"),
            F.concat(
                F.array(*lag_features[:2]), F.sort_array(F.array(*lag_features))
            ).alias("features"),
        ),
        spread=F.var_pop(F.when(is_training, F.col("label"))),
    )
    to_score = examples.filter(~is_training)
    forecast = F.col("last_week_units").cast("double")
    if metrics["spread"]:
        forecast = F.expm1(
            F.greatest(_fit_median_regression(examples.filter(is_training)), F.lit(0.0))
        )
    return to_score.select(
        "product_id",
        "last_week_units",
        "actual_units",
        forecast.alias("forecast_units"),
    )


def forecast_errors(forecasts: DataFrame) -> dict:
    """Return the mean absolute log error of the forecast and of a naive baseline that repeats the prior week."""

    def mean_abs_log_error(column: str) -> Column:
        return F.avg(F.abs(F.log1p(column) - F.log1p("actual_units")))

    return (
        forecasts.agg(
            mean_abs_log_error("forecast_units").alias("model"),
            mean_abs_log_error("last_week_units").alias("baseline"),
        )
        .first()
        .asDict()
    )


def low_stock_risk(
    log: DataFrame,
    cutoff: datetime,
    threshold: int = LOW_STOCK_THRESHOLD,
    lookback_weeks: int = LOOKBACK_WEEKS,
) -> DataFrame:
    """Estimate the probability of low stock within a week for each inventory key that is not low at ``cutoff``.

    The model uses the key's stock level along with its demand and shortages over the last ``lookback_weeks``.
    """
    examples = _build_examples(
        _weekly_changes(log, cutoff),
        INVENTORY_KEYS,
        lookback_weeks,
        units=F.sum(change_log.outflow()),
        changes=F.count_if("is_first_copy"),
        lowest=F.min(LEVEL),
        closing=F.max(F.when(F.col("closes_week"), F.col(LEVEL))),
    )
    lags = range(1, lookback_weeks + 1)
    stock_level = F.col("last_active.closing")
    low_stock_weeks = sum(
        F.when(_lagged_metric("lowest", lag) < threshold, 1).otherwise(0)
        for lag in lags
    )
    with_features = (
        examples.withColumn("stock_level", stock_level)
        .filter(F.col("stock_level") >= threshold)
        .withColumns(
            {
                "went_low": F.coalesce(
                    _lagged_metric("lowest", 0) < threshold, F.lit(False)
                ),
                "margin": F.log1p(F.col("stock_level") - threshold),
                "demand": sum(_recent_log_units(lookback_weeks)) / lookback_weeks,
                "activity": F.log1p(
                    sum(
                        F.coalesce(_lagged_metric("changes", lag), F.lit(0))
                        for lag in lags
                    )
                ),
                "shortages": F.log1p(low_stock_weeks),
                "floor": F.log1p(
                    F.greatest(
                        F.least(
                            "stock_level",
                            *(_lagged_metric("lowest", lag) for lag in lags),
                        ),
                        F.lit(0),
                    )
                ),
            }
        )
    )
    features = F.array(
        "margin",
        "demand",
        "activity",
        "shortages",
        "floor",
        F.col("margin") * F.col("demand"),
    )
    is_training = F.col("week") > 0
    label = F.col("went_low").cast("double")
    examples, metrics = materialize_with_metrics(
        with_features.select(
            *INVENTORY_KEYS,
            "week",
            "stock_level",
            "went_low",
            features.alias("features"),
        ),
        rate=F.avg(F.when(is_training, label)),
    )
    to_score = examples.filter(~is_training)
    risk = F.lit(metrics["rate"] or 0.0)
    if metrics["rate"] not in (None, 0, 1):
        log_odds = _fit_linear_model(
            "binomial",
            examples.filter(is_training).withColumn("label", label),
            F.lit(1.0),
        )
        risk = 1 / (1 + F.exp(-log_odds))
    return to_score.select(
        *INVENTORY_KEYS, "stock_level", "went_low", risk.alias("risk")
    )
