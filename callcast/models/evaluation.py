"""Forecast evaluation: backtesting, interval coverage and accuracy metrics."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, col, desc, expr, lag, lit

from callcast.functions.clock import DAY_HOURS, HOUR_MS, WEEK_HOURS, utc_date
from callcast.models import additive
from callcast.models.baselines import BASELINE_WEEKS, forecast_weekly_mean
from callcast.operators.panel import Panel


def backtest(panel: Panel, folds: int = 4) -> DataFrame:
    """Compute the MAE and RMSE of three baselines per series and lead day, over the last ``folds`` weeks.

    Each week is forecast from earlier hours only. Returns no rows if the history is too short for all folds.
    """
    hour_window = Window.partitionBy(*panel.keys, "hour_of_day")
    lag_window = hour_window.orderBy("step")
    training_window = hour_window.orderBy(desc("weeks_ago")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    models = {
        "last_week": _mean_of_lags(lag_window, 7, 1),
        "four_weeks": _mean_of_lags(lag_window, 7, BASELINE_WEEKS),
        "hour_of_day": avg("value").over(training_window),
    }
    history = _densify_with_age(panel, folds + BASELINE_WEEKS).selectExpr(
        "*",
        f"pmod(step, {DAY_HOURS}) AS hour_of_day",
        f"age div {WEEK_HOURS} AS weeks_ago",
        f"int(7 - (age % {WEEK_HOURS}) div {DAY_HOURS}) AS lead_day",
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in models)
    return (
        history.withColumns(models)
        .filter(f"weeks_ago < {folds}")
        .selectExpr("*", f"stack({len(models)}, {stack_args}) AS (model, predicted)")
        .groupBy("model", *panel.keys, "lead_day")
        .agg(
            expr("avg(abs(value - predicted)) AS mae"),
            expr("sqrt(avg(pow(value - predicted, 2))) AS rmse"),
        )
    )


def evaluate_interval_coverage(
    panel: Panel, interval_width: float = 0.9, calibration_weeks: int = 4
) -> DataFrame:
    """Calibrate a conformal interval around each series' weekly baseline and measure its coverage in the last week.

    The radius is the quantile of absolute calibration errors that bounds a new error with probability ``interval_width``.
    """
    calibration_hours = calibration_weeks * WEEK_HOURS
    rank = min(math.ceil((calibration_hours + 1) * interval_width), calibration_hours)
    min_weeks = 1 + calibration_weeks + BASELINE_WEEKS
    errors = (
        _densify_with_age(panel, min_weeks)
        .withColumn(
            "error",
            col("value") - _mean_of_lags(panel.in_order, WEEK_HOURS, BASELINE_WEEKS),
        )
        .filter(f"age < {WEEK_HOURS + calibration_hours}")
        .groupBy(*panel.keys)
        .agg(
            expr(
                f"sort_array(collect_list(if(age >= {WEEK_HOURS}, abs(error), NULL)))[{rank - 1}] AS radius"
            ),
            expr(f"collect_list(if(age < {WEEK_HOURS}, error, NULL)) AS tested"),
        )
    )
    return errors.selectExpr(
        *panel.keys,
        "radius",
        "bigint(size(filter(tested, error -> abs(error) <= radius))) AS covered",
        "bigint(size(filter(tested, error -> error > radius))) AS above",
        "bigint(size(filter(tested, error -> error < -radius))) AS below",
    ).selectExpr("*", f"covered / {WEEK_HOURS} AS coverage")


def evaluate_holdout_accuracy(panel: Panel, interval_width: float = 0.9) -> DataFrame:
    """Compare the published model with naive baselines per series, holding out the last week.

    ``rmse_last_week`` scores a repeat of the previous week and ``rmse_mean`` the series' mean. ``bias`` is the
    model's mean error (forecast minus actual) and ``coverage`` the fraction of hours within its prediction interval.
    """
    train_panel = panel.up_to(panel.last - WEEK_HOURS)
    join_keys = [*panel.keys, panel.time_col]
    predictions = additive.forecast(train_panel, floor=0, interval_width=interval_width)
    comparison = (
        predictions.toDF(*join_keys, "model", "lower", "upper")
        .join(
            forecast_weekly_mean(train_panel, weeks=1).toDF(*join_keys, "last_week"),
            join_keys,
        )
        .join(
            train_panel.cells.groupBy(*panel.keys).agg(
                expr(f"sum(value) / {train_panel.span} AS mean")
            ),
            list(panel.keys),
        )
        .join(panel.sparse().toDF(*join_keys, "truth"), join_keys, "left")
        .fillna(0, ["truth"])
    )
    return comparison.groupBy(*panel.keys).agg(
        expr("sum(truth) AS calls"),
        *(
            expr(f"sqrt(avg(pow({name} - truth, 2))) AS rmse_{name}")
            for name in ("model", "last_week", "mean")
        ),
        expr("avg(model - truth) AS bias"),
        expr("avg(int(truth BETWEEN lower AND upper)) AS coverage"),
    )


def build_scorecard(panel: Panel, calls: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Compare the panel's weekly baseline with distinct incident counts in cleaned ``calls``, by district and date."""
    start_ms = (panel.last + 1) * HOUR_MS
    end_ms = (panel.horizon(horizon_days) + 1) * HOUR_MS
    join_keys = [*panel.keys, "called_at_hour"]
    actuals = (
        calls.filter(f"called_at >= {start_ms} AND called_at < {end_ms}")
        .groupBy(*join_keys)
        .agg(expr("count(DISTINCT incident_id) AS truth"))
    )
    return (
        forecast_weekly_mean(panel, horizon_days)
        .join(actuals, join_keys, "left")
        .fillna(0, ["truth"])
        .groupBy("council_district", utc_date("called_at_hour").alias("called_at_date"))
        .agg(
            expr("sum(call_count_forecast) AS forecast_calls"),
            expr("sum(truth) AS actual_calls"),
            expr("sum(abs(call_count_forecast - truth)) AS absolute_error"),
        )
    )


def _densify_with_age(panel: Panel, min_weeks: int) -> DataFrame:
    """Return the dense panel with ``age`` (hours before its last step), or no rows if it spans under ``min_weeks``."""
    has_enough_history = lit(panel.span >= min_weeks * WEEK_HOURS)
    return (
        panel.dense()
        .filter(has_enough_history)
        .selectExpr("*", f"{panel.last} - step AS age")
    )


def _mean_of_lags(window: WindowSpec, rows_per_week: int, weeks: int) -> Column:
    return (
        sum(
            lag("value", week * rows_per_week).over(window)
            for week in range(1, weeks + 1)
        )
        / weeks
    )
