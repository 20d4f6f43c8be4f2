"""A global next-day model trained on all series, so that sparse series benefit from the pooled data.

A linear regression predicts a series' daily total from its averages over earlier days, and weekly seasonality
estimated from all series distributes that total over the hours. Both are stages of one MLlib pipeline model.
"""

from dataclasses import replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, avg, expr, zeroifnull

from callcast.functions.clock import DAY_HOURS, WEEK_HOURS
from callcast.operators.panel import Panel
from callcast.runtime import materialize

MOVING_AVERAGE_DAYS = (7, 28)
# An hour of the week needs about this many calls to carry as much weight as the daily seasonality prior.
SEASONALITY_PRIOR_CALLS = 200


def build_daily_features(panel: Panel) -> DataFrame:
    """Aggregate each series into 24-hour blocks with totals and features. Block (``step``) 0 is the next day.

    Features are lagged by two blocks, so every count in them is at least 24 hours older than any predicted hour.
    """
    day_index = expr(f"floor((step - {panel.last + 1}) / {DAY_HOURS}) AS step")
    totals_df = panel.cells.groupBy(*panel.keys, day_index).agg(
        expr("sum(value) AS value")
    )
    daily_panel = replace(
        panel, cells=totals_df, first=-panel.span // DAY_HOURS, last=0
    )
    window_starts = [
        Window.unboundedPreceding,
        *(-1 - days for days in MOVING_AVERAGE_DAYS),
    ]
    averages = [
        avg("value").over(daily_panel.in_order.rowsBetween(start, -2))
        for start in window_starts
    ]
    features_df = daily_panel.dense().withColumn(
        "averages", array(*map(zeroifnull, averages))
    )
    return materialize(features_df).withColumn("features", array_to_vector("averages"))


def train(panel: Panel, features_df: DataFrame) -> PipelineModel:
    """Fit the model on all historical blocks from :func:`build_daily_features`."""
    # Variance grows with the count; without weights the highest-volume series would dominate the fit.
    train_df = features_df.filter("step < 0").withColumn(
        "weight", expr("1 / (1 + averages[0])")
    )
    with_history_df = train_df.filter("averages[0] > 0")
    regression = LinearRegression(
        labelCol="value", weightCol="weight", solver="normal", regParam=1e-6
    )
    factors = ", ".join(
        f"{factor:.17e}" for factor in _estimate_weekly_seasonality(panel) / DAY_HOURS
    )
    seasonal_stage = SQLTransformer(
        statement=f"SELECT *, greatest(prediction, 0) * array({factors})[hour_of_week] AS expected FROM __THIS__"
    )
    return PipelineModel(
        [
            regression.fit(train_df if with_history_df.isEmpty() else with_history_df),
            seasonal_stage,
        ]
    )


def predict(model: PipelineModel, panel: Panel, features_df: DataFrame) -> DataFrame:
    """Predict each series' hourly counts for the 24 hours after the panel ends."""
    future_df = (
        features_df.filter("step = 0")
        .select(*panel.keys, "features", panel.future_steps(panel.last + DAY_HOURS))
        .selectExpr("*", f"int(pmod(step, {WEEK_HOURS})) AS hour_of_week")
    )
    return model.transform(future_df).select(
        *panel.keys, panel.time(), expr(f"expected AS {panel.value_col}_forecast")
    )


def train_and_forecast(panel: Panel, model_path: str) -> DataFrame:
    """Train the model, save it to a new directory, then reload it and forecast."""
    if not panel.span:
        return panel.cells.select(
            *panel.keys, panel.time(), expr(f"0D AS {panel.value_col}_forecast")
        )
    features_df = build_daily_features(panel)
    train(panel, features_df).save(model_path)
    return predict(PipelineModel.load(model_path), panel, features_df)


def _estimate_weekly_seasonality(panel: Panel) -> np.ndarray:
    """Estimate a seasonal factor for each hour of the week across all series, where 1 is average."""
    observed = np.zeros(WEEK_HOURS)
    for hour, total in (
        panel.cells.groupBy(expr(f"pmod(step, {WEEK_HOURS})")).sum("value").collect()
    ):
        observed[hour] = total
    occurrences = np.bincount(
        np.arange(panel.first, panel.last + 1) % WEEK_HOURS, minlength=WEEK_HOURS
    )
    baseline = occurrences * observed.sum() / panel.span
    observed_by_hour, baseline_by_hour = (
        week.reshape(7, DAY_HOURS).sum(axis=0) for week in (observed, baseline)
    )
    daily_prior = np.tile((observed_by_hour + 1) / (baseline_by_hour + 1), 7)
    return (observed + SEASONALITY_PRIOR_CALLS * daily_prior) / (
        baseline + SEASONALITY_PRIOR_CALLS
    )
