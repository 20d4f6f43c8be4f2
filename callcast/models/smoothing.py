"""Exponential smoothing with level and daily seasonal components that are updated every hour."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from callcast.functions.clock import DAY_HOURS, WEEK_HOURS
from callcast.models.per_series import Predictor, forecast_per_series
from callcast.operators.panel import Panel


def forecast(
    panel: Panel, level_gain: float = 0.01, season_gain: float = 0.05
) -> DataFrame:
    """Forecast the next 24 hours of each series, floored at 0.

    The level is initialized to the mean of the first week and the 24 seasonal terms to 0. Each hour's error then
    updates the level, scaled by ``level_gain``, and that hour's seasonal term, scaled by ``season_gain``.
    """
    predictor_factory = partial(
        _build_smoothing_predictor, panel.first, panel.span, level_gain, season_gain
    )
    forecast_df = forecast_per_series(
        panel, panel.last + DAY_HOURS, predictor_factory, ["expected"]
    )
    return forecast_df.select(
        *panel.keys,
        panel.time(),
        expr(f"greatest(expected, 0) AS {panel.value_col}_forecast"),
    )


def _build_smoothing_predictor(
    first: int, hours: int, level_gain: float, season_gain: float
) -> Predictor:
    """Build a predictor that computes each forecast as a weighted sum of the counts.

    The recursion is linear, so the weights are the same for all series and one backward pass computes them.
    The cost per series then depends only on its number of non-empty hours.
    """
    level_coeffs = np.ones(DAY_HOURS)
    seasonal_coeffs = np.roll(np.eye(DAY_HOURS), hours, axis=0)
    weights = np.empty((hours, DAY_HOURS))
    for hour in reversed(range(hours)):
        weights[hour] = (
            level_gain * level_coeffs + season_gain * seasonal_coeffs[hour % DAY_HOURS]
        )
        level_coeffs -= weights[hour]
        seasonal_coeffs[hour % DAY_HOURS] -= weights[hour]
    first_week_weights = weights[:WEEK_HOURS]
    first_week_weights += level_coeffs / max(len(first_week_weights), 1)

    def predict(steps: np.ndarray, values: np.ndarray) -> np.ndarray:
        order = np.argsort(steps)
        return (values[order] @ weights[steps[order] - first])[:, None]

    return predict
