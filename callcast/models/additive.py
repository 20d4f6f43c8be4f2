"""The main forecasting model: a piecewise-linear trend plus daily and weekly seasonality, fitted per series.

The model follows Taylor and Letham, "Forecasting at Scale" (2018). It is fitted by ridge regression with
exponentially decaying sample weights. Each Fourier harmonic is then shrunk by the fraction of its power
attributable to noise, so a sparse series falls back to its mean while a high-volume one keeps its full
seasonality. The fit uses the entire history, with no filtering or outlier handling.
"""

from functools import partial
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from callcast.models.per_series import forecast_per_series
from callcast.operators.panel import Panel

OUTPUTS = ("trend", "daily", "weekly", "deviation")

HALF_LIFE_WEEKS = 8
DAILY_WAVES = 4
WEEKLY_WAVES = 10
# Trend changepoints, in weeks before the end of the history.
BENDS_WEEKS_AGO = (2, 4, 6, 8, 12, 16, 24, 32)
# Ridge penalties on the trend's overall slope and on each changepoint, in weeks of data.
SLOPE_PENALTY, BEND_PENALTY = 0.1, 10.0


class AdditiveModel:
    """Ridge regression over a fixed time grid. Its matrices are computed once and reused for every series."""

    def __init__(self, first: int, last: int, until: int, steps_per_day: int = 24):
        steps_per_week = 7 * steps_per_day
        self._first = first
        n_history = max(last - first + 1, 1)
        weeks = np.arange(1 - n_history, until - last + 1) / steps_per_week

        # Frequencies are in cycles per week. Each seasonality needs at least two full periods of history.
        daily_freqs = (
            [7 * k for k in range(1, DAILY_WAVES + 1)]
            if n_history >= 2 * steps_per_day
            else []
        )
        weekly_freqs = (
            [k for k in range(1, WEEKLY_WAVES + 1) if k % 7]
            if n_history >= 2 * steps_per_week
            else []
        )
        freqs = np.array(
            [k for k in daily_freqs + weekly_freqs if 2 * k < steps_per_week], dtype=int
        )
        angles = 2 * np.pi * np.outer(weeks, freqs)
        changepoint_terms = [
            np.maximum(weeks + lag, 0)
            for lag in BENDS_WEEKS_AGO
            if lag * steps_per_week < n_history
        ]

        weights = np.exp2(weeks[:n_history] / HALF_LIFE_WEEKS)
        self._weights = weights / weights.sum()
        design_matrix = np.column_stack(
            [weeks, *changepoint_terms, np.sin(angles), np.cos(angles)]
        )
        self._centres = self._weights @ design_matrix[:n_history]
        self._past = design_matrix[:n_history] - self._centres
        self._future = design_matrix[n_history:]

        # Shrinkage groups: one for all trend slopes, and one for each harmonic's sine and cosine.
        self._groups = np.concatenate(
            [np.zeros(1 + len(changepoint_terms), dtype=int), freqs, freqs]
        )
        is_slope = self._groups == 0
        self._parts = np.column_stack(
            [is_slope, ~is_slope & (self._groups % 7 == 0), self._groups % 7 != 0]
        )

        weighted_design = self._past.T * self._weights
        penalties = np.diag(
            [SLOPE_PENALTY]
            + [BEND_PENALTY] * len(changepoint_terms)
            + [0] * 2 * len(freqs)
        )
        # Invert explicitly: solving for all steps at once uses OpenBLAS's threaded solver, which can hang after a fork.
        self._projection = (
            np.linalg.inv(
                weighted_design @ self._past
                + penalties * steps_per_week / weights.sum()
            )
            @ weighted_design
        )
        self._unit_noise = np.bincount(self._groups, (self._projection**2).sum(axis=1))

    def __call__(self, steps: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Fit one series and return its ``OUTPUTS``; ``deviation`` is the standard error of a new observation."""
        history = np.bincount(steps - self._first, values, minlength=len(self._weights))
        mean = self._weights @ history
        raw_coefficients = self._projection @ (history - mean)
        variance = self._weights @ (history - mean - self._past @ raw_coefficients) ** 2

        power = np.bincount(self._groups, raw_coefficients**2)
        noise = variance * self._unit_noise
        shrinkage_factors = np.divide(
            power - noise, power, out=np.zeros_like(power), where=power > noise
        )
        coefficients = raw_coefficients * shrinkage_factors[self._groups]

        components = self._future @ (self._parts * coefficients[:, None])
        components[:, 0] += mean - self._centres @ coefficients
        # Counts vary more in high-volume hours, so scale the variance with the forecast for non-negative series.
        variance_scale = (
            np.maximum(components.sum(axis=1) / mean, 0.25)
            if mean > 0 and history.min() >= 0
            else 1.0
        )
        uncertainty_factor = (
            1 + self._weights @ self._weights + self._unit_noise @ shrinkage_factors / 2
        )
        std_error = np.sqrt(variance * uncertainty_factor * variance_scale)
        return np.column_stack(
            [components, np.broadcast_to(std_error, len(components))]
        )


def normal_critical_value(interval_width: float) -> float:
    """Return the two-sided z critical value for an interval with the given coverage."""
    if not 0 < interval_width < 1:
        raise ValueError(
            f"An interval width must lie between 0 and 1, not {interval_width}."
        )
    return NormalDist().inv_cdf((1 + interval_width) / 2)


def forecast(
    panel: Panel,
    horizon_days: int = 7,
    floor: float | None = None,
    decimals: int | None = None,
    interval_width: float | None = None,
    components: bool = False,
) -> DataFrame:
    """Forecast every series through 00:00 of the panel's last date plus ``horizon_days``.

    The result has the key columns, the time column and ``<value>_forecast``. ``interval_width`` adds
    ``<value>_lower`` and ``<value>_upper``; ``floor`` and ``decimals`` apply to all three. ``components`` adds the
    forecast's ``trend``, ``daily`` and ``weekly`` components.
    """
    until = panel.horizon(horizon_days)
    model_factory = partial(
        AdditiveModel, panel.first, panel.last, until, panel.steps_per_day
    )
    point_forecast = expr("trend + daily + weekly")
    output_cols = {"forecast": point_forecast}
    if interval_width is not None:
        margin = normal_critical_value(interval_width) * col("deviation")
        output_cols |= {
            "lower": point_forecast - margin,
            "upper": point_forecast + margin,
        }
    if floor is not None:
        output_cols = {
            name: greatest(column, lit(float(floor)))
            for name, column in output_cols.items()
        }
    if decimals is not None:
        output_cols = {
            name: F.round(column, decimals) for name, column in output_cols.items()
        }
    return forecast_per_series(panel, until, model_factory, OUTPUTS).select(
        *panel.keys,
        panel.time(),
        *(("trend", "daily", "weekly") if components else ()),
        *(
            column.alias(f"{panel.value_col}_{name}")
            for name, column in output_cols.items()
        ),
    )
