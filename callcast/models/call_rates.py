"""Smooth call totals by district, priority and hour of day using a Poisson model with all pairwise interactions."""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, pmod

from callcast.functions.clock import DAY_HOURS, to_epoch_hour
from callcast.functions.codes import PRIORITIES

FACTORS = ["council_district", "priority", "hour_of_day"]

_MAX_ITERATIONS = 200
_TOLERANCE_CALLS = 1e-5


def fit_call_totals(calls: DataFrame) -> DataFrame:
    """Return ``observed`` and ``fitted`` call counts per factor combination, for the five standard priorities.

    The totals are sufficient statistics for the model. Spark aggregates the calls to at most 7 x 5 x 24 rows
    regardless of input size, and a single task fits the model.
    """
    standard_calls = calls.where(
        col("priority").isin([f"P{code}" for code in PRIORITIES])
    )
    hour = pmod(to_epoch_hour("called_at_hour"), DAY_HOURS).cast("int")
    totals = (
        standard_calls.withColumn("hour_of_day", hour)
        .groupBy(*FACTORS)
        .agg(expr("count(*) AS observed"))
    )
    return totals.groupBy().applyInPandas(
        _fit_table,
        "council_district string, priority string, hour_of_day int, observed bigint, fitted double",
    )


def _fit_table(totals: pd.DataFrame) -> pd.DataFrame:
    grid = pd.MultiIndex.from_product(
        [sorted(totals[name].unique()) for name in FACTORS], names=FACTORS
    )
    table = (
        totals.set_index(FACTORS)
        .reindex(grid, fill_value=0)
        .reset_index()
        .assign(fitted=0.0)
    )
    pairs = [list(pair) for pair in combinations(FACTORS, 2)]
    has_positive_marginals = np.all(
        [table.groupby(pair)["observed"].transform("sum") > 0 for pair in pairs], axis=0
    )
    cells = table[has_positive_marginals]
    design_matrix = np.hstack(
        [pd.get_dummies(cells.groupby(pair).ngroup(), dtype=float) for pair in pairs]
    )
    table.loc[has_positive_marginals, "fitted"] = _fit_poisson(
        design_matrix, cells["observed"].to_numpy(float)
    )
    return table


def _fit_poisson(design_matrix: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Fit by Newton's method, which unlike iterative proportional fitting stays fast when some cells tend to zero."""
    left_vectors, singular_values, _ = np.linalg.svd(design_matrix, full_matrices=False)
    basis = left_vectors[:, singular_values > 1e-9]
    fitted = np.full(len(observed), observed.mean())
    for _ in range(_MAX_ITERATIONS):
        hessian = (basis.T * fitted) @ basis + 1e-14 * fitted.max() * np.eye(
            basis.shape[1]
        )
        step = basis @ np.linalg.solve(hessian, basis.T @ (observed - fitted))
        previous = fitted
        fitted = fitted * np.exp(step / max(1.0, step.max()))
        if np.abs(step * previous).max() < _TOLERANCE_CALLS:
            return fitted
    raise ArithmeticError(
        f"The call rate model did not converge in {_MAX_ITERATIONS} steps."
    )
