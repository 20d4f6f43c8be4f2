"""Seasonal baseline forecasts from daily or weekly lags, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from callcast.functions.clock import DAY_HOURS, WEEK_HOURS
from callcast.operators.panel import Panel
from callcast.runtime import repartition_for_parallelism

BASELINE_WEEKS = 4
# Each candidate is (seasonal period in hours, number of periods to average).
CANDIDATES = ((DAY_HOURS, 8), (DAY_HOURS, 16), (WEEK_HOURS, 8), (WEEK_HOURS, 16))


def forecast_weekly_mean(
    panel: Panel, horizon_days: int = 7, weeks: int = BASELINE_WEEKS
) -> DataFrame:
    """Forecast each hour as the mean of the same hour of the week in the last ``weeks`` weeks."""
    mean = expr(f"aggregate(earlier, 0D, (total, count) -> total + count) / {weeks}")
    weekly_lags = collect_weekly_lags(panel, horizon_days, weeks)
    return weekly_lags.select(
        *panel.keys, panel.time(), mean.alias(f"{panel.value_col}_forecast")
    )


def collect_weekly_lags(panel: Panel, horizon_days: int, weeks: int) -> DataFrame:
    """Return a row per series and future ``step``, with the latest values at that hour of the week in ``earlier``."""
    is_recent = f"step > {panel.last - weeks * WEEK_HOURS}"
    recent = panel.cells.groupBy(*panel.keys).agg(
        expr(
            f"map_from_entries(collect_list(if({is_recent}, struct(step, value), NULL))) AS recent"
        )
    )
    latest_lag_step = f"{panel.last} - pmod({panel.last} - step, {WEEK_HOURS})"
    lag_exprs = (
        f"coalesce(try_element_at(recent, {latest_lag_step} - {week * WEEK_HOURS}), 0)"
        for week in range(weeks)
    )
    future = recent.select("*", panel.future_steps(panel.horizon(horizon_days)))
    return future.selectExpr(
        *panel.keys, "step", f"array({', '.join(lag_exprs)}) AS earlier"
    )


def forecast_best_seasonal_mean(
    panel: Panel,
    horizon_days: int = 7,
    candidates: Sequence[tuple[int, int]] = CANDIDATES,
) -> DataFrame:
    """Forecast each series with the candidate that has the lowest squared error on the held-out last week.

    A candidate predicts one value per hourly slot of its period, so its error can be computed from four sums per
    slot without densifying the panel. Ties go to the shorter period, then to fewer cycles.
    """
    if any(WEEK_HOURS % period for period, _ in candidates):
        raise ValueError("Every candidate's period must divide a week.")
    candidates_sql = ", ".join(
        f"struct({period} AS period_hours, {cycles} AS cycles)"
        for period, cycles in candidates
    )
    candidate_keys = [*panel.keys, "period_hours", "cycles"]
    slot_stats = (
        repartition_for_parallelism(panel.cells, *panel.keys)
        .selectExpr(
            "*", f"{panel.last} - step AS age", f"inline(array({candidates_sql}))"
        )
        .groupBy(*candidate_keys, expr("pmod(step, period_hours) AS slot"))
        .agg(
            expr("sum(if(age < period_hours * cycles, value, 0)) / cycles AS final"),
            expr(
                f"sum(if(age - {WEEK_HOURS} BETWEEN 0 AND period_hours * cycles - 1, value, 0)) / cycles AS trial"
            ),
            expr(f"sum(if(age < {WEEK_HOURS}, value, 0)) AS held"),
            expr(
                f"sum(if(age < {WEEK_HOURS}, double(value) * value, 0)) AS held_squares"
            ),
        )
    )
    scored = slot_stats.groupBy(*candidate_keys).agg(
        expr(
            f"sum(held_squares - 2 * held * trial + {WEEK_HOURS} / period_hours * trial * trial) AS holdout_error"
        ),
        expr("map_from_entries(collect_list(struct(slot, final))) AS means"),
    )
    rank_window = Window.partitionBy(*panel.keys).orderBy(
        "holdout_error", "period_hours", "cycles"
    )
    best_candidates = scored.withColumn("place", row_number().over(rank_window)).filter(
        "place = 1"
    )
    return best_candidates.select(
        "*", panel.future_steps(panel.horizon(horizon_days))
    ).select(
        *panel.keys,
        panel.time(),
        "period_hours",
        "cycles",
        "holdout_error",
        expr(
            f"coalesce(try_element_at(means, pmod(step, period_hours)), 0) AS {panel.value_col}_forecast"
        ),
    )
