"""An interpretable forecast: per-series least squares with a linear trend and one intercept per hour of the day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from callcast.functions.clock import DAY_HOURS
from callcast.models.additive import normal_critical_value
from callcast.operators.panel import Panel
from callcast.runtime import repartition_for_parallelism


def forecast(
    panel: Panel,
    horizon_days: int = 7,
    interval_width: float = 0.9,
    floor: float | None = 0.0,
) -> DataFrame:
    """Forecast each future hour with a prediction interval. Returns no rows if the history is under two days.

    The solution has a closed form. Time-only terms follow from the panel's span, and the remaining terms are sums
    to which empty hours contribute nothing, so the fit is one aggregation over the sparse panel.
    """
    n_hours = panel.span
    slot_sql = f"(step - {panel.first}) % {DAY_HOURS} AS slot"
    n_days_sql = f"(({n_hours + DAY_HOURS - 1} - slot) div {DAY_HOURS})"
    # Centre time on the mean step of its hour-of-day slot.
    centred_time = (
        f"(step - {panel.first} - slot - {DAY_HOURS // 2} * ({n_days_sql} - 1))"
    )
    days_per_slot = [
        len(range(start, n_hours, DAY_HOURS)) for start in range(DAY_HOURS)
    ]
    time_sum_squares = sum(DAY_HOURS**2 * n * (n * n - 1) // 12 for n in days_per_slot)

    slot_stats = (
        repartition_for_parallelism(
            panel.cells.filter(lit(n_hours >= 2 * DAY_HOURS)), *panel.keys
        )
        .selectExpr("*", slot_sql)
        .groupBy(*panel.keys, "slot")
        .agg(
            F.expr(f"sum(value) / {n_days_sql} AS level"),
            F.expr(f"sum(double(value) * {centred_time}) AS products"),
            F.expr(
                f"sum(double(value) * value) - pow(sum(value), 2) / {n_days_sql} AS squares"
            ),
        )
    )
    fitted_params = slot_stats.groupBy(*panel.keys).agg(
        F.expr("map_from_entries(collect_list(struct(slot, level))) AS levels"),
        F.expr(f"sum(products) / {time_sum_squares} AS slope"),
        F.expr(
            f"greatest(sum(squares) - pow(sum(products), 2) / {time_sum_squares}, 0) AS unexplained"
        ),
    )
    variance = f"unexplained / {n_hours - DAY_HOURS - 1} * (1 + 1 / {n_days_sql} + pow({centred_time}, 2) / {time_sum_squares})"
    future = (
        fitted_params.select("*", panel.future_steps(panel.horizon(horizon_days)))
        .selectExpr("*", slot_sql)
        .selectExpr(
            "*",
            f"coalesce(try_element_at(levels, slot), 0) + slope * {centred_time} AS fitted",
            f"{normal_critical_value(interval_width)}D * sqrt({variance}) AS margin",
        )
    )
    output_exprs = {
        "forecast": "fitted",
        "lower": "fitted - margin",
        "upper": "fitted + margin",
    }
    # greatest() ignores nulls, so floor=None leaves the values unchanged.
    output_cols = {
        f"{panel.value_col}_{name}": greatest(F.expr(expr), lit(floor))
        for name, expr in output_exprs.items()
    }
    return future.withColumns(output_cols).select(
        *panel.keys, panel.time(), *output_cols
    )
