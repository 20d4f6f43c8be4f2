"""Hierarchical forecast reconciliation across the city, district and series levels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from callcast.models.baselines import BASELINE_WEEKS, collect_weekly_lags
from callcast.operators.panel import Panel
from callcast.operators.volume import with_totals
from callcast.schema import ALL, DISTRICT_KEYS, SERIES_KEYS


def coherent_forecast(
    gold: DataFrame, horizon_days: int = 7, weeks: int = BASELINE_WEEKS
) -> DataFrame:
    """Forecast each node as the median of the same hour in recent weeks, then reconcile the hierarchy."""
    panel = Panel.of(with_totals(gold, SERIES_KEYS, [SERIES_KEYS, DISTRICT_KEYS, ()]))
    median = f"(sort_array(earlier)[{(weeks - 1) // 2}] + sort_array(earlier)[{weeks // 2}]) / 2"
    base_forecasts = collect_weekly_lags(panel, horizon_days, weeks).select(
        *SERIES_KEYS, panel.time(), expr(f"{median} AS base_forecast")
    )
    return reconcile(base_forecasts)


def reconcile(base_forecasts: DataFrame) -> DataFrame:
    """Add ``call_count_forecast``: ``base_forecast`` adjusted by least squares so children sum to parents each hour.

    On a tree this takes two passes and no matrix algebra (Hay et al., 2010). The bottom-up pass takes a weighted
    average of each parent's base forecast and its children's total. The top-down pass distributes the residual
    among the children.
    """
    district_window = "OVER (PARTITION BY called_at_hour, council_district)"
    city_window = "OVER (PARTITION BY called_at_hour)"
    is_series = f"priority != '{ALL}'"
    is_city = f"council_district = '{ALL}'"
    is_district = f"NOT ({is_series} OR {is_city})"
    bottom_up = (
        base_forecasts.repartition("called_at_hour")
        .selectExpr(
            "*",
            f"count_if({is_series}) {district_window} AS children",
            f"sum(if({is_series}, base_forecast, 0)) {district_window} AS children_total",
            f"sum(if({is_series}, 0, base_forecast)) {district_window} AS district_base",
        )
        .selectExpr(
            "*",
            "(children * district_base + children_total) / (children + 1) AS district_blend",
            "children / (children + 1) AS looseness",
        )
        .selectExpr(
            "*",
            f"sum(if({is_district}, district_blend, 0)) {city_window} AS districts_total",
            f"sum(if({is_district}, looseness, 0)) {city_window} AS total_looseness",
            f"sum(if({is_city}, base_forecast, 0)) {city_window} AS city_base",
        )
    )
    top_down = bottom_up.selectExpr(
        "*", "(city_base - districts_total) / (total_looseness + 1) AS share"
    ).selectExpr("*", "district_blend + looseness * share AS district_forecast")
    return top_down.selectExpr(
        *base_forecasts.columns,
        f"""CASE WHEN {is_city} THEN city_base - share
                 WHEN {is_series} THEN base_forecast + (district_forecast - children_total) / children
                 ELSE district_forecast END AS call_count_forecast""",
    )
