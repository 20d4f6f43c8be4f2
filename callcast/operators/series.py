"""Time series analysis for panels: coverage, seasonality, anomalies and level shifts.

Where possible, these functions operate on the sparse cells without zero-filling the missing steps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, median, row_number

from callcast.functions.clock import DAY_HOURS, WEEK_HOURS
from callcast.operators.panel import Panel
from callcast.runtime import repartition_for_parallelism

_HOUR_OF_WEEK = f"pmod(step, {WEEK_HOURS}) AS hour_of_week"


def catalog(panel: Panel) -> DataFrame:
    """Summarise each series' time range, call volume and share of hours without calls."""
    stats = panel.cells.groupBy(*panel.keys).agg(
        panel.time("min(step)", "first_hour"),
        panel.time("max(step)", "last_hour"),
        expr("count(*) AS active_hours"),
        expr("sum(value) AS calls"),
        expr("max(value) AS peak_count"),
        expr(f"{panel.span}L AS panel_hours"),
    )
    return stats.selectExpr(
        "*", "(panel_hours - active_hours) / panel_hours AS zero_share"
    )


def find_gaps(panel: Panel, min_hours: int = 4) -> DataFrame:
    """Find gaps of at least ``min_hours`` without calls, including leading and trailing gaps."""
    with_neighbours = panel.cells.withColumns(
        {
            "earlier": F.lag("step", 1, panel.first - 1).over(panel.in_order),
            "later": lead("step").over(panel.in_order),
        }
    )
    gaps = with_neighbours.selectExpr(
        *panel.keys,
        f"stack(2, earlier + 1, step - 1, step + 1, if(later IS NULL, {panel.last}L, step)) AS (start, stop)",
    )
    return gaps.select(
        *panel.keys,
        panel.time("start", "gap_start"),
        panel.time("stop", "gap_end"),
        expr("stop - start + 1 AS gap_hours"),
    ).filter(f"gap_hours >= {max(min_hours, 1)}")


def build_lag_features(
    panel: Panel,
    lags: Sequence[int] = (1, DAY_HOURS, WEEK_HOURS),
    window_sizes: Sequence[int] = (DAY_HOURS, WEEK_HOURS),
) -> DataFrame:
    """Build lagged values and rolling sums that exclude the current step; null where history is insufficient."""
    window = panel.in_order
    # A rolling sum of any window size is the difference between two cumulative sums.
    cumulative = panel.dense().withColumn(
        "before", F.sum("value").over(window) - col("value")
    )
    return cumulative.select(
        *panel.keys,
        panel.time(),
        col("value").alias(panel.value_col),
        *(F.lag("value", lag).over(window).alias(f"lag_{lag}") for lag in lags),
        *(
            (col("before") - F.lag("before", size).over(window)).alias(f"sum_{size}")
            for size in window_sizes
        ),
    )


def compute_autocorrelation(
    panel: Panel, lags: Sequence[int] = (1, 2, 3, 6, 12, DAY_HOURS, WEEK_HOURS)
) -> DataFrame:
    """Compute the autocorrelation per series and lag; null if the series is constant or no longer than the lag.

    The autocovariance is expanded into sums to which empty hours contribute nothing: the sum of lagged
    products, and the sums of values whose lag or lead step falls within the panel's time range.
    """
    window = panel.in_order
    with_lags = repartition_for_parallelism(panel.cells, *panel.keys).withColumns(
        {
            f"back_{lag}": F.max("value").over(window.rangeBetween(-lag, -lag))
            for lag in lags
        }
    )
    lag_structs = ", ".join(
        f"""struct({lag} AS lag_hours,
                   coalesce(sum(double(value) * back_{lag}), 0) AS products,
                   sum(value * (int(step >= {panel.first + lag}) + int(step <= {panel.last - lag}))) AS partnered)"""
        for lag in lags
    )
    stats = with_lags.groupBy(*panel.keys).agg(
        expr(f"sum(value) / {panel.span} AS mean"),
        expr("sum(double(value) * value) AS squares"),
        expr(
            f"min(value) = max(value) AND (count(*) = {panel.span} OR max(value) = 0) AS constant"
        ),
        expr(f"array({lag_structs}) AS lags"),
    )
    return stats.selectExpr("*", "inline(lags)").selectExpr(
        *panel.keys,
        "lag_hours",
        f"""if(constant OR lag_hours >= {panel.span}, NULL,
               (products - mean * partnered + ({panel.span} - lag_hours) * mean * mean)
               / (squares - {panel.span} * mean * mean)) AS autocorrelation""",
    )


def seasonal_decompose(panel: Panel) -> DataFrame:
    """Decompose each series into trend (centred weekly moving average), hour-of-week seasonality and remainder."""
    window = panel.in_order
    half_week = WEEK_HOURS // 2
    # Subtracting half the current value gives both endpoints of the centred window half weight.
    cumulative = panel.dense().withColumn(
        "running", F.sum("value").over(window) - expr("value / 2")
    )
    trend = (
        lead("running", half_week).over(window)
        - F.lag("running", half_week).over(window)
    ) / WEEK_HOURS
    with_trend = (
        cumulative.withColumn("trend", trend)
        .filter("trend IS NOT NULL")
        .selectExpr("*", _HOUR_OF_WEEK)
    )
    seasonal = expr("avg(value - trend)").over(
        Window.partitionBy(*panel.keys, "hour_of_week")
    )
    return with_trend.withColumn("seasonal", seasonal).select(
        *panel.keys,
        panel.time(),
        col("value").alias(panel.value_col),
        "trend",
        "seasonal",
        expr("value - trend - seasonal AS remainder"),
    )


def detect_anomalies(panel: Panel, threshold: float = 4.0) -> DataFrame:
    """Find outliers from the median for their series and hour of the week, scored in median absolute deviations."""
    hour_of_week_window = Window.partitionBy(*panel.keys, "hour_of_week")
    scored = (
        panel.dense()
        .selectExpr("*", _HOUR_OF_WEEK)
        .withColumn("expected", median("value").over(hour_of_week_window))
        .withColumn(
            "spread", expr("median(abs(value - expected))").over(hour_of_week_window)
        )
        .selectExpr("*", "(value - expected) / greatest(spread, 1) AS score")
    )
    return scored.filter(F.abs("score") >= threshold).select(
        *panel.keys,
        panel.time(),
        col("value").alias(panel.value_col),
        "expected",
        "spread",
        "score",
    )


def build_weekly_profile(panel: Panel) -> DataFrame:
    """Compute the mean, 90th percentile and maximum count per series, weekday (1 is Monday) and hour of day."""
    by_hour_of_week = (
        panel.dense()
        .selectExpr("*", _HOUR_OF_WEEK)
        .groupBy(*panel.keys, "hour_of_week")
    )
    stats = by_hour_of_week.agg(
        expr("count(*) AS weeks"),
        expr("avg(value) AS mean_calls"),
        expr("sort_array(collect_list(value)) AS counts"),
    )
    return stats.selectExpr(
        *panel.keys,
        f"weekday(date_from_unix_date(hour_of_week div {DAY_HOURS})) + 1 AS weekday",
        f"int(hour_of_week % {DAY_HOURS}) AS hour_of_day",
        "weeks",
        "mean_calls",
        "element_at(counts, int((9 * weeks + 9) div 10)) AS p90_calls",
        "element_at(counts, -1) AS max_calls",
    )


def detect_level_shifts(panel: Panel, min_steps: int = 14) -> DataFrame:
    """Find the change point that best splits each series into two constant-mean segments; ties go to the earliest.

    For n steps with total T, a split after k steps with total S has gain (nS - kT)^2 / (k(n - k)). Gains are
    compared by integer part and then fractional part, so that rounding cannot break exact ties.
    """
    window, num_steps = panel.in_order, panel.span
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = (
        panel.dense()
        .withColumns(
            {
                "so_far": F.sum("value").over(window),
                "total": F.sum("value").over(full_window),
            }
        )
        .selectExpr("*", f"step - {panel.first - 1} AS k")
        .filter(f"k BETWEEN {min_steps} AND {num_steps - min_steps}")
        .selectExpr(
            "*",
            f"CAST({num_steps} * so_far - k * total AS decimal(18)) AS gap",
            f"k * ({num_steps} - k) AS size",
        )
        .selectExpr("*", "bigint(gap * gap % size) AS rest")
    )
    rank_window = Window.partitionBy(*panel.keys).orderBy(
        expr("(gap * gap - rest) / size").desc(), expr("rest / size").desc(), "step"
    )
    return (
        splits.withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .select(
            *panel.keys,
            panel.time("step + 1", "shift_date"),
            expr("so_far / k AS mean_before"),
            expr(f"(total - so_far) / ({num_steps} - k) AS mean_after"),
        )
    )
