"""Compute results for a batch of dashboard requests.

The number of requests is unbounded, but the actuals are not: aggregated by display key, they have at most
7 districts x 10 priority digits x two months of hours, or about 106,000 rows. This bound makes it safe to
broadcast tables derived from the actuals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, expr

from callcast.functions.clock import WEEK_HOURS, hour_at, to_epoch_hour
from callcast.operators.dashboard import IS_HIGH_PRIORITY, at_widths
from callcast.operators.joins import join_lookup
from callcast.operators.serving import BUCKET_HOURS, POOLED_DISTRICTS
from callcast.runtime import repartition_for_parallelism

_SERIES_KEYS = ["district", "priority"]
_TREND_LINE_KEYS = ["districts", "priorities", "width_hours"]


def metrics_per_request(requests: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute weekly KPIs for each request, as of the latest hour in its selected series.

    That hour is always the last hour of some series, so there are few candidates. Each series is pre-aggregated
    once per candidate hour, and a request only sums the totals of the series it selects.
    """
    hourly = actuals.filter("priority IS NOT NULL").withColumn(
        "hour", to_epoch_hour("call_hour")
    )
    series_ends = hourly.groupBy(*_SERIES_KEYS).agg(expr("max(hour) AS series_end"))
    in_current_week = f"latest - hour BETWEEN 0 AND {WEEK_HOURS - 1}"
    in_prior_week = f"latest - hour BETWEEN {WEEK_HOURS} AND {2 * WEEK_HOURS}"
    metric_exprs = {
        "incidents": f"sum(if({in_current_week}, incidents, 0))",
        "prior_incidents": f"sum(if({in_prior_week}, incidents, 0))",
        "high_priority": f"count_if({in_current_week} AND {IS_HIGH_PRIORITY})",
        "prior_high_priority": f"count_if({in_prior_week} AND {IS_HIGH_PRIORITY})",
    }
    series_totals = (
        hourly.withColumn("ends", series_ends.agg(collect_set("series_end")).scalar())
        .selectExpr("*", "explode(ends) AS latest")
        .filter(f"{in_current_week} OR {in_prior_week}")
        .groupBy(*_SERIES_KEYS, "latest")
        .agg(
            *(expr(f"{agg_expr} AS {name}") for name, agg_expr in metric_exprs.items())
        )
    )
    selected_series = (
        repartition_for_parallelism(requests, "request_id")
        .selectExpr(
            "request_id",
            "priorities",
            "explode_outer(array_distinct(districts)) AS chosen",
        )
        .join(
            broadcast(series_ends),
            expr("chosen = district AND array_contains(priorities, priority)"),
            "left",
        )
        .selectExpr(
            "request_id",
            *_SERIES_KEYS,
            "max(series_end) OVER (PARTITION BY request_id) AS latest",
        )
    )
    return (
        selected_series.join(
            broadcast(series_totals), [*_SERIES_KEYS, "latest"], "left"
        )
        .groupBy("request_id")
        .agg(
            hour_at(F.max("latest")).alias("latest_hour"),
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_exprs),
        )
    )


def trends_per_request(requests: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute the actuals trend lines for each request, using its bucket width and district aggregation.

    A line is identified by its districts, priorities and bucket width. Each distinct line is computed once,
    however many requests share it, and exploded into points only after the join back to the requests.
    """
    width_entries = ", ".join(
        f"'{choice}', {hours}" for choice, hours in BUCKET_HOURS.items()
    )
    requested_lines = (
        repartition_for_parallelism(requests, "request_id")
        .selectExpr(
            "*",
            f"if(aggregate_districts, array('{POOLED_DISTRICTS}'), districts) AS labels",
        )
        .selectExpr("*", "explode(array_distinct(labels)) AS label")
        .selectExpr(
            "request_id",
            "label",
            "if(aggregate_districts, sort_array(array_distinct(districts)), array(label)) AS districts",
            "sort_array(array_distinct(priorities)) AS priorities",
            f"try_element_at(map({width_entries}), time_aggregation) AS width_hours",
        )
    )
    buckets = (
        at_widths(
            actuals.filter("priority IS NOT NULL"), sorted(set(BUCKET_HOURS.values()))
        )
        .groupBy(*_SERIES_KEYS, "width_hours", "call_hour")
        .agg(expr("sum(incidents) AS incidents"))
    )
    trend_lines = (
        repartition_for_parallelism(
            requested_lines.select(*_TREND_LINE_KEYS).distinct(),
            "districts",
            "priorities",
        )
        .selectExpr("*", "explode(districts) AS district")
        .selectExpr("*", "explode(priorities) AS priority")
        .join(broadcast(buckets), [*_SERIES_KEYS, "width_hours"])
        .groupBy(*_TREND_LINE_KEYS, "call_hour")
        .agg(expr("sum(incidents) AS incidents"))
        .groupBy(*_TREND_LINE_KEYS)
        .agg(expr("collect_list(struct(call_hour, incidents)) AS points"))
    )
    with_points = join_lookup(
        requested_lines, trend_lines, _TREND_LINE_KEYS, weight="size(points)"
    )
    return with_points.selectExpr("request_id", "label AS district", "inline(points)")
