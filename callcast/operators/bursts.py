"""Sessionize calls into bursts: consecutive calls from one location separated by at most a short gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead

from callcast.functions.clock import MINUTE_MS
from callcast.operators.joins import join_lookup

GAP_MS = 15 * MINUTE_MS


def detect_bursts(calls_df: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Return ``location_id``, ``first_ms``, ``last_ms`` and distinct ``incidents`` for each multi-row burst.

    Calls are bucketed into slots of ``gap_ms``, so a location's calls in one slot belong to the same burst.
    Sessionizing slots rather than calls bounds the window's rows per day, even for the busiest location.
    """
    bucketed_df = calls_df.selectExpr("*", f"floor(called_at / {gap_ms}) AS slot")
    slots_df = bucketed_df.groupBy("location_id", "slot").agg(
        expr("min(called_at) AS earliest"),
        expr("max(called_at) AS latest"),
        expr("count(*) AS calls"),
    )
    window = Window.partitionBy("location_id").orderBy("slot")
    prev_within_gap = col("earliest") - lag("latest").over(window) <= gap_ms
    next_within_gap = lead("earliest").over(window) - col("latest") <= gap_ms
    burst_starts_df = (
        slots_df.withColumns(
            {"follows": prev_within_gap, "is_followed": next_within_gap}
        )
        .filter("calls > 1 OR follows OR is_followed")
        .select(
            "location_id",
            "slot",
            expr("max(if(follows, NULL, earliest))").over(window).alias("first_ms"),
        )
    )
    return (
        join_lookup(bucketed_df, burst_starts_df, ["location_id", "slot"])
        .groupBy("location_id", "first_ms")
        .agg(
            expr("max(called_at) AS last_ms"),
            expr("count(DISTINCT incident_id) AS incidents"),
        )
    )
