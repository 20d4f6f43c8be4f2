"""Streaming metrics per patrol area: current status and a trend with a next-day forecast."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, timestamp_millis
from pyspark.sql.types import StructType

from callcast.functions.clock import DAY_MS, EPOCH
from callcast.operators.cleaning import clean_timestamped_calls, filter_valid_calls
from callcast.operators.ingest import repartition_by_call_date
from callcast.operators.joins import join_lookup
from callcast.runtime import materialize_with_metrics
from callcast.schema import CALL_DATE
from callcast.sources.warehouse import Warehouse, partition_filter, collect_partitions
from callcast.streaming.live_table import (
    PARTITION,
    LiveTable,
    area_bucket,
    time_range_filter,
    get_affected_hour_ranges,
    build_upsert_table,
)

AREA_STATUS = "live_area_status"
RECENT_CALLS = "live_area_recent_calls"
AREA_TRENDS = "live_area_trends"

_AREA = ["patrol_area"]
_STATUS_SCHEMA = (
    "patrol_area bigint, total_calls bigint, last_call timestamp, last_priority string, recent_calls bigint, "
    f"batch_id bigint, {PARTITION} string"
)
# Sentinel `held_day` for calls that were already dated before the cutoff when they arrived.
_MISSING_SENTINEL = -(2**31) + 1


def area_status(
    warehouse: Warehouse, raw_stream: DataFrame, recent_ms: int = DAY_MS
) -> LiveTable:
    """Build a live table of each area's total calls, latest call time and priority, and recent call count.

    The recent count covers the ``recent_ms`` up to the area's latest call. Each batch appends its recent call times
    to a date-partitioned table and reads back only the dates in its areas' lookback windows. Each status row stores
    its batch id, so replays are idempotent.
    """
    calls = (
        filter_valid_calls(raw_stream)
        .select("patrol_area", "called_at", "priority")
        .dropna()
    )
    bucket = area_bucket(warehouse, AREA_STATUS)
    warehouse.create(
        RECENT_CALLS, repartition_by_call_date(calls.drop("priority")).schema, CALL_DATE
    )
    warehouse.declare(AREA_STATUS, StructType.fromDDL(_STATUS_SCHEMA), PARTITION)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_calls = batch_df.withColumn(PARTITION, bucket)
        stored = warehouse.read(AREA_STATUS).filter(
            partition_filter(PARTITION, collect_partitions(new_calls, PARTITION))
        )
        updates, (update_count,) = materialize_with_metrics(
            _update_trend_models(stored, new_calls, batch_id), "count(*)"
        )

        def filter_recent_calls(df: DataFrame) -> DataFrame:
            with_last_call = join_lookup(
                df, updates.select(*_AREA, "last_ms"), _AREA, at_most=update_count
            )
            return with_last_call.filter(f"called_at > last_ms - {recent_ms}").select(
                *_AREA, "called_at"
            )

        warehouse.append(
            RECENT_CALLS,
            repartition_by_call_date(filter_recent_calls(batch_df)),
            batch_id,
        )
        lookback_filter = time_range_filter(
            get_affected_hour_ranges(updates, f"last_ms - {recent_ms}", "last_ms")
        )
        counts = (
            filter_recent_calls(warehouse.read(RECENT_CALLS).filter(lookback_filter))
            .groupBy(_AREA)
            .count()
        )
        status = updates.join(counts.toDF(*_AREA, "recent_calls"), _AREA).withColumns(
            {
                "last_call": timestamp_millis("last_ms"),
                "batch_id": lit(batch_id).cast("bigint"),
            }
        )
        warehouse.upsert(AREA_STATUS, status.select(stored.columns), _AREA, PARTITION)

    return LiveTable(
        warehouse, AREA_STATUS, calls, process_batch, lambda df: df.drop("batch_id")
    )


def build_area_trends_table(
    warehouse: Warehouse, raw_stream: DataFrame, today: date
) -> LiveTable:
    """Build a live table of least-squares trends and next-day forecasts from daily counts before ``today``.

    Each area's model is stored as four sufficient statistics that can be updated incrementally in any order. Calls
    on or after ``today`` are aggregated into one row per date, which is included once a run's cutoff passes it.
    """
    cutoff = (today - EPOCH).days
    models = (
        clean_timestamped_calls(raw_stream)
        .filter("patrol_area IS NOT NULL")
        .selectExpr("patrol_area", "unix_date(called_at_date) AS day")
        .groupBy(
            "patrol_area",
            expr(f"if(day < {cutoff}, {_MISSING_SENTINEL}, day) AS held_day"),
        )
        .agg(
            expr("count(*) AS calls"),
            expr("sum(day) AS day_sum"),
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
        )
    )
    bucket = area_bucket(warehouse, AREA_TRENDS)
    view = partial(_forecast_next_day, cutoff=cutoff)
    return build_upsert_table(
        warehouse,
        AREA_TRENDS,
        models,
        [*_AREA, "held_day"],
        bucket,
        view=view,
        large_state=True,
    )


def _update_trend_models(
    stored: DataFrame, new_calls: DataFrame, batch_id: int
) -> DataFrame:
    """Return the updated total and latest call per area with new calls, skipping areas that already have this batch."""
    existing = stored.selectExpr(
        *_AREA,
        PARTITION,
        "total_calls",
        "unix_millis(last_call)",
        "last_priority",
        "batch_id",
    )
    incoming = new_calls.selectExpr(
        *_AREA,
        PARTITION,
        "1L AS calls",
        "called_at",
        "priority",
        "bigint(NULL) AS batch_id",
    )
    by_area = incoming.union(existing).groupBy(*_AREA, PARTITION)
    return by_area.agg(
        expr("sum(calls) AS total_calls"),
        expr("max(called_at) AS last_ms"),
        expr("min(struct(-called_at, priority)).priority AS last_priority"),
        expr(
            f"any(batch_id IS NULL) AND coalesce(max(batch_id), -1) < {batch_id} AS is_due"
        ),
    ).filter("is_due")


def _forecast_next_day(stored: DataFrame, cutoff: int) -> DataFrame:
    history = stored.filter(f"held_day < {cutoff}")
    first_day, last_day = history.selectExpr(
        "coalesce(min(first_day), 0)", "coalesce(max(last_day), 0)"
    ).first()
    if last_day >= cutoff:
        raise ValueError(
            "The stored models hold calls from this date on; the date cannot move back."
        )
    models = history.groupBy(_AREA).agg(
        expr("sum(calls) AS calls"), expr("sum(day_sum) AS day_sum")
    )
    num_days = last_day - first_day + 1
    mean_day = (first_day + last_day) / 2
    sum_of_squares = num_days * (num_days**2 - 1) / 12
    trends = models.selectExpr(
        "patrol_area",
        "calls",
        f"coalesce(try_divide(day_sum - calls * {mean_day}D, {sum_of_squares}D), 0) AS slope",
    )
    return trends.selectExpr(
        "*",
        f"date_from_unix_date({last_day + 1}) AS forecast_date",
        f"greatest(calls / {num_days} + slope * {last_day + 1 - mean_day}D, 0) AS call_count_forecast",
    )
