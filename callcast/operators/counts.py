"""Aggregate cleaned calls (silver) into hourly counts (gold)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    lag,
    lead,
    sequence,
)

from callcast.functions.clock import date_to_epoch_ms, parse_date
from callcast.operators.cleaning import clean_timestamped_calls
from callcast.operators.joins import join_lookup
from callcast.schema import SERIES_KEYS


def filter_complete_days(calls_df: DataFrame, today: date) -> DataFrame:
    """Keep calls made before 00:00 UTC today. Filtering on the stored column allows predicate pushdown."""
    return calls_df.filter(f"called_at < {date_to_epoch_ms(today)}")


def hourly_counts(silver_df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Count rows per series and hour. Hours without calls are omitted.

    Map-side partial aggregation keeps the shuffle small even when the series are skewed.
    """
    return silver_df.groupBy(*keys, "called_at_hour").agg(
        expr("count(*) AS call_count")
    )


def gold_counts(
    silver_df: DataFrame, today: date, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Count calls per hour over complete days, excluding calls with a null in any of ``keys``."""
    return hourly_counts(_filter_countable_calls(silver_df, today, keys), keys)


def daily_counts(
    silver_df: DataFrame, today: date, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Count calls per UTC date, using the same filters as :func:`gold_counts`."""
    return (
        _filter_countable_calls(silver_df, today, keys)
        .groupBy(*keys, "called_at_date")
        .agg(expr("count(*) AS call_count"))
    )


def build_gold_history(bronze_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of gold: each value is valid from the run that published it until it changed.

    Run dates are derived from ``load_day``. A call is first counted in the earliest run after its call date by which
    it was loaded. Calls are aggregated once; only those counts are assigned to runs and summed cumulatively.
    """
    run_date = date_sub(parse_date("load_day"), 1)
    keys = [*SERIES_KEYS, "called_at_hour"]
    counts_df = hourly_counts(
        clean_timestamped_calls(bronze_df), [*SERIES_KEYS, "called_at_date", "load_day"]
    ).filter(run_date.isNotNull())
    # The unpartitioned window processes only one row per daily load.
    runs_df = (
        bronze_df.select("load_day")
        .distinct()
        .select(run_date.alias("valid_from"))
        .dropna()
    )
    first_due = coalesce(
        date_add(lag("valid_from").over(Window.orderBy("valid_from")), 1), "valid_from"
    )
    calendar_df = runs_df.withColumn("due", first_due).withColumn(
        "due", explode(sequence("due", "valid_from"))
    )

    due_df = counts_df.withColumn(
        "due", greatest(run_date, date_add("called_at_date", 1))
    )
    deltas_df = (
        join_lookup(due_df, calendar_df, ["due"])
        .repartition(*keys)
        .groupBy(*keys, "valid_from")
        .sum("call_count")
    )
    window = Window.partitionBy(*keys).orderBy("valid_from")
    valid_to = lead("valid_from").over(window)
    running_total = F.sum("sum(call_count)").over(window)
    return deltas_df.select(
        *keys,
        "valid_from",
        valid_to.alias("valid_to"),
        running_total.alias("call_count"),
    )


def _filter_countable_calls(
    silver_df: DataFrame, today: date, keys: Sequence[str]
) -> DataFrame:
    return filter_complete_days(silver_df, today).filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys) or "true"
    )
