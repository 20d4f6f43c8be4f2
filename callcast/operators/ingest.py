"""Select the feed records to ingest into the raw call table."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number, timestamp_millis

from callcast.functions.clock import DAY_MS, EPOCH, date_to_epoch_ms, utc_date
from callcast.operators.joins import join_lookup
from callcast.runtime import materialize_with_metrics
from callcast.schema import CALL_DATE, FEED_FIELDS

OVERLAP_DAYS = 1
COLD_START_DAYS = 90
# The page columns that order the records of an incident from oldest to newest.
ARRIVAL_ORDER_COLUMNS = ("fetched_at", "page_id", "place")

_RECENT_DAYS = 30


def get_ingest_start_date(
    existing_df: DataFrame | None,
    today: date,
    overlap_days: int = OVERLAP_DAYS,
    cold_start_days: int = COLD_START_DAYS,
) -> date:
    """Return the date ``overlap_days`` before the latest stored call, or ``cold_start_days`` ago if there is none.

    The overlap catches late-arriving calls.
    """
    latest_ms = (
        None if existing_df is None else _get_latest_call_time(existing_df, today)
    )
    if latest_ms is None:
        return today - timedelta(days=cold_start_days)
    return EPOCH + timedelta(days=latest_ms // DAY_MS - overlap_days)


def called_after(start_date: date) -> Column:
    """Check whether a call was made strictly after 00:00 UTC on ``start_date``; null if the call time is null."""
    return expr(f"called_at > {date_to_epoch_ms(start_date)}")


def exclude_existing_ids(
    batch_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Return the rows of ``batch_df`` whose id is not in ``existing_df``. Rows with a null id are always kept.

    A plain anti join would shuffle every existing id. Instead, the batch's id range prunes the stored files, a
    semi join finds the batch's ids in the remaining rows, and the batch is anti joined against only those matches.
    """
    if existing_df is None:
        return batch_df
    batch_df, (num_ids, min_id, max_id) = materialize_with_metrics(
        batch_df, "count(incident_id)", "min(incident_id)", "max(incident_id)"
    )
    if not num_ids:
        return batch_df
    candidates_df = existing_df.select("incident_id").filter(
        col("incident_id").between(min_id, max_id)
    )
    matched_df = join_lookup(
        candidates_df,
        batch_df.select("incident_id").distinct(),
        ["incident_id"],
        "left_semi",
        at_most=num_ids,
    )
    return join_lookup(batch_df, matched_df.distinct(), ["incident_id"], "left_anti")


def filter_new_records(
    records_df: DataFrame, existing_df: DataFrame | None, start_date: date
) -> DataFrame:
    """Return the daily batch: calls after ``start_date`` whose id is not yet stored, including duplicates."""
    return exclude_existing_ids(
        records_df.filter(called_after(start_date)), existing_df
    )


def get_load_day(today: date) -> str:
    """Return the ``load_day`` value, which by convention is the day after the load runs."""
    return (today + timedelta(days=1)).isoformat()


def with_load_day(batch_df: DataFrame, today: date) -> DataFrame:
    return batch_df.withColumn("load_day", lit(get_load_day(today)))


def with_call_date(calls_df: DataFrame) -> DataFrame:
    """Add the UTC date of ``called_at``."""
    return calls_df.withColumn(CALL_DATE, utc_date(timestamp_millis("called_at")))


def repartition_by_call_date(calls_df: DataFrame) -> DataFrame:
    """Add the call date and rebalance by it, so that each partition is written as a few large files."""
    return with_call_date(calls_df).hint("rebalance", CALL_DATE)


def get_latest_records(records_df: DataFrame) -> DataFrame:
    """Return the last record to arrive for each non-null id. The input must have the ``ARRIVAL_ORDER_COLUMNS``."""
    return _deduplicate_incidents(records_df, ARRIVAL_ORDER_COLUMNS)


def get_current_rows(bronze_df: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each non-null id, breaking ties by the greatest field values."""
    return _deduplicate_incidents(bronze_df, ("load_day", *FEED_FIELDS))


def _get_latest_call_time(existing_df: DataFrame, today: date) -> int | None:
    """Return the maximum ``called_at``, checking recent weeks first to prune older partitions or files."""
    cutoff = today - timedelta(days=_RECENT_DAYS)
    recent_df = existing_df.filter(
        col(CALL_DATE) >= cutoff
        if CALL_DATE in existing_df.columns
        else called_after(cutoff)
    )
    for calls_df in (recent_df, existing_df):
        latest_ms = calls_df.selectExpr("max(called_at)").first()[0]
        if latest_ms is not None:
            return latest_ms
    return None


def _deduplicate_incidents(df: DataFrame, order_cols: tuple[str, ...]) -> DataFrame:
    # Spark keeps only each task's top row per id before the shuffle, so a heavily duplicated id does not cause skew.
    window = Window.partitionBy("incident_id").orderBy(*map(desc, order_cols))
    ranked_df = df.filter("incident_id IS NOT NULL").withColumn(
        "_rank", row_number().over(window)
    )
    return ranked_df.filter("_rank = 1").drop("_rank")
