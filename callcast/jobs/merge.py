"""Jobs that merge changes into a keyed table, rewriting only the affected partitions."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from callcast.functions.clock import (
    DAY_MS,
    build_range_filter,
    date_to_epoch_ms,
    utc_date,
)
from callcast.operators.cleaning import clean_calls
from callcast.operators.counts import filter_complete_days, gold_counts
from callcast.operators.ingest import (
    ARRIVAL_ORDER_COLUMNS,
    repartition_by_call_date,
    get_current_rows,
    get_latest_records,
    with_call_date,
)
from callcast.operators.joins import join_lookup
from callcast.runtime import (
    repartition_for_parallelism,
    materialize,
    materialize_with_metrics,
)
from callcast.schema import CALL_DATE, FEED_FIELDS, GOLD, SERIES_KEYS, SILVER
from callcast.sources.feed import parse_records
from callcast.sources.warehouse import Warehouse, partition_filter, collect_partitions

CURRENT_INCIDENTS = "incidents_current"
GOLD_BY_DATE = "hourly_call_counts_by_date"


def build_current_incidents(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Write the current incidents table: one row per incident, taken from its latest load."""
    current = get_current_rows(bronze).selectExpr(*FEED_FIELDS, "'kept' AS origin")
    warehouse.replace(CURRENT_INCIDENTS, repartition_by_call_date(current), CALL_DATE)


def merge_incidents(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Upsert the latest record for each incident and return the updated table.

    ``origin`` records where an id has been seen: 'kept' (table only), 'inserted' (feed only) or 'matched' (both).
    Only the affected date partitions are rewritten, and they are published atomically.
    """
    target = warehouse.read(CURRENT_INCIDENTS)
    latest = with_call_date(
        get_latest_records(parse_records(pages, *ARRIVAL_ORDER_COLUMNS)).select(
            *FEED_FIELDS
        )
    )
    latest, (row_count, *id_range) = materialize_with_metrics(
        latest, "count(*)", "min(incident_id)", "max(incident_id)"
    )
    join_by_id = partial(
        join_lookup,
        lookup=latest.select("incident_id"),
        on=["incident_id"],
        at_most=row_count,
    )
    candidates = target.select("incident_id", "origin", CALL_DATE).filter(
        col("incident_id").between(*id_range)
    )
    matched = materialize(join_by_id(candidates, how="left_semi"))
    changes = latest.join(matched.drop(CALL_DATE), "incident_id", "left").withColumn(
        "origin", expr("if(origin IN ('kept', 'matched'), 'matched', 'inserted')")
    )
    # A corrected call time can move a row to another partition, so rewrite its old partition too.
    dates = collect_partitions(
        latest.select(CALL_DATE).union(matched.select(CALL_DATE)), CALL_DATE
    )
    unchanged = join_by_id(
        target.filter(partition_filter(CALL_DATE, dates)), how="left_anti"
    )
    merged = unchanged.unionByName(changes.hint("rebalance", CALL_DATE))
    warehouse.replace_partitions(CURRENT_INCIDENTS, merged, CALL_DATE, dates)
    return warehouse.read(CURRENT_INCIDENTS).drop(CALL_DATE)


def update_gold(warehouse: Warehouse, today: date, rebuild: bool = False) -> None:
    """Incrementally update gold from silver, recomputing only the dates that may have changed.

    These are the dates with new silver rows and the dates between the old and new cutoff. A checkpointed stream
    over silver tracks the former, so none are missed if a job is interrupted.
    """
    silver = warehouse.read(SILVER)
    processed_batches = []

    def recompute_counts(changed_dates: list[date | None], full_refresh: bool) -> None:
        existing_dates = [
            date.fromisoformat(partition) for partition in warehouse.partitions(GOLD)
        ]
        if full_refresh or not existing_dates:
            warehouse.replace(GOLD, _by_date(gold_counts(silver, today)), CALL_DATE)
        else:
            completed_dates = (
                existing_dates[-1] + timedelta(days=offset)
                for offset in range(1, (today - existing_dates[-1]).days)
            )
            incomplete_dates = (day for day in existing_dates if day >= today)
            dates = sorted(
                {
                    *(day for day in changed_dates if day and day < today),
                    *completed_dates,
                    *incomplete_dates,
                }
            )
            counts = gold_counts(
                silver.filter(partition_filter(CALL_DATE, dates)), today
            )
            warehouse.replace_partitions(GOLD, _by_date(counts), CALL_DATE, dates)
        processed_batches.append(changed_dates)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        recompute_counts(
            collect_partitions(batch, CALL_DATE) if batch_id else [],
            full_refresh=not batch_id,
        )

    writer = (
        warehouse.stream(SILVER)
        .select(CALL_DATE)
        .writeStream.foreachBatch(process_batch)
    )
    writer = writer.option(
        "checkpointLocation", warehouse.progress_folder(GOLD, source=SILVER)
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    if not processed_batches:
        recompute_counts([], rebuild)


def build_gold_by_date(warehouse: Warehouse, bronze: DataFrame, today: date) -> None:
    """Write date-partitioned hourly counts directly from bronze, as the target table for :func:`merge_gold`."""
    warehouse.replace(
        GOLD_BY_DATE, _by_date(gold_counts(clean_calls(bronze), today)), CALL_DATE
    )


def merge_gold(
    warehouse: Warehouse,
    existing: DataFrame,
    batch: DataFrame,
    last_run: date,
    today: date,
) -> DataFrame:
    """Upsert the counts for a ``batch`` that is not yet in ``existing`` and return the keys that changed.

    Only the batch's dates and the dates completed since ``last_run`` can differ. Their counts are recomputed
    rather than incremented, so merging the same batch again is a no-op.
    """
    completed_dates = (
        last_run + timedelta(days=offset) for offset in range((today - last_run).days)
    )
    dates = sorted(
        {
            *collect_partitions(
                filter_complete_days(clean_calls(batch), today), CALL_DATE
            ),
            *completed_dates,
        }
    )
    calls = clean_calls(existing.unionByName(batch, allowMissingColumns=True))
    spans = [(date_to_epoch_ms(day), date_to_epoch_ms(day) + DAY_MS) for day in dates]
    affected_calls = calls.filter(
        build_range_filter("called_at", spans) & partition_filter(CALL_DATE, dates)
    )
    keys = [*SERIES_KEYS, "called_at_hour"]
    old_counts = warehouse.read(GOLD_BY_DATE).filter(partition_filter(CALL_DATE, dates))
    changes = materialize(
        gold_counts(affected_calls, today)
        .join(old_counts.selectExpr(*keys, "call_count AS old_count"), keys, "left")
        .filter("old_count IS DISTINCT FROM call_count")
        .select(*keys, "old_count", "call_count")
    )
    warehouse.upsert(
        GOLD_BY_DATE, _with_date(changes.drop("old_count")), keys, CALL_DATE
    )
    return changes


def _by_date(counts: DataFrame) -> DataFrame:
    return repartition_for_parallelism(_with_date(counts), CALL_DATE)


def _with_date(counts: DataFrame) -> DataFrame:
    return counts.withColumn(CALL_DATE, utc_date("called_at_hour"))
