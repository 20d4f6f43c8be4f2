"""Append-only jobs that ingest feed records into the bronze table. Existing rows are never modified."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import StructType

from callcast.operators.ingest import (
    ARRIVAL_ORDER_COLUMNS,
    OVERLAP_DAYS,
    repartition_by_call_date,
    called_after,
    filter_new_records,
    get_latest_records,
    exclude_existing_ids,
    get_ingest_start_date,
    with_load_day,
)
from callcast.operators.joins import join_lookup
from callcast.operators.new_fields import promote_extras_to_columns
from callcast.runtime import repartition_for_parallelism, materialize
from callcast.schema import BRONZE, CALL_DATE, FEED_FIELDS
from callcast.sources.feed import (
    parse_pages,
    parse_records,
    parse_records_with_extras,
    explode_records,
)
from callcast.sources.warehouse import Appended, Warehouse

INGESTED_PAGES = "ingested_pages"
UNREADABLE_PAGES = "quarantine_pages"
RECORDS_WITHOUT_ID = "quarantine_records"

# Either pre-fetched pages or a function that fetches the pages of calls since a given date.
Feed = DataFrame | Callable[[date], DataFrame]

log = logging.getLogger(__name__)


def import_calls(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Seed the bronze table from ``bronze``, partitioned by call date, unless it already contains calls."""
    if (existing := _read_table_if_exists(warehouse)) is None:
        warehouse.create(BRONZE, repartition_by_call_date(bronze).schema, CALL_DATE)
    if existing is None or existing.isEmpty():
        warehouse.append(BRONZE, _apply_partition_layout(warehouse, bronze))


def ingest(
    warehouse: Warehouse,
    feed: Feed,
    today: date,
    overlap_days: int = OVERLAP_DAYS,
    all_fields: bool = True,
) -> Appended:
    """Append recent records with new ids, loading the last 90 days if the table is missing or empty.

    Duplicates within the batch and records without an id are kept. Ingested pages are recorded in the same commit
    and skipped afterwards, so restarts are idempotent and new pages can be loaded at any time. Undeclared fields
    are added to the table as typed columns unless ``all_fields`` is false.
    """
    existing = _read_table_if_exists(warehouse)
    start_date = get_ingest_start_date(existing, today, overlap_days)
    pages = _fetch_pages(feed, start_date).withColumn(
        "digest", xxhash64("pull_id", "result_offset", "fetched_at", "body")
    )
    page_key = ["page_id", "digest"]
    if warehouse.exists(INGESTED_PAGES):
        pages = join_lookup(
            pages, warehouse.read(INGESTED_PAGES), page_key, "left_anti"
        )
    if all_fields:
        batch = filter_new_records(
            parse_records_with_extras(repartition_for_parallelism(pages, "digest")),
            existing,
            start_date,
        )
        batch = promote_extras_to_columns(
            materialize(batch), StructType() if existing is None else existing.schema
        )
    else:
        batch = filter_new_records(parse_records(pages), existing, start_date)
    return _append(warehouse, batch, today, {INGESTED_PAGES: pages.select(page_key)})


def ingest_distinct(warehouse: Warehouse, feed: Feed, today: date) -> Appended:
    """Ingest idempotently, dropping exact duplicates and appending only records that have an id.

    Unreadable pages and records without an id are quarantined first, so an interrupted run loses no data.
    """
    existing = _read_table_if_exists(warehouse)
    start_date = get_ingest_start_date(existing, today)
    valid_records = quarantine_invalid_input(
        warehouse, _fetch_pages(feed, start_date)
    ).select(*FEED_FIELDS)
    return _append(
        warehouse,
        filter_new_records(valid_records.distinct(), existing, start_date),
        today,
    )


def backfill(warehouse: Warehouse, pages: DataFrame, today: date) -> Appended:
    """Append the latest record of each missing incident that predates the daily ingest window."""
    existing = _read_table_if_exists(warehouse)
    late_records = parse_records(pages, *ARRIVAL_ORDER_COLUMNS).filter(
        ~called_after(get_ingest_start_date(existing, today))
    )
    return _append(
        warehouse,
        exclude_existing_ids(
            get_latest_records(late_records).select(*FEED_FIELDS), existing
        ),
        today,
    )


def quarantine_invalid_input(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Idempotently quarantine unreadable pages and records without an id, and return the remaining records.

    The returned records include ``ARRIVAL_ORDER_COLUMNS``. Each page is parsed once for all three outputs.
    """
    parsed = materialize(
        parse_pages(pages).withColumn("body", expr("if(features IS NULL, body, NULL)"))
    )
    records = explode_records(parsed, *ARRIVAL_ORDER_COLUMNS)
    _quarantine(
        warehouse,
        UNREADABLE_PAGES,
        parsed.filter("features IS NULL").drop("features"),
        ["page_id"],
    )
    _quarantine(
        warehouse,
        RECORDS_WITHOUT_ID,
        records.filter("incident_id IS NULL"),
        ["page_id", "place"],
    )
    return records.filter("incident_id IS NOT NULL")


def _quarantine(
    warehouse: Warehouse, name: str, df: DataFrame, join_keys: list[str]
) -> None:
    new_rows = (
        df
        if (existing := _read_table_if_exists(warehouse, name)) is None
        else df.join(existing, join_keys, "left_anti")
    )
    log.info(
        "Set %d rows aside in %s",
        warehouse.append(name, new_rows).row_count,
        warehouse.qualified(name),
    )


def _read_table_if_exists(warehouse: Warehouse, name: str = BRONZE) -> DataFrame | None:
    """Finalize any committed appends and read the table, or return None if it does not exist."""
    warehouse.finish_appends(name)
    return warehouse.read(name) if warehouse.exists(name) else None


def _fetch_pages(feed: Feed, start_date: date) -> DataFrame:
    return feed if isinstance(feed, DataFrame) else feed(start_date)


def _apply_partition_layout(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Partition calls by call date, unless another tool created the bronze table without that column."""
    is_partitioned = (
        not warehouse.exists(BRONZE) or CALL_DATE in warehouse.read(BRONZE).columns
    )
    return repartition_by_call_date(calls) if is_partitioned else calls


def _append(
    warehouse: Warehouse,
    batch: DataFrame,
    today: date,
    side_tables: dict[str, DataFrame] | None = None,
) -> Appended:
    df = _apply_partition_layout(warehouse, with_load_day(batch, today))
    appended = warehouse.append(BRONZE, df, partition_by=CALL_DATE, along=side_tables)
    log.info("Appended %d rows to %s", appended.row_count, warehouse.qualified(BRONZE))
    return Appended(appended.row_count, lambda: appended.read().drop(CALL_DATE))
