"""Shared input loaders for the plans. ``today`` defaults to the current UTC date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from callcast.functions.clock import date_or_today
from callcast.jobs.ingest import import_calls
from callcast.operators.cleaning import clean_calls
from callcast.operators.counts import filter_complete_days, gold_counts
from callcast.operators.panel import Panel
from callcast.schema import BRONZE, SERIES_KEYS
from callcast.sources.dataset import read_table, stream_table
from callcast.sources.warehouse import Warehouse


def read_bronze(
    spark: SparkSession, data_dir: str, as_stored: bool = False
) -> DataFrame:
    """Read the raw calls. Set ``as_stored`` when copying whole rows to preserve any extra columns."""
    return read_table(spark, data_dir, BRONZE, as_stored)


def read_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, BRONZE)


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_calls(read_bronze(spark, data_dir))


def load_complete_silver(
    spark: SparkSession, data_dir: str, today: date | None
) -> DataFrame:
    """Return the cleaned calls dated before ``today``."""
    return filter_complete_days(silver(spark, data_dir), date_or_today(today))


def gold(
    spark: SparkSession,
    data_dir: str,
    today: date | None,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    return gold_counts(silver(spark, data_dir), date_or_today(today), keys)


def load_panel(
    spark: SparkSession,
    data_dir: str,
    today: date | None,
    keys: Sequence[str] = SERIES_KEYS,
) -> Panel:
    return Panel.of(gold(spark, data_dir, today, keys), keys)


def warehouse(spark: SparkSession, namespace: str | None) -> Warehouse:
    """Get or create the warehouse in ``namespace``, or return a scratch warehouse if no namespace is given."""
    return Warehouse(spark, namespace) if namespace else Warehouse.scratch(spark)


def warehouse_with_calls(
    spark: SparkSession, data_dir: str, namespace: str | None
) -> Warehouse:
    """Return a warehouse, seeding a writable bronze table from ``data_dir`` if it has none."""
    target = warehouse(spark, namespace)
    import_calls(target, read_bronze(spark, data_dir, as_stored=True))
    return target


def warehouse_with_plain_copy(
    spark: SparkSession, data_dir: str, namespace: str | None
) -> Warehouse:
    """Return a warehouse, seeding bronze if absent as an external tool would: source columns only, unpartitioned."""
    target = warehouse(spark, namespace)
    read_bronze(spark, data_dir, as_stored=True).write.saveAsTable(
        target.qualified(BRONZE), "parquet", mode="ignore"
    )
    return target
