"""Maintenance jobs that build derived tables from bronze without modifying it."""

from pyspark.sql import DataFrame

from callcast.operators.cleaning import split_valid_and_rejected
from callcast.operators.id_filter import IdFilter
from callcast.operators.quality import without_repeats
from callcast.sources.warehouse import Warehouse

COMPACTED = "incidents_compacted"
STRICT_SILVER = "incidents_silver_strict"
REJECTED_CALLS = "quarantine_calls"
KNOWN_IDS = "known_id_filter"


def compact(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Write deduplicated bronze calls partitioned by call date, publishing only if the row counts reconcile."""

    def validate_row_count(written: DataFrame) -> None:
        expected = bronze.count()
        actual = written.selectExpr("coalesce(sum(copies), 0)").first()[0]
        if actual != expected:
            raise RuntimeError(
                f"The compacted calls stand for {actual} rows instead of {expected}."
            )

    compacted = without_repeats(bronze).hint("rebalance", "called_at_date")
    return warehouse.replace(COMPACTED, compacted, "called_at_date", validate_row_count)


def build_strict_silver(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Write valid calls to the strict silver table, quarantine the rest and return the quarantine table."""
    valid, rejected = split_valid_and_rejected(bronze)
    warehouse.replace(STRICT_SILVER, valid)
    return warehouse.replace(REJECTED_CALLS, rejected)


def update_id_filter(
    warehouse: Warehouse, bronze: DataFrame, load: DataFrame | None = None
) -> IdFilter:
    """Save and return a membership filter of the ids in ``bronze``.

    If ``load`` holds the rows appended to ``bronze`` since the last save, the filter is updated from those rows
    alone. Once it exceeds its capacity, it is rebuilt at a larger size.
    """
    id_filter = None
    if load is not None and warehouse.exists(KNOWN_IDS):
        id_filter = IdFilter.from_table(warehouse.read(KNOWN_IDS)).including(load)
    if id_filter is None or id_filter.overfull:
        id_filter = IdFilter.of(bronze)
    return IdFilter.from_table(warehouse.replace(KNOWN_IDS, id_filter.to_table()))
