"""Streaming detection of repeat-call bursts from the same location."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_millis
from pyspark.sql.types import StructType

from callcast.functions.clock import build_range_filter, utc_date
from callcast.operators.bursts import GAP_MS, detect_bursts
from callcast.operators.ingest import repartition_by_call_date
from callcast.operators.joins import join_lookup
from callcast.runtime import materialize, materialize_with_metrics
from callcast.schema import CALL_DATE
from callcast.sources.warehouse import Warehouse, partition_filter, collect_partitions
from callcast.streaming.live_table import (
    PARTITION,
    LiveTable,
    time_range_filter,
    get_affected_hour_ranges,
)

BURSTS = "live_call_bursts"
PLACED_CALLS = "live_placed_calls"

_BURSTS_SCHEMA = f"location_id bigint, first_ms bigint, last_ms bigint, incidents bigint, {PARTITION} date"
_SLOT = ["location_id", "slot"]


def repeat_calls(
    warehouse: Warehouse, raw_stream: DataFrame, gap_ms: int = GAP_MS
) -> LiveTable:
    """Build a live table of bursts with at least two distinct incidents, including bursts that are still open.

    A call may arrive arbitrarily late and merge two bursts, so no burst is ever final and a session window could
    never evict its state. Instead, calls are stored in a table and each batch recomputes only the affected time
    slots for each location.
    """
    calls = raw_stream.select("location_id", "called_at", "incident_id").dropna()
    warehouse.declare(BURSTS, StructType.fromDDL(_BURSTS_SCHEMA), PARTITION)
    warehouse.create(PLACED_CALLS, repartition_by_call_date(calls).schema, CALL_DATE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(PLACED_CALLS, repartition_by_call_date(batch_df), batch_id)
        bursts = warehouse.read(BURSTS)
        all_calls = warehouse.read(PLACED_CALLS)
        stale_bursts, affected_calls = (
            _get_affected_bursts_and_calls(bursts, all_calls, batch_df, gap_ms)
            if batch_id
            else (bursts, all_calls)
        )
        new_bursts = materialize(
            detect_bursts(affected_calls, gap_ms).withColumn(
                PARTITION, utc_date(timestamp_millis("first_ms"))
            )
        )
        dates = collect_partitions(stale_bursts.unionByName(new_bursts), PARTITION)
        unchanged = bursts.filter(partition_filter(PARTITION, dates)).join(
            stale_bursts, ["location_id", "first_ms"], "left_anti"
        )
        merged = unchanged.unionByName(new_bursts).hint("rebalance", PARTITION)
        warehouse.replace_partitions(BURSTS, merged, PARTITION, dates)

    return LiveTable(warehouse, BURSTS, calls, process_batch, _filter_repeat_bursts)


def _get_affected_bursts_and_calls(
    bursts: DataFrame, all_calls: DataFrame, batch_df: DataFrame, gap_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Return the existing bursts that the batch may extend and all calls needed to recompute them.

    Each time slot is ``gap_ms`` long, so a new call can only link to calls in its own or the two adjacent slots.
    """

    def explode_slots(start: str, end: str) -> str:
        return f"explode(sequence(floor(({start}) / {gap_ms}), floor(({end}) / {gap_ms}))) AS slot"

    def get_hour_ranges(df: DataFrame) -> list[tuple[int, int]]:
        return get_affected_hour_ranges(
            df, f"slot * {gap_ms}", f"(slot + 1) * {gap_ms} - 1"
        )

    affected_slots = batch_df.selectExpr(
        "location_id", explode_slots(f"called_at - {gap_ms}", f"called_at + {gap_ms}")
    ).distinct()
    affected_slots, (slot_count,) = materialize_with_metrics(affected_slots, "count(*)")
    candidate_bursts = bursts.filter(
        build_range_filter("first_ms", get_hour_ranges(affected_slots), until="last_ms")
    )
    matched_bursts = join_lookup(
        candidate_bursts.selectExpr("*", explode_slots("first_ms", "last_ms")),
        affected_slots,
        _SLOT,
        at_most=slot_count,
    )
    stale_bursts = materialize(matched_bursts.select(*bursts.columns).distinct())
    required_slots = materialize(
        affected_slots.union(
            stale_bursts.selectExpr("location_id", explode_slots("first_ms", "last_ms"))
        ).distinct()
    )
    candidate_calls = all_calls.filter(
        time_range_filter(get_hour_ranges(required_slots))
    ).selectExpr("*", f"floor(called_at / {gap_ms}) AS slot")
    return stale_bursts, materialize(
        join_lookup(candidate_calls, required_slots, _SLOT, "left_semi").select(
            *all_calls.columns
        )
    )


def _filter_repeat_bursts(table: DataFrame) -> DataFrame:
    return table.filter("incidents >= 2").selectExpr(
        "location_id",
        "timestamp_millis(first_ms) AS first_call",
        "timestamp_millis(last_ms) AS last_call",
        "incidents",
    )
