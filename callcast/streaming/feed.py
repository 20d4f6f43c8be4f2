"""Streaming tables built from incoming feed responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from callcast.jobs.ingest import quarantine_invalid_input
from callcast.operators.ingest import get_latest_records, exclude_existing_ids
from callcast.runtime import materialize
from callcast.schema import FEED_FIELDS, RECORD_SCHEMA
from callcast.sources.warehouse import Warehouse
from callcast.streaming.live_table import LiveTable

STREAMED_INCIDENTS = "incidents_streamed"
PULL_PROGRESS = "live_pull_progress"

# The salt is part of the join state, so this cannot change once a stream has a checkpoint.
_SALT_BUCKETS_PER_PULL = 16


def build_new_incidents_table(
    warehouse: Warehouse, page_stream: DataFrame, existing: DataFrame
) -> LiveTable:
    """Build a live table that stores each incident not in ``existing`` exactly once, with its source page id.

    Records are deduplicated against the target table, so the stream is stateless and duplicates may arrive
    with any delay. Unparseable pages and records without an id are quarantined.
    """
    warehouse.create(
        STREAMED_INCIDENTS, StructType.fromDDL(f"{RECORD_SCHEMA}, page_id bigint")
    )

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        candidates = get_latest_records(
            quarantine_invalid_input(warehouse, pages)
        ).select(*FEED_FIELDS, "page_id")
        existing_ids = existing.select("incident_id").union(
            warehouse.read(STREAMED_INCIDENTS).select("incident_id")
        )
        warehouse.append(
            STREAMED_INCIDENTS, exclude_existing_ids(candidates, existing_ids), batch_id
        )

    return LiveTable(warehouse, STREAMED_INCIDENTS, page_stream, process_batch)


def build_pull_progress_table(
    warehouse: Warehouse,
    pull_stream: DataFrame,
    page_stream: DataFrame,
    timeout_minutes: int = 10,
) -> LiveTable:
    """Build a live table that left-joins each pull to the pages fetched within ``timeout_minutes``.

    A stream-stream outer join would need a watermark to emit unmatched pulls. Instead, every pull is logged
    immediately alongside the inner join's matches, and readers see that row only while the pull has no match.
    The join key is salted, with each pull replicated across all salt buckets, to spread a large pull's state.
    State is kept on disk because either side may arrive arbitrarily late.
    """
    salted_pulls = pull_stream.selectExpr(
        "pull_id",
        "pulled_at",
        f"explode(sequence(0, {_SALT_BUCKETS_PER_PULL - 1})) AS lane",
    )
    salted_pages = page_stream.selectExpr(
        "pull_id",
        "page_id",
        "result_offset",
        "fetched_at",
        f"pmod(hash(page_id), {_SALT_BUCKETS_PER_PULL}) AS lane",
    )
    matches = (
        salted_pulls.join(salted_pages, ["pull_id", "lane"])
        .filter(
            f"fetched_at BETWEEN pulled_at AND pulled_at + INTERVAL {timeout_minutes} MINUTES"
        )
        .withColumn(
            "wait_ms",
            expr("(unix_micros(fetched_at) - unix_micros(pulled_at)) div 1000"),
        )
        .select("pull_id", "page_id", "result_offset", "wait_ms")
    )
    log = matches.unionByName(pull_stream.select("pull_id"), allowMissingColumns=True)
    warehouse.create(PULL_PROGRESS, log.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The join commits its state only when its output is consumed, so materialize even if a replay skips the append.
        warehouse.append(PULL_PROGRESS, materialize(batch_df), batch_id)

    return LiveTable(
        warehouse,
        PULL_PROGRESS,
        log,
        process_batch,
        _left_join_pulls_to_pages,
        large_state=True,
    )


def _left_join_pulls_to_pages(log: DataFrame) -> DataFrame:
    matches = log.filter("page_id IS NOT NULL")
    unmatched_pulls = (
        log.groupBy("pull_id").agg(expr("count(page_id) AS pages")).filter("pages = 0")
    )
    return matches.unionByName(
        unmatched_pulls.select("pull_id"), allowMissingColumns=True
    )
