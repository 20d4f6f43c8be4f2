"""A streaming query paired with the target table it maintains."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from callcast.functions.clock import DAY_MS, EPOCH, HOUR_MS, build_range_filter
from callcast.runtime import (
    SHUFFLE_PARTITIONS,
    default_settings,
    get_shuffle_partitions,
)
from callcast.schema import CALL_DATE
from callcast.sources.warehouse import Warehouse, partition_filter

PARTITION = "part"
AREA_BUCKETS = 32

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by a streaming query.

    ``apply`` writes each micro-batch of ``stream`` to the table ``name``; ``view`` transforms the table on read.
    ``large_state`` keeps state in RocksDB instead of on the heap, unless the session configures a state store.
    """

    warehouse: Warehouse
    name: str
    stream: DataFrame
    apply: Callable[[DataFrame, int], object]
    view: Callable[[DataFrame], DataFrame] = lambda df: df
    output_mode: str = "append"
    large_state: bool = False

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process micro-batches in the background until the returned query is stopped."""
        return self._start(processingTime=interval)

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self.view(self.warehouse.read(self.name).drop(PARTITION))

    def _start(self, **trigger) -> StreamingQuery:
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.warehouse.progress_folder(self.name))
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        spark = self.stream.sparkSession
        settings = {
            SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
            **(_ROCKSDB_STATE_CONFIG if self.large_state else {}),
        }
        # A query copies the session config when it starts, so the original settings can be restored immediately.
        with default_settings(spark, settings):
            return writer.start()


def build_upsert_table(
    warehouse: Warehouse,
    name: str,
    aggregate: DataFrame,
    keys: Sequence[str],
    partition: Column,
    **options,
) -> LiveTable:
    """Build a live table with one row per key of a streaming ``aggregate``, upserting changed rows in each batch.

    The rows hold totals rather than deltas, so replaying a batch is idempotent.
    """
    updates = aggregate.withColumn(PARTITION, partition)
    warehouse.declare(name, updates.schema, PARTITION)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.upsert(name, batch_df, keys, PARTITION)

    return LiveTable(
        warehouse, name, updates, upsert_batch, output_mode="update", **options
    )


def get_affected_hour_ranges(
    df: DataFrame, start: str = "called_at", end: str = "called_at"
) -> list[tuple[int, int]]:
    """Return half-open, hour-aligned ranges in epoch milliseconds that cover each row's ``start`` to ``end``."""
    hours = df.selectExpr(
        f"floor(({start}) / {HOUR_MS}) AS first", f"floor(({end}) / {HOUR_MS}) AS last"
    )
    # Collects at most one row per calendar hour to the driver.
    return [
        (first * HOUR_MS, (last + 1) * HOUR_MS)
        for first, last in hours.groupBy("first").max("last").collect()
    ]


def time_range_filter(ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a filter that prunes a date-partitioned call table to partitions and row groups overlapping ``ranges``."""
    days = {
        day
        for start, end in ranges
        for day in range(start // DAY_MS, (end - 1) // DAY_MS + 1)
    }
    return partition_filter(
        CALL_DATE, [EPOCH + timedelta(days=day) for day in days]
    ) & build_range_filter("called_at", ranges)


def area_bucket(warehouse: Warehouse, name: str) -> Column:
    """The partition of a table that is keyed by patrol area: one of ``spark.callcast.areaBuckets``.

    More buckets make a small batch rewrite less. The number is fixed once the table has rows.
    """
    num_buckets = int(
        warehouse.spark.conf.get("spark.callcast.areaBuckets", str(AREA_BUCKETS))
    )
    for partition in warehouse.partitions(name):
        if not partition.endswith(f"-of-{num_buckets}"):
            raise ValueError(
                f"{name} has the bucket {partition}, so it cannot go on with {num_buckets} buckets."
            )
    return expr(f"concat(pmod(hash(patrol_area), {num_buckets}), '-of-{num_buckets}')")
