"""Parquet tables in a single catalog namespace, updated with a write-then-publish protocol.

An append-only table is a regular catalog table and may have been created by another tool. Each batch is staged,
committed with a single rename and then moved into the table. A job that fails before the rename adds nothing, and
the next job completes an interrupted move.

A table that is overwritten, fully or by partition, is a view over a versioned backing table. A single statement
points the view at a new version, so readers see either the old rows or the new ones, never a mix.

Files are never deleted: :meth:`Warehouse.unused_folders` lists what a retention job may remove. Each table must
have a single writer at a time, and the file system must support atomic renames.
"""

from __future__ import annotations

import time
import uuid
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import StructType

from callcast.functions.names import quote_literal
from callcast.operators.joins import join_lookup
from callcast.runtime import materialize_with_metrics, new_scratch_path
from callcast.sources.dataset import STREAM_OPTIONS
from callcast.sources.folders import Folder
from callcast.sources.publishing import (
    NULL_PARTITION,
    VERSION,
    TableEntry,
    partition_clause,
)

Partition = date | int | str | None


@dataclass(frozen=True)
class Appended:
    """The result of an append: the row count and a callable that reads back only the appended rows."""

    row_count: int
    read: Callable[[], DataFrame]


class Warehouse:
    """A namespace such as ``city`` or ``catalog.city``, created at ``location`` if it does not exist."""

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        self.spark, self.namespace = spark, namespace
        spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)"
            + (" LOCATION :folder" if location else ""),
            {"name": namespace, "folder": location},
        )
        self._root = Folder(
            spark, unquote(spark.catalog.getDatabase(namespace).locationUri)
        )
        has_history = any(
            (self._root / name).exists() for name in ("_appended", "_progress")
        )
        if has_history and spark.sql(f"SHOW TABLES IN {namespace}").isEmpty():
            raise RuntimeError(
                f"The catalog has lost the tables in {self._root.path}; it must outlive the session."
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(
            spark, f"callcast_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def qualified(self, name: str) -> str:
        """Return the namespace-qualified table name."""
        return f"{self.namespace}.{name}"

    def exists(self, name: str) -> bool:
        return self._entry(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read a table. For a versioned table, the snapshot stays valid through the next write only."""
        return self.spark.read.table(self.qualified(name))

    def stream(self, name: str) -> DataFrame:
        """Read an append-only table as a stream."""
        return self.spark.readStream.options(**STREAM_OPTIONS).table(
            self.qualified(name)
        )

    def progress_folder(self, name: str, source: str | None = None) -> str:
        """Return the checkpoint location of the stream that writes a table. Rebuilding ``source`` resets it."""
        return (
            (self._entry(source).layout()[0] if source else self._root)
            / "_progress"
            / name
        ).path

    def create(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an append-only table with ``schema``, or add the missing columns if it already exists."""
        if self.exists(name):
            self._entry(name).widen(schema)
        else:
            self._entry(name).create(
                schema, _as_list(partition_by), self._root / name / _new_sortable_name()
            )

    def append(
        self,
        name: str,
        df: DataFrame,
        batch: str | int | None = None,
        partition_by: str | None = None,
        along: Mapping[str, DataFrame] | None = None,
    ) -> Appended:
        """Append all rows or none, creating the table or adding columns as needed. Empty input leaves it unchanged.

        An already committed ``batch`` id is skipped, so replays are idempotent. ``partition_by`` only applies
        to a new table. ``along`` maps other table names to DataFrames to append in the same commit.
        """
        self.finish_appends(name)
        batch_name = _new_sortable_name() if batch is None else f"batch-{batch}"
        empty_result = Appended(0, lambda: df.limit(0))
        if (self._root / "_appended" / name / batch_name).exists():
            return empty_result
        staging_folder = self._root / "_staging" / _new_sortable_name()
        row_count = self._stage(staging_folder, name, df, partition_by)
        for other_name, other_df in (along or {}).items():
            self._stage(staging_folder, other_name, other_df)
        if staging_folder.exists():
            staging_folder.move_to(self._root / "_committed" / name / batch_name)
        files = self.finish_appends(name)

        def read_appended() -> DataFrame:
            folder, _ = self._entry(name).layout()
            return self.spark.read.schema(df.schema).load(
                files, "parquet", basePath=folder.path
            )

        return Appended(row_count, read_appended) if row_count else empty_result

    def finish_appends(self, name: str) -> list[str]:
        """Publish a table's committed but pending batches and return the files moved into that table."""
        files = []
        for batch in (self._root / "_committed" / name).children():
            for staged_table in batch.children():
                table = self._entry(staged_table.name)
                folder, partition_columns = table.layout()
                moved_files = staged_table.move_files_into(folder)
                if partition_columns:
                    table.alter("RECOVER PARTITIONS")
                self.spark.catalog.refreshTable(table.name)
                files += moved_files if staged_table.name == name else []
            batch.move_to(self._root / "_appended" / name / batch.name)
        return files

    def append_stream(
        self, name: str, stream: DataFrame, partition_by: str, start_over: bool = False
    ) -> DataFrame:
        """Append the rows added to ``stream`` since the last run, exactly once, and return the table.

        ``start_over`` runs a full refresh: the stream is reprocessed into a new folder that then replaces the old one.
        """
        self.create(name, stream.schema, partition_by)
        table = self._entry(name)
        folder = (
            self._root / name / _new_sortable_name()
            if start_over
            else table.layout()[0]
        )
        # Each task sorts its rows by partition before writing. Rebalancing bounds the sort and splits skewed partitions.
        rebalanced = stream.hint("rebalance", partition_by)
        writer = rebalanced.writeStream.option(
            "checkpointLocation", (folder / "_progress" / name).path
        )
        writer.trigger(availableNow=True).start(
            folder.path, "parquet", partitionBy=partition_by
        ).awaitTermination()
        if start_over:
            table.alter(f"SET LOCATION {quote_literal(folder.path)}")
        self.spark.catalog.refreshTable(table.name)
        return self.read(name)

    def declare(self, name: str, schema: StructType, partition_by: str) -> None:
        """Create an empty versioned table that supports partition overwrites, if it does not exist."""
        if not self.exists(name):
            self._entry(name).show_version(
                self._versions_for(name, schema, partition_by), 0
            )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the table.

        ``audit`` receives the written rows, read back from storage, and can raise to prevent publishing them.
        """
        version = self._next_version(name)[1] if self.exists(name) else time.time_ns()
        versions_table = self._versions_for(name, df.schema, partition_by)
        folder = _write_version(versions_table, version, df)
        if audit:
            audit(self.spark.read.schema(df.schema).parquet(folder.path))
        self._entry(name).show_version(versions_table, version)
        return self.read(name)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        partitions: Sequence[Partition],
    ) -> None:
        """Atomically overwrite the given partitions with ``df``, leaving the others unchanged."""
        if partitions:
            versions_table, version = self._next_version(name)
            _write_version(versions_table, version, df)
            replaced_values = ", ".join(
                quote_literal(NULL_PARTITION if value is None else str(value))
                for value in partitions
            )
            retain_predicate = f"coalesce(string({partition_by}), '{NULL_PARTITION}') NOT IN ({replaced_values})"
            self._entry(name).show_version(versions_table, version, retain_predicate)

    def upsert(
        self, name: str, updates: DataFrame, keys: Sequence[str], partition_by: str
    ) -> None:
        """Upsert ``updates`` on ``keys``, rewriting only the affected partitions.

        The keys must be non-null and determine the partition.
        """
        updates, (update_count,) = materialize_with_metrics(updates, "count(*)")
        self.declare(name, updates.schema, partition_by)
        partitions = collect_partitions(updates, partition_by)
        existing = self.read(name).filter(partition_filter(partition_by, partitions))
        unchanged = join_lookup(
            existing,
            updates.select(*keys).distinct(),
            keys,
            "left_anti",
            at_most=update_count,
        )
        merged = unchanged.unionByName(updates).hint("rebalance", partition_by)
        self.replace_partitions(name, merged, partition_by, partitions)

    def partitions(self, name: str) -> list[str]:
        """Return a versioned table's partition values as strings, using only catalog metadata."""
        visibility = (
            self._entry(name).partitions_shown()[1] if self.exists(name) else {}
        )
        return sorted(
            path.rpartition("=")[2]
            for path, is_visible in visibility.items()
            if is_visible and "/" in path
        )

    def unused_folders(self) -> list[str]:
        """List folders left by aborted appends and superseded versions. Call only while no job is writing."""
        unused = (self._root / "_staging").children()
        for table_folder in (self._root / "_versions").children():
            if not self.exists(table_folder.name):
                continue
            versions_table, visibility = self._entry(
                table_folder.name
            ).partitions_shown()
            active_folder, partition_columns = versions_table.layout()
            unused += [
                layout
                for layout in table_folder.children()
                if layout.name != active_folder.name
            ]
            paths = [version.name for version in active_folder.children()]
            if len(partition_columns) > 1:
                paths = [
                    f"{path}/{partition.name}"
                    for path in paths
                    for partition in (active_folder / path).children()
                ]
            unused += [
                active_folder / path for path in paths if not visibility.get(path)
            ]
        return [folder.path for folder in unused]

    def _entry(self, name: str) -> TableEntry:
        return TableEntry(self.spark, self.qualified(name))

    def _stage(
        self, batch: Folder, name: str, df: DataFrame, partition_by: str | None = None
    ) -> int:
        """Stage ``df`` with the table's partitioning. If non-empty, prepare the table and add the files to ``batch``."""
        partition_columns = (
            self._entry(name).layout()[1]
            if self.exists(name)
            else _as_list(partition_by)
        )
        observation = Observation()
        folder = self._root / "_staging" / _new_sortable_name()
        df.observe(observation, expr("count(*) AS rows")).write.parquet(
            folder.path, partitionBy=partition_columns
        )
        if row_count := observation.get["rows"]:
            self.create(name, df.schema, partition_by)
            folder.move_to(batch / name)
        return row_count

    def _versions_for(
        self, name: str, schema: StructType, partition_by: str | None
    ) -> TableEntry:
        """Get or create the versioned backing table for this schema and partitioning."""
        layout_hash = (
            f"{zlib.crc32(f'{schema.simpleString()} {partition_by}'.encode()):08x}"
        )
        versions_table = self._entry(f"{name}_versions_{layout_hash}")
        versioned_schema = StructType(list(schema)).add(VERSION, "long")
        versions_table.create(
            versioned_schema,
            [VERSION, *_as_list(partition_by)],
            self._root / "_versions" / name / layout_hash,
        )
        return versions_table

    def _next_version(self, name: str) -> tuple[TableEntry, int]:
        """Return the backing table and its next version number.

        Partitions hidden by the view are dropped first, so every remaining older partition holds current data.
        """
        versions_table, visibility = self._entry(name).partitions_shown()
        if hidden_paths := [
            path for path, is_visible in visibility.items() if not is_visible
        ]:
            # The table is external, so this drops the partition metadata without deleting any files.
            versions_table.alter(
                f"DROP {', '.join(map(partition_clause, hidden_paths))}"
            )
        existing_versions = (
            int(path.partition("/")[0].removeprefix(f"{VERSION}="))
            for path in visibility
        )
        return versions_table, max(
            time.time_ns(), max(existing_versions, default=0) + 1
        )


def collect_partitions(df: DataFrame, partition_by: str) -> list[Partition]:
    """Collect the distinct partition values to the driver. They are dates or buckets, so the list is small."""
    return [row[0] for row in df.select(partition_by).distinct().collect()]


def partition_filter(partition_by: str, partitions: Sequence[Partition]) -> Column:
    """Build a filter that prunes a scan to the given partitions, where ``None`` selects the null partition."""
    in_partitions = col(partition_by).isin(
        [value for value in partitions if value is not None]
    )
    return in_partitions | isnull(partition_by) if None in partitions else in_partitions


def _write_version(versions_table: TableEntry, version: int, df: DataFrame) -> Folder:
    root, (_, *partition_by) = versions_table.layout()
    folder = root / f"{VERSION}={version}"
    df.write.parquet(folder.path, partitionBy=partition_by)
    if paths := (
        [f"{folder.name}/{part.name}" for part in folder.children()]
        if partition_by
        else [folder.name]
    ):
        versions_table.alter(f"ADD {' '.join(map(partition_clause, paths))}")
    return folder


def _as_list(column: str | None) -> list[str]:
    return [column] if column else []


def _new_sortable_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
