"""Catalog DDL for the warehouse. All table metadata is stored in the Spark catalog."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from callcast.functions.names import quote_literal, quoted
from callcast.runtime import default_settings
from callcast.sources.folders import Folder

VERSION = "callcast_version"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Disable variable substitution, as column names may come from the feed, and skip file stats in partition recovery.
_SETTINGS = {
    "spark.sql.variable.substitute": "false",
    "spark.sql.hive.gatherFastStats": "false",
}


class TableEntry:
    """A catalog table or view, identified by its qualified name."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self.name = spark, name

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self.name)

    def layout(self) -> tuple[Folder, list[str]]:
        """Return the table's location and partition columns. It must be an unbucketed Parquet table."""
        metadata = self._describe()
        if (
            metadata.get("provider", "").lower() != "parquet"
            or "num_buckets" in metadata
        ):
            raise ValueError(f"{self.name} is not a Parquet table without buckets.")
        return Folder(self._spark, metadata["location"]), metadata.get(
            "partition_columns", []
        )

    def create(
        self, schema: StructType, partition_by: Sequence[str], folder: Folder
    ) -> None:
        """Create an external table at ``folder`` if the table does not exist."""
        folder.create()
        partition_ddl = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        columns = _columns_ddl(schema.fields)
        location = quote_literal(folder.path)
        self._run(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet {partition_ddl} LOCATION {location}"
        )

    def widen(self, schema: StructType) -> None:
        """Add any columns of ``schema`` that are missing from the table. Type changes are rejected."""
        existing = self._spark.table(self.name).schema.toNullable()
        incoming = schema.toNullable()
        for field in incoming:
            if (
                field.name in existing.names
                and field.dataType != existing[field.name].dataType
            ):
                raise ValueError(
                    f"{self.name} stores {existing[field.name].simpleString()}, not {field.simpleString()}"
                )
        if new_fields := [
            field for field in incoming if field.name not in existing.names
        ]:
            self.alter(f"ADD COLUMNS ({_columns_ddl(new_fields)})")

    def alter(self, clause: str) -> None:
        self._run(f"ALTER TABLE {self.name} {clause}")

    def show_version(
        self, versions_table: TableEntry, version: int, retain_predicate: str = "false"
    ) -> None:
        """Atomically point this view at ``version``, plus any older rows that match ``retain_predicate``."""
        predicate = (
            f"{VERSION} = {version} OR {VERSION} < {version} AND {retain_predicate}"
        )
        action = "ALTER" if self.exists() else "CREATE"
        self._run(
            f"{action} VIEW {self.name} AS SELECT * EXCEPT ({VERSION}) FROM {versions_table.name} WHERE {predicate}"
        )

    def partitions_shown(self) -> tuple[TableEntry, dict[str, bool]]:
        """Return this view's backing table and a map from each partition path to its visibility in the view."""
        view_match = re.fullmatch(
            r"SELECT \* EXCEPT \S+ FROM (\S+) WHERE (.*)",
            self._describe().get("view_text", ""),
        )
        if not view_match:
            raise ValueError(
                f"{self.name} was made by another tool or by appending, and is not replaced."
            )
        versions_table = TableEntry(self._spark, view_match[1])
        value_exprs = (
            f"str_to_map(partition, '/', '=')['{column}'] AS {column}"
            for column in versions_table.layout()[1]
        )
        partitions = self._run(f"SHOW PARTITIONS {versions_table.name}").selectExpr(
            "partition", *value_exprs
        )
        return versions_table, dict(
            partitions.selectExpr("partition", view_match[2]).collect()
        )

    def _describe(self) -> dict:
        return json.loads(
            self._run(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()[0][0]
        )

    def _run(self, statement: str) -> DataFrame:
        with default_settings(self._spark, _SETTINGS):
            return self._spark.sql(statement)


def partition_clause(path: str) -> str:
    """Convert a partition path such as ``a=1/b=2`` to ``PARTITION (a = '1', b = '2')``."""
    segments = (segment.partition("=") for segment in path.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {quote_literal(value)}' for column, _, value in segments)})"


def _columns_ddl(fields: Sequence[StructField]) -> str:
    def comment_clause(field: StructField) -> str:
        return (
            f" COMMENT {quote_literal(field.metadata['comment'])}"
            if "comment" in field.metadata
            else ""
        )

    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}{comment_clause(field)}"
        for field in fields
    )
