"""Batch and streaming readers for the input tables in a data directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from callcast import schema

TABLE_SCHEMAS = {
    "incidents_bronze": schema.BRONZE_SCHEMA,
    "feed_pulls": schema.PULLS_SCHEMA,
    "feed_pages": schema.PAGES_SCHEMA,
    "dashboard_requests": schema.REQUESTS_SCHEMA,
    "district_boundaries": schema.BOUNDARIES_SCHEMA,
    "boundary_files": schema.BOUNDARY_FILES_SCHEMA,
    "district_colors": schema.COLORS_SCHEMA,
}

STREAM_OPTIONS = {
    # Split a large backlog into several micro-batches so that an interruption does not lose all progress.
    "maxBytesPerTrigger": str(512 * 2**30),
    # By default Spark ignores files with a modification time more than a week older than the newest file's.
    "maxFileAge": "36500d",
}


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, as_stored: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory.

    Uses the declared schema, or infers it from the files if ``as_stored`` is set.
    """
    reader = spark.read if as_stored else spark.read.schema(TABLE_SCHEMAS[table_name])
    return reader.parquet(f"{_escape_glob(data_dir)}/{table_name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, **options: str
) -> DataFrame:
    """Read an input table as a file stream, with any additional file source ``options``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).options(
        **STREAM_OPTIONS | options
    )
    # A literal path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{_escape_glob(data_dir)}/{{{table_name}.parquet}}")


def _escape_glob(path: str) -> str:
    """Escape the characters that Spark would interpret as glob syntax."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(path))
