"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from callcast.runtime import new_scratch_path

WHITE_SPACE = r"\x20\x09-\x0D"


def select_text_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id`` as a bigint, ``text`` with nulls replaced by empty strings, and any ``extra_cols``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("bigint"), text.alias("text"), *extra_cols)


def deduplicate_by_id(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per id, preserving all columns.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is kept. Only the
    ids are shuffled unless there are duplicates.
    """
    valid_docs = docs.filter(col(key).isNotNull())
    if valid_docs.groupBy(key).count().filter("count > 1").isEmpty():
        return valid_docs
    sort_key = struct("text", to_json(struct("*")))
    return (
        valid_docs.groupBy(key)
        .agg(max_by(struct("*"), sort_key).alias("chosen"))
        .select("chosen.*")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to compressed Parquet in shared scratch storage and read it back, so it survives executor loss."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_summary(df: DataFrame, summary: DataFrame, on: str | list[str]) -> DataFrame:
    """Join ``df`` to a ``summary`` with one row per key, allowing Spark to split skewed keys across tasks.

    The summary is materialized because adaptive query execution cannot split a join that shares its shuffle with
    an aggregation.
    """
    return df.join(materialize(summary).hint("shuffle_hash"), on)


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files from completed jobs so that they do not accumulate on disk.

    Spark detects unused shuffles through garbage collection, which it otherwise triggers every 30 minutes.
    """
    # Spark's listeners retain the last query's plan until another query runs.
    spark.range(0).collect()
    spark.sparkContext._jvm.System.gc()


def hash_sample(df: DataFrame, at_most: int, *keys: str) -> DataFrame:
    """Sample deterministically by a hash of ``keys``, returning about ``at_most`` rows and never more."""
    key_hash = pmod(xxhash64(*keys), lit(2**53))
    fraction = at_most / max(df.count(), 1)
    return df.filter(key_hash < fraction * 2**53).orderBy(key_hash).limit(at_most)


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the exclusive running total of ``amount`` per ``partition_by`` group in ``order_by`` order.

    Rows are range-partitioned and each range is summed independently, so a large group is spread over many tasks.
    Only one subtotal per range is combined. ``df`` is read twice, and ``partition_by`` columns must not contain nulls.
    """
    ranges = materialize(
        df.repartitionByRange(*partition_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    keys = [*partition_by, "_range"]

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], order_cols: Sequence[str | Column]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    subtotals = ranges.groupBy(*keys).agg(F.sum(amount).alias("_subtotal"))
    offsets = subtotals.select(
        *keys, sum_preceding(col("_subtotal"), partition_by, ["_range"]).alias("_base")
    )
    totals = ranges.join(offsets, keys).withColumn(
        output_col, col("_base") + sum_preceding(amount, keys, order_by)
    )
    return totals.select(*df.columns, output_col)
