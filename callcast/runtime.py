"""Spark session utilities for shared storage, checkpointing and parallelism."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI or tests. The library also works with any other session."""
    builder = SparkSession.builder.appName("callcast")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Listing a year of daily partitions is faster on the driver than in a distributed job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
        # Capturing the Python call site costs several JVM calls per column.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map=defaults | (settings or {})).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set on the session."""
    applied_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in applied_defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in applied_defaults:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="callcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *agg_exprs: str) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return the values of the SQL ``agg_exprs``, observed in the same pass."""
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(agg_exprs))]
    checkpointed_df = materialize(
        df.observe(
            observation,
            *(F.expr(expr).alias(name) for expr, name in zip(agg_exprs, names)),
        )
    )
    metrics = observation.get
    return checkpointed_df, [metrics[name] for name in names]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, defaulting to one per core in local mode."""
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_num_partitions(
    spark: SparkSession, num_rows: int, rows_per_task: int
) -> int:
    """Return a partition count that targets ``rows_per_task``, with :func:`get_shuffle_partitions` as the minimum."""
    return max(get_shuffle_partitions(spark), math.ceil(num_rows / rows_per_task))


def repartition_for_parallelism(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` to the full shuffle partition count before a fan-out or expensive per-row step.

    Adaptive query execution sizes tasks by their input and would coalesce such work into too few partitions.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
