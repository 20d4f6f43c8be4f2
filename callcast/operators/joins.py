"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from callcast.runtime import materialize_with_metrics, get_shuffle_partitions

# Assumes rows of a few numeric columns, which gives a hash table of tens of megabytes.
BROADCAST_ROWS = 1_000_000
_MAX_HOT_KEYS = 1_000


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    weight: str = "1",
    at_most: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with one row per key; ``how`` is inner, left, left_semi or left_anti.

    The lookup is materialized and counted first; for rows with arrays, ``weight`` is a SQL expression for their
    length. Up to ``spark.callcast.broadcastRows`` it is broadcast to avoid shuffling the facts. Above that, both
    sides are shuffled with the hot keys salted. Pass a known upper bound on its size as ``at_most`` to save a job.
    """
    broadcast_threshold = int(
        facts.sparkSession.conf.get("spark.callcast.broadcastRows", str(BROADCAST_ROWS))
    )
    if at_most is None or at_most > broadcast_threshold:
        lookup, (at_most,) = materialize_with_metrics(
            lookup, f"coalesce(sum({weight}), 0)"
        )
    if at_most <= broadcast_threshold:
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts each hot key across many tasks and replicates its lookup row for every salt.

    The salt is derived from the fact row's source partition id, so it is deterministic across task retries.
    """
    num_salts = get_shuffle_partitions(facts.sparkSession)
    lookup = lookup.withColumns(
        {key: col(key).cast(facts.schema[key].dataType) for key in on}
    )
    is_hot = xxhash64(*on).isin(_find_hot_key_hashes(facts, on, num_salts))
    salted_df = facts.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    replicated_df = lookup.withColumn("_salt", explode(salt_values)).hint("merge")
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _find_hot_key_hashes(
    facts: DataFrame, on: Sequence[str], num_partitions: int
) -> list[int]:
    """Return hashes of the keys that would fill at least half an average partition, using a top-k sketch."""
    sketch_df = facts.select(xxhash64(*on).alias("key")).selectExpr(
        "count(*)", f"approx_top_k(key, {_MAX_HOT_KEYS})"
    )
    row_count, top_keys = sketch_df.first()
    return [
        entry["item"]
        for entry in top_keys
        if entry["count"] * 2 * num_partitions >= row_count
    ]
