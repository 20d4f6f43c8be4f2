"""Cluster patrol areas by their hour-of-day call distribution."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from callcast.functions.clock import DAY_HOURS, to_epoch_hour
from callcast.runtime import materialize

_AREAS_PER_TASK, _FEWEST_TASKS = 50_000, 8
_MAX_STEPS = 10_000


def build_daily_profiles(calls: DataFrame) -> DataFrame:
    """Return each area's total ``calls`` and its ``profile``: the fraction of calls in each UTC hour of the day."""
    hour = pmod(to_epoch_hour("called_at_hour"), DAY_HOURS).alias("hour")
    hourly_counts = (
        calls.filter("patrol_area IS NOT NULL").groupBy("patrol_area", hour).count()
    )
    shares_sql = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in range(DAY_HOURS)
    )
    return hourly_counts.groupBy("patrol_area").agg(
        expr("sum(count) AS calls"), expr(f"array({shares_sql}) AS profile")
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return each area's k-means cluster and distance to the centroid. Clusters are numbered by lowest area id."""
    profiles = materialize(profiles)
    n_areas, n_distinct_profiles = profiles.selectExpr(
        "count(*)", "count(DISTINCT profile)"
    ).first()
    if n_distinct_profiles <= n_clusters:
        return _format_assignments(profiles.withColumn("cluster", xxhash64("profile")))
    # Even with a seed, initialisation depends on partitioning and row order, so make both deterministic.
    partitioned = profiles.repartition(
        max(math.ceil(n_areas / _AREAS_PER_TASK), _FEWEST_TASKS), "patrol_area"
    )
    points = partitioned.sortWithinPartitions("patrol_area").withColumn(
        "features", array_to_vector("profile")
    )
    points = materialize(points)
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=_MAX_STEPS, tol=1e-5, predictionCol="cluster"
    ).fit(points)
    if model.summary.numIter >= _MAX_STEPS:
        raise ArithmeticError(f"The clusters did not settle in {_MAX_STEPS} steps.")
    assignments = model.transform(points).drop("features")
    sizes = model.summary.clusterSizes
    for empty_index in range(n_clusters - sum(size > 0 for size in sizes)):
        assignments = _fill_empty_cluster(assignments, n_clusters + empty_index)
    return _format_assignments(assignments)


def _fill_empty_cluster(assignments: DataFrame, cluster_id: int) -> DataFrame:
    """Fill a cluster that k-means left empty by reassigning the profile farthest from its centroid."""
    farthest = (
        _with_distance(assignments)
        .selectExpr("max(struct(distance, profile)).profile")
        .first()[0]
    )
    updated_cluster = when(col("profile") == lit(farthest), cluster_id).otherwise(
        col("cluster")
    )
    return assignments.withColumn("cluster", updated_cluster)


def _with_distance(assignments: DataFrame) -> DataFrame:
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in range(DAY_HOURS))
    centroid_sql = f"struct(min(patrol_area) AS least_area, cluster AS id, array({means_sql}) AS mean) AS centre"
    # The collected array has only one entry per cluster.
    centroids = (
        assignments.groupBy("cluster")
        .agg(expr(centroid_sql))
        .selectExpr("sort_array(collect_list(centre))")
    )
    squared_diffs = "zip_with(profile, element_at(centres, cluster_no).mean, (share, mean) -> pow(share - mean, 2))"
    return (
        assignments.withColumn("centres", centroids.scalar())
        .selectExpr("*", "int(array_position(centres.id, cluster)) AS cluster_no")
        .selectExpr(
            "*",
            f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
        )
    )


def _format_assignments(assignments: DataFrame) -> DataFrame:
    return _with_distance(assignments).select(
        "patrol_area", "calls", "cluster_no", "distance"
    )
