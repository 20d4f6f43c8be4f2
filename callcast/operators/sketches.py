"""Approximate aggregations using mergeable sketches, which are built per task and shuffled in place of rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg

from callcast.operators.panel import Panel
from callcast.schema import ALL, DISTRICT_KEYS, SERIES_KEYS

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# A KLL sketch of this size has a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4000
# This many counters per top-k location keeps the count error below 8% of the share threshold.
_COUNTERS_PER_LOCATION = 45
_LANES = 512


def rolling_distinct_locations(silver: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct locations over the ``days`` days ending on each date, per district and citywide ('ALL')."""
    daily_sketches = (
        silver.filter("location_id IS NOT NULL AND called_at IS NOT NULL")
        .groupBy("council_district", expr("called_at_date AS window_end"))
        .agg(hll_sketch_agg("location_id", _DISTINCT_PRECISION).alias("sketch"))
    )
    panel = Panel.of(daily_sketches, DISTRICT_KEYS, "window_end", "sketch")
    with_citywide = panel.cells.withColumn(
        "council_district", expr(f"explode(array(council_district, '{ALL}'))")
    )
    exploded = with_citywide.withColumn(
        "step", expr(f"explode(sequence(step, least(step + {days - 1}, {panel.last})))")
    )
    date_spine = (
        with_citywide.select("council_district")
        .distinct()
        .selectExpr("*", f"explode(sequence({panel.first}L, {panel.last}L)) AS step")
    )
    window_sketches = (
        exploded.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("council_district", panel.time())
        .agg(expr("hll_union_agg(value, true) AS sketch"))
    )
    # A self-union forces the estimate to use only the registers, making it independent of row order.
    locations = expr("hll_sketch_estimate(hll_union(sketch, sketch)) AS locations")
    return window_sketches.select("council_district", "window_end", locations)


def response_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the count and approximate percentiles of finite, non-negative response times per series."""
    sketches = _build_group_sketches(
        silver.filter("response_minutes >= 0 AND response_minutes < double('inf')"),
        SERIES_KEYS,
        build=f"kll_sketch_agg_double(response_minutes, {_QUANTILE_SKETCH_SIZE})",
        merge="kll_merge_agg_double(sketch)",
    )
    quantiles = (
        f"kll_sketch_get_quantile_double(sketch, {percentile / 100}D) AS p{percentile}"
        for percentile in percentiles
    )
    return sketches.selectExpr(*SERIES_KEYS, "row_count AS calls", *quantiles)


def frequent_locations(silver: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find locations that account for approximately ``min_share`` or more of their district's calls.

    The threshold is 10% below ``min_share``, so that sketch error cannot exclude a qualifying location.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1 / threshold)
    sketches = _build_group_sketches(
        silver.filter("location_id IS NOT NULL"),
        DISTRICT_KEYS,
        build=f"approx_top_k_accumulate(location_id, {_COUNTERS_PER_LOCATION * top_k})",
        merge=f"approx_top_k_combine(sketch, {_COUNTERS_PER_LOCATION * top_k})",
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (location_id, calls)"
    )
    estimates = sketches.selectExpr(
        "council_district", top_k_expr, "row_count AS district_calls"
    )
    return estimates.filter(f"calls >= {threshold}D * district_calls")


def _build_group_sketches(
    df: DataFrame, keys: Sequence[str], build: str, merge: str
) -> DataFrame:
    """Compute the ``row_count`` and ``sketch`` for each group.

    With few groups, one task would have to merge a sketch from every input file. A salted two-stage
    aggregation distributes that work.
    """
    salted_groups = df.withColumn(
        "lane", expr(f"spark_partition_id() % {_LANES}")
    ).groupBy(*keys, "lane")
    partial_sketches = salted_groups.agg(
        expr("count(*) AS row_count"), expr(f"{build} AS sketch")
    )
    return partial_sketches.groupBy(*keys).agg(
        expr("sum(row_count) AS row_count"), expr(f"{merge} AS sketch")
    )
