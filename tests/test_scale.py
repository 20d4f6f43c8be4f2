"""Tests for physical plan and join properties that affect scalability."""

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from callcast.operators.joins import join_lookup, salted_join
from callcast.plans import inputs
from callcast.plans.catalog import PLANS
from callcast.runtime import default_settings, materialize_with_metrics
from tests.compare import assert_same_rows, collect_sorted_values
from tests.made_up import LAST_LOAD


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark) -> tuple[DataFrame, DataFrame]:
    """Return a skewed fact table (one third key 7, one third null keys) and a lookup with a narrower key type."""
    facts_df = spark.range(0, 24_000, 1, 16).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    return facts_df, spark.range(12_000).selectExpr("int(id) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    facts_df, lookup_df = skewed
    assert_same_rows(
        salted_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_keys_across_partitions(spark, skewed):
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids_df = salted_join(*skewed, ["key"], "left").selectExpr(
            "spark_partition_id() AS task"
        )
        assert (
            max(
                collect_sorted_values(partition_ids_df.groupBy("task").count(), "count")
            )
            < 24_000 / 4
        )


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, capsys):
    with default_settings(spark, {"spark.callcast.broadcastRows": "12000"}):
        assert "Broadcast" in get_physical_plan(join_lookup(*skewed, ["key"]), capsys)
        assert "Broadcast" not in get_physical_plan(
            join_lookup(*skewed, ["key"], weight="2"), capsys
        )


def test_task_retries_do_not_lose_or_duplicate_rows(spark, warehouse, awkward_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the executor")

    calls_df = inputs.read_bronze(spark, awkward_dir)
    flaky_df = calls_df.repartition(3, "incident_id").mapInArrow(
        fail_first_attempt, calls_df.schema
    )

    assert warehouse.append("calls", flaky_df).row_count == calls_df.count()
    assert_same_rows(warehouse.read("calls"), calls_df)
    materialized_df, (row_count,) = materialize_with_metrics(flaky_df, "count(*)")
    assert row_count == calls_df.count()
    assert_same_rows(materialized_df, calls_df)


def test_gold_counts_use_column_pruning_and_predicate_pushdown(
    spark, small_dir, capsys
):
    plan = get_physical_plan(inputs.gold(spark, small_dir, LAST_LOAD), capsys)

    assert (
        "ReadSchema: struct<called_at:bigint,priority:string,council_district:double>"
        in plan
    )
    assert all(
        fragment in plan
        for fragment in (
            "LessThan(called_at,",
            "GreaterThanOrEqual(priority,1)",
            "partial_count",
        )
    )
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize("name", ["district_map_features"])
def test_dashboards_scan_only_latest_calls_even_when_data_is_stale(
    spark, small_dir, capsys, monkeypatch, name
):
    physical_plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: physical_plans.append(get_physical_plan(df, capsys))
        or original_checkpoint(df),
    )

    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        first_df, *later_dfs = (
            PLANS[name](spark, small_dir, date(2024, month, 2)) for month in (5, 6, 12)
        )

    physical_plans = [plan for plan in physical_plans if "incidents_bronze" in plan]
    assert len(physical_plans) == 5 and all(
        "GreaterThanOrEqual(called_at," in plan for plan in physical_plans
    )
    for result_df in later_dfs:
        assert_same_rows(result_df, first_df)


@pytest.mark.parametrize(
    "name",
    [
        "forecast_seasonal_trend",
        "forecast_model_selection",
        "forecast_backtest",
        "forecast_interval_coverage",
        "series_lag_features",
        "series_autocorrelation",
        "series_decomposition",
        "series_anomalies",
        "series_level_shifts",
        "hour_of_week_profile",
    ],
)
def test_series_plans_shuffle_sparse_counts_once_and_stay_in_jvm(
    spark, small_dir, capsys, name
):
    plan = get_physical_plan(PLANS[name](spark, small_dir), capsys)
    assert plan.count(") Exchange") == 1
    assert not any(
        node in plan
        for node in ("Join", "Cartesian", "Python", "Arrow", "SinglePartition")
    )
