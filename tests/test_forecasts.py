"""Tests for the forecast models: recovery of synthetic patterns, holdout accuracy and the SQL function."""

import os
import subprocess
import sys
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel

from callcast.models import additive, seasonal_trend, shared
from callcast.models.sql_function import register
from callcast.operators.panel import Panel
from callcast.plans import forecasts, inputs
from callcast.plans.inputs_sql import SERIES, panel_ctes
from callcast.schema import AREA_KEYS
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    fetch_one_row,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.made_up import LAST_LOAD, make_call, append_to_tables

WEEK_EARLIER = date(2024, 4, 24)
# Maps each plan to its series keys and a SQL expression for its last forecast hour.
HORIZONS = {
    "forecast_refresh": (SERIES, "span_end::DATE + 7"),
    "forecast_sql_publish": (SERIES, "span_end::DATE + 7"),
    "forecast_additive": (SERIES, "span_end::DATE + 7"),
    "forecast_intervals": (SERIES, "span_end::DATE + 3"),
    "forecast_from_sql": (SERIES, "span_end::DATE + 3"),
    "forecast_patrol_areas": ("patrol_area", "span_end::DATE + 7"),
    "forecast_shared_model": ("patrol_area", "span_end + INTERVAL 24 HOUR"),
}


def make_synthetic_panel(spark, value_expr: str, hours: int) -> Panel:
    """Build a single-series panel from ``value_expr``, a SQL expression over the hour index ``id``."""
    counts_df = spark.range(hours).selectExpr(
        "'a' AS key", "timestamp_seconds(id * 3600) AS at", f"double({value_expr}) AS y"
    )
    return Panel.of(counts_df, ["key"], "at", "y")


def held_out(data_dir: str, forecast_df, keys: str, lag_hours: int = 168) -> dict:
    """Backtest a forecast made as of ``WEEK_EARLIER``.

    Return the sums of squared errors for the model and naive baselines, and the forecast-to-actual volume ratio.
    """
    return fetch_one_row(
        data_dir,
        f"""WITH {panel_ctes(keys)},
        rivals AS (
            SELECT *, lag(call_count, {lag_hours}) OVER (PARTITION BY {keys} ORDER BY called_at_hour) AS repeated,
                   avg(call_count) FILTER (called_at_hour < '{WEEK_EARLIER}') OVER (PARTITION BY {keys}) AS mean
            FROM dense)
        SELECT sum(pow(call_count_forecast - call_count, 2)) AS model, sum(pow(repeated - call_count, 2)) AS repeating,
               sum(pow(mean - call_count, 2)) AS mean, sum(pow(call_count, 2)) AS zero,
               sum(call_count_forecast) / sum(call_count) AS volume
        FROM result JOIN rivals USING ({keys}, called_at_hour)""",
        result=forecast_df,
    )


@pytest.fixture(scope="module")
def single_call_dir(tmp_path_factory) -> str:
    return append_to_tables(
        tmp_path_factory.mktemp("single"),
        incidents_bronze=[make_call(1, "2024-04-20 00:10", patrol_area=1)],
    )


@pytest.mark.parametrize("name", HORIZONS)
@pytest.mark.parametrize("data_dir", ["awkward", "single_call"], indirect=True)
def test_forecast_is_finite_for_every_series_and_hour(spark, data_dir, name):
    keys, horizon_end = HORIZONS[name]
    result_df = getattr(forecasts, name)(spark, data_dir)

    expected_hours_sql = f"WITH {panel_ctes(keys)} SELECT future.* FROM future, span WHERE called_at_hour <= {horizon_end}"
    assert_matches_sql(
        result_df.select(*keys.split(", "), "called_at_hour"),
        data_dir,
        expected_hours_sql,
    )
    values = np.array(collect_sorted_values(result_df, "call_count_forecast"))
    assert np.isfinite(values).all() and (
        name == "forecast_intervals" or values.min() >= 0
    )


@pytest.mark.parametrize(
    "name", ["forecast_refresh", "forecast_from_sql", "forecast_patrol_areas"]
)
def test_model_outperforms_baselines_on_holdout_week(spark, large_dir, name):
    metrics = held_out(
        large_dir,
        getattr(forecasts, name)(spark, large_dir, WEEK_EARLIER),
        HORIZONS[name][0],
    )
    assert metrics["model"] < min(metrics["repeating"], metrics["mean"])
    assert metrics["volume"] == pytest.approx(1, abs=0.1)


@pytest.mark.parametrize("data_dir", ["medium", "large"], indirect=True)
def test_shared_model_outperforms_baselines_on_holdout_day(spark, data_dir):
    metrics = held_out(
        data_dir,
        forecasts.forecast_shared_model(spark, data_dir, WEEK_EARLIER),
        "patrol_area",
        24,
    )
    assert metrics["model"] < min(
        metrics["repeating"], metrics["zero"], metrics["mean"]
    )


@pytest.mark.parametrize("data_dir", ["small", "medium", "large"], indirect=True)
def test_prediction_intervals_cover_holdout_week_with_bounded_width(spark, data_dir):
    metrics = fetch_one_row(
        data_dir,
        f"""WITH {panel_ctes()}
        SELECT avg((call_count BETWEEN call_count_lower AND call_count_upper)::INT) AS coverage,
               bool_and(call_count_forecast BETWEEN call_count_lower AND call_count_upper) AS ordered,
               avg(call_count_upper - call_count_lower)
               / (SELECT avg(s) FROM (SELECT stddev(call_count) AS s FROM dense GROUP BY {SERIES})) AS width
        FROM result JOIN dense USING ({SERIES}, called_at_hour)""",
        result=forecasts.forecast_intervals(spark, data_dir, WEEK_EARLIER),
    )
    assert metrics["ordered"] and metrics["coverage"] >= 0.85 and metrics["width"] < 4


def test_accuracy_report_matches_one_week_backtest(spark, medium_dir):
    backtest_df = additive.forecast(
        inputs.load_panel(spark, medium_dir, WEEK_EARLIER), floor=0, interval_width=0.9
    )
    metrics = held_out(medium_dir, backtest_df, SERIES)
    report_pdf = forecasts.forecast_holdout_accuracy(spark, medium_dir).toPandas()

    reported_sse = [
        145 * (report_pdf[f"rmse_{name}"] ** 2).sum()
        for name in ("model", "last_week", "mean")
    ]
    assert reported_sse == pytest.approx(
        [metrics["model"], metrics["repeating"], metrics["mean"]]
    )
    expected_bias_and_coverage = fetch_one_row(
        medium_dir,
        f"""WITH {panel_ctes()}
        SELECT avg(call_count_forecast - call_count) AS bias,
               avg((call_count BETWEEN call_count_lower AND call_count_upper)::INT) AS coverage
        FROM result JOIN dense USING ({SERIES}, called_at_hour)""",
        result=backtest_df,
    )
    assert report_pdf[["bias", "coverage"]].mean().to_dict() == pytest.approx(
        expected_bias_and_coverage
    )


def test_recovers_trend_and_seasonal_components(spark):
    hours = 16 * 168
    panel = make_synthetic_panel(
        spark,
        "50 + id / 100 + 8 * sin(2 * pi() * id / 24) + 4 * cos(2 * pi() * id / 168)",
        hours,
    )
    result_pdf = additive.forecast(panel, components=True).drop("at").toPandas()

    future_hours = np.arange(hours, hours + 145)
    assert np.allclose(result_pdf["trend"], 50 + future_hours / 100, atol=0.1)
    assert np.allclose(
        result_pdf["daily"], 8 * np.sin(2 * np.pi * future_hours / 24), atol=0.01
    )
    assert np.allclose(
        result_pdf["weekly"], 4 * np.cos(2 * np.pi * future_hours / 168), atol=0.01
    )
    assert (
        np.allclose(np.diff(result_pdf["trend"], 2), 0)
        and abs(result_pdf["daily"][:24].mean()) < 1e-9
    )
    assert np.allclose(
        result_pdf["y_forecast"],
        result_pdf["trend"] + result_pdf["daily"] + result_pdf["weekly"],
    )


def test_forecast_preserves_volume_of_recurring_peaks(spark, tmp_path):
    weekly_panel, daily_panel = (
        make_synthetic_panel(
            spark, f"if(id % {period} = 20, 200, 2 + id % 2)", 16 * 168
        )
        for period in (168, 24)
    )
    next_week_df = additive.forecast(weekly_panel, 8).where(
        f"unix_seconds(at) < {17 * 168 * 3600}"
    )
    next_day_df = shared.train_and_forecast(daily_panel, str(tmp_path / "model"))
    assert sum(collect_sorted_values(next_week_df, "y_forecast")) == pytest.approx(
        168 * 2.5 + 198, rel=0.02
    )
    assert sum(collect_sorted_values(next_day_df, "y_forecast")) == pytest.approx(
        24 * 2.5 + 198, rel=0.02
    )


def test_oldest_observation_has_nonzero_weight():
    days = 300 * 7
    assert (
        additive.AdditiveModel(0, days, days + 1, 1)(np.array([0]), np.array([1e15]))[
            0, 0
        ]
        > 1
    )


def test_fitting_long_history_completes_after_fork():
    script = """
import os
from callcast.models.additive import AdditiveModel
for steps, steps_per_day in ((2100, 1), (400, 24), (4400, 24)):
    os.wait() if os.fork() else os._exit(0)
    AdditiveModel(0, steps, steps + 1, steps_per_day)
"""
    env = os.environ | {
        "OPENBLAS_NUM_THREADS": "8",
        "PYTHONPATH": os.pathsep.join(sys.path),
    }
    subprocess.run([sys.executable, "-c", script], env=env, timeout=30, check=True)


def test_trend_adapts_to_changepoint(spark):
    plateau_panel = make_synthetic_panel(spark, "least(id, 12 * 168) / 100", 24 * 168)
    assert collect_sorted_values(
        additive.forecast(plateau_panel), "y_forecast"
    ) == pytest.approx([20.16] * 145, abs=1)


@pytest.mark.parametrize("model", [additive, seasonal_trend])
def test_declining_forecast_is_clipped_at_floor(spark, model):
    declining_panel = make_synthetic_panel(spark, "(720 - id) / 10", 672)
    assert (
        min(
            collect_sorted_values(
                model.forecast(declining_panel, floor=None), "y_forecast"
            )
        )
        < -5
    )
    assert (
        min(
            collect_sorted_values(
                model.forecast(declining_panel, floor=0, interval_width=0.5), "y_lower"
            )
        )
        == 0
    )


def test_interval_width_scales_bounds_and_is_validated(spark):
    noisy_panel = make_synthetic_panel(spark, "pmod(hash(id), 10)", 500)

    def mean_width(interval_width: float) -> float:
        return (
            additive.forecast(noisy_panel, interval_width=interval_width)
            .selectExpr("avg(y_upper - y_lower)")
            .first()[0]
        )

    assert mean_width(0.95) / mean_width(0.5) == pytest.approx(1.959964 / 0.674490)
    with pytest.raises(ValueError, match="between 0 and 1"):
        mean_width(90)


def test_forecasts_do_not_depend_on_row_order_or_partitioning(spark, awkward_dir):
    gold_df = inputs.gold(spark, awkward_dir, LAST_LOAD)
    shuffled_df = gold_df.repartition(5).sortWithinPartitions("call_count")
    assert collect_sorted_rows(
        additive.forecast(Panel.of(shuffled_df))
    ) == collect_sorted_rows(additive.forecast(Panel.of(gold_df)))


def test_reconciled_forecast_matches_least_squares_solution(spark, medium_dir):
    hierarchy_pdf = forecasts.forecast_hierarchy(spark, medium_dir).toPandas()
    for _, hour_pdf in hierarchy_pdf.groupby("called_at_hour"):
        keys = list(zip(hour_pdf["council_district"], hour_pdf["priority"]))
        leaves = [key for key in keys if key[1] != "ALL"]
        summing_matrix = np.array(
            [
                [node in (leaf, (leaf[0], "ALL"), ("ALL", "ALL")) for leaf in leaves]
                for node in keys
            ],
            float,
        )
        expected = (
            summing_matrix
            @ np.linalg.lstsq(summing_matrix, hour_pdf["base_forecast"])[0]
        )
        assert np.allclose(
            hour_pdf["call_count_forecast"], expected, rtol=0, atol=1e-10
        )


def test_shared_model_predictions_match_after_save_and_load(
    spark, awkward_dir, tmp_path
):
    area_panel = inputs.load_panel(spark, awkward_dir, LAST_LOAD, AREA_KEYS)
    features_df = shared.build_daily_features(area_panel)
    trained_model = shared.train(area_panel, features_df)
    trained_model.save(str(tmp_path / "model"))

    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert collect_sorted_rows(
        shared.predict(loaded_model, area_panel, features_df)
    ) == collect_sorted_rows(shared.predict(trained_model, area_panel, features_df))


def test_shared_features_do_not_leak_last_24_hours(spark):
    flat_panel, spike_panel = (
        make_synthetic_panel(spark, f"if(id >= 240 - 24, {last_day_value}, 1)", 240)
        for last_day_value in (1, 99)
    )
    assert_same_rows(
        *(
            shared.build_daily_features(panel).select("step", "averages")
            for panel in (flat_panel, spike_panel)
        )
    )


def test_sql_forecasts_match_published_forecast(spark, awkward_dir):
    published_df = forecasts.forecast_refresh(spark, awkward_dir)
    first_days_df = published_df.where(
        published_df["called_at_hour"] <= datetime(2024, 5, 3, tzinfo=UTC)
    )
    assert_same_rows(forecasts.forecast_from_sql(spark, awkward_dir), first_days_df)
    assert_same_rows(forecasts.forecast_sql_publish(spark, awkward_dir), published_df)


def test_sql_explicit_history_range_avoids_single_partition_and_matches_default(
    spark, awkward_dir, capsys
):
    register(spark)
    gold_df = inputs.gold(spark, awkward_dir, LAST_LOAD)
    query_prefix = "SELECT * FROM forecast_series(TABLE({gold}), DATE '2024-05-02', 'called_at_hour', 'call_count', 'priority'"
    history_start, history_end = gold_df.selectExpr(
        "min(unix_seconds(called_at_hour))", "max(unix_seconds(called_at_hour))"
    ).first()
    range_args = f", history_start => timestamp_seconds({history_start}), history_end => timestamp_seconds({history_end})"
    default_df, explicit_range_df = (
        spark.sql(f"{query_prefix}{extra_args})", gold=gold_df)
        for extra_args in ("", range_args)
    )

    explicit_range_df.explain()
    assert "SinglePartition" not in capsys.readouterr().out
    assert_same_rows(default_df, explicit_range_df)


def test_sql_supports_daily_series_special_column_names_null_groups_and_intervals(
    spark,
):
    register(spark)
    sales_df = spark.range(120).selectExpr(
        "nullif(id % 2, 0) AS `shop no`",
        "DATE '2024-01-01' + int(id div 2) AS `sold on`",
        "5 + id % 2 AS `net.units`",
    )
    result_df = spark.sql(
        """SELECT * FROM forecast_series(TABLE({sales}), horizon => DATE '2024-03-02', time_col => 'sold on',
           value_col => 'net.units', group_col => 'shop no', prediction_interval_width => 0.9)""",
        sales=sales_df,
    )
    assert result_df.columns == [
        "shop no",
        "sold on",
        "net.units_forecast",
        "net.units_lower",
        "net.units_upper",
    ]
    assert collect_sorted_rows(result_df) == [
        (shop, date(2024, 3, day), *[pytest.approx(level)] * 3)
        for shop, level in ((None, 5), (1, 6))
        for day in (1, 2)
    ]


def test_sql_forecasts_single_series_and_rejects_invalid_arguments(spark):
    register(spark)
    series_df = make_synthetic_panel(spark, "3", 48).sparse()

    def run_forecast(arguments: str):
        statement = (
            "SELECT * FROM forecast_series(TABLE({series}), timestamp_seconds(49 * 3600), 'at', "
            + arguments
        )
        return spark.sql(statement + ")", series=series_df)

    assert collect_sorted_values(run_forecast("'y'"), "y_forecast") == pytest.approx(
        [3, 3]
    )
    assert collect_sorted_values(
        run_forecast("'y', group_col => struct('key')"), "key"
    ) == ["a", "a"]
    with pytest.raises(AnalysisException, match="no columns"):
        run_forecast("'missing'")
    with pytest.raises(AnalysisException, match="global_cap"):
        run_forecast("""'y', parameters => '{{"global_cap": 1}}'""")
