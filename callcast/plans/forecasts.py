"""Plans that forecast call volume and evaluate the forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list

from callcast.functions.clock import date_or_today
from callcast.jobs.refresh import publish_forecasts, publish_gold
from callcast.models import (
    additive,
    baselines,
    evaluation,
    hierarchy,
    seasonal_trend,
    shared,
    smoothing,
)
from callcast.models.sql_function import SMALL_PARTITION_CONF, register
from callcast.operators.cleaning import clean_calls
from callcast.plans import inputs
from callcast.runtime import default_settings, materialize, new_scratch_path
from callcast.schema import AREA_KEYS, FORECASTS, REQUIRED_FIELDS, SERIES_KEYS
from callcast.sources.feed import parse_records

AREA_FORECASTS = "patrol_area_forecasts"

FORECAST_STATEMENT = """
    SELECT council_district, priority, called_at_hour, round(call_count_forecast, 2) AS call_count_forecast
    FROM forecast_series(
        TABLE({series}),
        time_col => 'called_at_hour',
        value_col => 'call_count',
        group_col => array('council_district', 'priority'),
        horizon => (
            SELECT date_from_unix_date(floor(unix_seconds(max(called_at_hour)) / 86400) + {days}) FROM {gold}
        ),
        parameters => '{{"global_floor": 0}}'
    )
"""


def forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Publish the hourly forecast per district and priority for the next seven days."""
    return publish_forecasts(
        inputs.warehouse(spark, namespace), inputs.gold(spark, data_dir, today)
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    interval_width: float = 0.9,
) -> DataFrame:
    """Return a three-day forecast with prediction intervals, without clipping or rounding."""
    return additive.forecast(
        inputs.load_panel(spark, data_dir, today), 3, interval_width=interval_width
    )


def forecast_from_sql(
    spark: SparkSession, data_dir: str, today: date | None = None, horizon_days: int = 3
) -> DataFrame:
    """Forecast with the ``forecast_series`` SQL table function, passing each series as one row of arrays."""
    register(spark)
    gold = materialize(inputs.gold(spark, data_dir, today))
    series_arrays = gold.groupBy(*SERIES_KEYS).agg(
        *(collect_list(name).alias(name) for name in gold.columns[-2:])
    )
    with default_settings(spark, SMALL_PARTITION_CONF):
        return materialize(
            spark.sql(
                FORECAST_STATEMENT, series=series_arrays, gold=gold, days=horizon_days
            )
        )


def forecast_sql_publish(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Publish the gold counts, then publish a seven-day forecast computed in SQL from the stored table."""
    register(spark)
    warehouse = inputs.warehouse(spark, namespace)
    gold = publish_gold(warehouse, inputs.silver(spark, data_dir), date_or_today(today))
    with default_settings(spark, SMALL_PARTITION_CONF):
        return warehouse.replace(
            FORECASTS, spark.sql(FORECAST_STATEMENT, series=gold, gold=gold, days=7)
        )


def forecast_additive(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Return the seven-day forecast with its trend, daily and weekly components."""
    return additive.forecast(
        inputs.load_panel(spark, data_dir, today), floor=0, decimals=2, components=True
    )


def forecast_seasonal_trend(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Return a seven-day forecast with 90% intervals, using a linear trend and hour-of-day seasonality."""
    return seasonal_trend.forecast(inputs.load_panel(spark, data_dir, today))


def forecast_hierarchy(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Return city, district and series forecasts, reconciled so that each level sums to the one above."""
    return hierarchy.coherent_forecast(inputs.gold(spark, data_dir, today))


def forecast_patrol_areas(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Publish a seven-day forecast for every patrol area, fitting one model per area."""
    forecasts = additive.forecast(
        inputs.load_panel(spark, data_dir, today, AREA_KEYS), floor=0
    )
    return inputs.warehouse(spark, namespace).replace(AREA_FORECASTS, forecasts)


def forecast_shared_model(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Train and save one global model across all patrol areas, then forecast the next day for each."""
    panel = inputs.load_panel(spark, data_dir, today, AREA_KEYS)
    return shared.train_and_forecast(
        panel, model_folder or new_scratch_path(spark, "model")
    )


def forecast_exponential_smoothing(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Forecast the next day per patrol area by exponentially smoothing the level and daily seasonality."""
    return smoothing.forecast(inputs.load_panel(spark, data_dir, today, AREA_KEYS))


def forecast_model_selection(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Forecast seven days per patrol area using the baseline with the lowest error on that area's last week."""
    return baselines.forecast_best_seasonal_mean(
        inputs.load_panel(spark, data_dir, today, AREA_KEYS)
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Backtest three baselines over the last four weeks and return errors per series and lead day."""
    return evaluation.backtest(inputs.load_panel(spark, data_dir, today))


def forecast_interval_coverage(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Calibrate 90% prediction intervals on past errors and measure their coverage over the last week."""
    return evaluation.evaluate_interval_coverage(
        inputs.load_panel(spark, data_dir, today)
    )


def forecast_holdout_accuracy(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Compare the published model's accuracy with baselines per series, holding out the last week."""
    return evaluation.evaluate_holdout_accuracy(
        inputs.load_panel(spark, data_dir, today)
    )


def forecast_scorecard(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Score the baseline forecast made on ``today`` against the calls received since."""
    bronze = inputs.read_bronze(spark, data_dir).select(*REQUIRED_FIELDS)
    incoming = parse_records(inputs.pages(spark, data_dir), fields=REQUIRED_FIELDS)
    return evaluation.build_scorecard(
        inputs.load_panel(spark, data_dir, today),
        clean_calls(bronze.unionByName(incoming)),
    )
