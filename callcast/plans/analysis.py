"""Exploratory analysis of call history: volumes, seasonality, outliers, estimates and descriptive models."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from callcast.functions.clock import date_or_today
from callcast.models import call_rates, clusters, priority
from callcast.operators import series, sketches, volume
from callcast.operators.cleaning import clean_timestamped_calls
from callcast.operators.counts import daily_counts
from callcast.operators.panel import Panel
from callcast.operators.sampling import sample_per_series
from callcast.plans import inputs
from callcast.schema import AREA_KEYS, DISTRICT_KEYS, SERIES_KEYS

# Rows loaded on or after this date are held out when training the priority model.
HOLDOUT_START = date(2024, 4, 1)

log = logging.getLogger(__name__)


def series_catalog(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """List every hourly series with its time range, volume and sparsity."""
    return series.catalog(inputs.load_panel(spark, data_dir, today))


def series_lag_features(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Build lag and rolling sum features per series and hour for the forecast models."""
    return series.build_lag_features(inputs.load_panel(spark, data_dir, today))


def series_autocorrelation(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Compute the autocorrelation of each patrol area's call counts at hourly, daily and weekly lags."""
    return series.compute_autocorrelation(
        inputs.load_panel(spark, data_dir, today, AREA_KEYS)
    )


def series_decomposition(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Decompose each district's hourly counts into trend, weekly seasonality and remainder."""
    return series.seasonal_decompose(
        inputs.load_panel(spark, data_dir, today, DISTRICT_KEYS)
    )


def series_anomalies(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Find hours with unusually high or low call counts for their series and hour of the week."""
    return series.detect_anomalies(inputs.load_panel(spark, data_dir, today))


def series_level_shifts(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Find the date of the strongest level shift in each patrol area's daily volume."""
    daily = daily_counts(
        inputs.silver(spark, data_dir), date_or_today(today), AREA_KEYS
    )
    return series.detect_level_shifts(Panel.of(daily, AREA_KEYS, "called_at_date"))


def series_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a random sample of up to ``size`` calls per series, with sampling weights."""
    calls = clean_timestamped_calls(inputs.read_bronze(spark, data_dir)).select(
        *SERIES_KEYS, "incident_id", "called_at"
    )
    return sample_per_series(calls, SERIES_KEYS, size, seed)


def hour_of_week_profile(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Compute typical and peak call volume per district and hour of the week, for staffing."""
    return series.build_weekly_profile(
        inputs.load_panel(spark, data_dir, today, DISTRICT_KEYS)
    )


def peak_hours(
    spark: SparkSession, data_dir: str, today: date | None = None, top: int = 5
) -> DataFrame:
    """Return the busiest hours for each patrol area."""
    return volume.busiest_hours(
        inputs.gold(spark, data_dir, today, AREA_KEYS), AREA_KEYS, top
    )


def volume_subtotals(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Compute call totals by month, district and priority, including all subtotals."""
    return volume.subtotals(inputs.gold(spark, data_dir, today))


def weekly_kpi_history(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Compute week-over-week call volume per district and day."""
    return volume.week_over_week(inputs.gold(spark, data_dir, today))


def approx_rolling_locations(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Estimate the number of distinct call locations per district over a rolling 28-day window."""
    return sketches.rolling_distinct_locations(
        inputs.load_complete_silver(spark, data_dir, today)
    )


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response time percentiles per district and priority."""
    return sketches.response_quantiles(inputs.silver(spark, data_dir))


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that account for a disproportionate share of their district's calls."""
    return sketches.frequent_locations(inputs.silver(spark, data_dir))


def call_rate_model(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Smooth call totals by district, priority and hour of day using a model with all pairwise interactions."""
    return call_rates.fit_call_totals(
        inputs.load_complete_silver(spark, data_dir, today)
    )


def area_profile_clusters(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Cluster patrol areas into four groups by their daily call profile."""
    return clusters.cluster_profiles(
        clusters.build_daily_profiles(
            inputs.load_complete_silver(spark, data_dir, today)
        )
    )


def priority_imputation(
    spark: SparkSession, data_dir: str, train_before: date = HOLDOUT_START
) -> DataFrame:
    """Predict priorities for calls that lack a valid one or were held out, and log the holdout accuracy."""
    imputation = priority.impute_priorities(
        inputs.read_bronze(spark, data_dir), train_before
    )
    log.info(
        "Accuracy of the priority model on held-out calls: %s", imputation.accuracy
    )
    return imputation.rows
