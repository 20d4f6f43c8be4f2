"""Geospatial plans for district boundaries and call locations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from callcast.functions.clock import date_or_today
from callcast.functions.codes import priority_number
from callcast.operators import spatial
from callcast.operators.dashboard import district_totals
from callcast.operators.events import link_incidents_into_events
from callcast.operators.serving import (
    OPENING_PRIORITIES,
    trailing_counts,
    with_display_keys,
)
from callcast.plans import inputs
from callcast.runtime import materialize, new_scratch_path
from callcast.sources import boundaries
from callcast.sources.dataset import read_table


def boundaries_lon_lat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district boundary vertices as longitude and latitude."""
    return boundaries.explode_boundary_points(
        read_table(spark, data_dir, "district_boundaries")
    )


def district_map_features(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    export_folder: str | None = None,
) -> DataFrame:
    """Return district geometries with trailing seven-day totals and export them as newline-delimited GeoJSON."""
    calls_df = inputs.silver(spark, data_dir).filter(
        priority_number("priority").isin(*OPENING_PRIORITIES)
    )
    actuals_df = with_display_keys(
        trailing_counts(calls_df, date_or_today(today), days=7), "call_count"
    )
    boundaries_df = read_table(spark, data_dir, "district_boundaries")
    features_df = materialize(
        boundaries.build_geojson_features(boundaries_df, district_totals(actuals_df))
    )
    boundaries.write_features(
        features_df, export_folder or new_scratch_path(spark, "map")
    )
    return features_df


def district_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the district by coordinates for calls whose district is missing or invalid."""
    boundaries_df = read_table(spark, data_dir, "district_boundaries")
    return spatial.recover_districts(inputs.read_bronze(spark, data_dir), boundaries_df)


def redistricted_counts(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Count daily calls by old and new district under the redrawn boundaries."""
    new_boundaries = boundaries.parse_boundaries(
        read_table(spark, data_dir, "boundary_files")
    )
    return spatial.count_redistricted_calls(
        inputs.load_complete_silver(spark, data_dir, today), new_boundaries.shapes
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high call density into hotspots."""
    return spatial.find_hotspots(inputs.silver(spark, data_dir))


def linked_call_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incident to an event by clustering calls that are close in space and time."""
    return link_incidents_into_events(inputs.read_bronze(spark, data_dir))
