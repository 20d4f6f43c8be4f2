"""Read district boundaries from GeoJSON and export them with summary metrics."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct, to_json

from callcast.functions.codes import district_name
from callcast.functions.documents import allow_duplicate_json_keys, get_json_field
from callcast.functions.geo import (
    mercator_to_latitude,
    mercator_to_longitude,
    to_lon_lat,
)
from callcast.schema import POLYGON_TYPE


class BoundaryMap(NamedTuple):
    """Parsed geometries, plus the skipped files and features with the reason for each."""

    shapes: DataFrame
    skipped: DataFrame


def read_boundary_folder(spark: SparkSession, input_dir: str) -> BoundaryMap:
    """Read each file in ``input_dir`` as a GeoJSON FeatureCollection."""
    files_df = spark.read.text(input_dir, wholetext=True)
    # The scan skips empty files, so take the names from the file listing. Both return URI-encoded names.
    file_names = pa.array(
        [path.rpartition("/")[2] for path in files_df.inputFiles()], pa.string()
    )
    listing_df = spark.createDataFrame(pa.table({"name": file_names}))
    documents_df = listing_df.join(
        files_df.selectExpr("_metadata.file_name AS name", "value AS body"),
        "name",
        "left",
    )
    return parse_boundaries(
        documents_df.selectExpr(
            "url_decode(replace(name, '+', '%2B')) AS file_name", "body"
        )
    )


def parse_boundaries(documents_df: DataFrame) -> BoundaryMap:
    """Parse GeoJSON from rows of ``file_name`` and ``body``, normalizing each Polygon to a MultiPolygon."""
    allow_duplicate_json_keys(documents_df.sparkSession)
    features_df = documents_df.select(
        "file_name",
        get_json_field("body", "features", "array<variant>").alias("features"),
    )
    exploded_df = features_df.selectExpr(
        "*", "posexplode_outer(features) AS (place, feature)"
    ).selectExpr(
        "file_name",
        "features IS NOT NULL AS readable",
        "place + 1 AS feature_no",
        "try_variant_get(feature, '$.properties.District', 'string') AS district",
        "try_variant_get(feature, '$.geometry.type', 'string') AS kind",
        "try_variant_get(feature, '$.geometry.coordinates', 'variant') AS points",
    )
    normalized_df = exploded_df.selectExpr(
        "*", f"try_cast(points AS {POLYGON_TYPE}) AS polygon"
    ).selectExpr(
        "*",
        f"""CASE WHEN kind = 'MultiPolygon' THEN try_cast(points AS array<{POLYGON_TYPE}>)
                 WHEN polygon IS NOT NULL THEN array(polygon) END AS coordinates""",
        """CASE WHEN NOT readable THEN 'unreadable file'
                WHEN feature_no IS NULL THEN 'no features'
                WHEN kind IS NULL THEN 'no geometry'
                WHEN kind NOT IN ('Polygon', 'MultiPolygon') THEN kind || ' geometry' END AS reason""",
    )
    return BoundaryMap(
        normalized_df.filter("reason IS NULL").select(
            "file_name", "feature_no", "district", "coordinates"
        ),
        normalized_df.filter("reason IS NOT NULL").select(
            "file_name", "feature_no", "reason"
        ),
    )


def explode_boundary_points(boundaries_df: DataFrame) -> DataFrame:
    """Return one row per vertex, with its longitude, latitude and 1-based polygon, ring and point indexes."""
    points_df = (
        boundaries_df.selectExpr(
            "district", "posexplode(coordinates) AS (polygon_no, polygon)"
        )
        .selectExpr("*", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr("*", "posexplode(ring) AS (point_no, point)")
    )
    return points_df.select(
        "district",
        *(
            expr(f"{index_col} + 1 AS {index_col}")
            for index_col in ("polygon_no", "ring_no", "point_no")
        ),
        mercator_to_longitude("point").alias("longitude"),
        mercator_to_latitude("point").alias("latitude"),
    )


def build_geojson_features(
    boundaries_df: DataFrame, summary_df: DataFrame
) -> DataFrame:
    """Serialize each boundary with metrics in ``summary_df`` as a GeoJSON Feature in longitude and latitude."""
    metrics_df = summary_df.selectExpr(
        "district AS feature_id", "incidents", "high_priority"
    )
    feature = struct(
        expr("'Feature' AS type"),
        expr("feature_id AS id"),
        expr("struct(district AS District, incidents, high_priority) AS properties"),
        struct(
            expr("'MultiPolygon' AS type"),
            to_lon_lat("coordinates").alias("coordinates"),
        ).alias("geometry"),
    )
    return (
        boundaries_df.withColumn("feature_id", district_name("district"))
        .join(metrics_df, "feature_id")
        .select(
            "district",
            "feature_id",
            "incidents",
            "high_priority",
            to_json(feature).alias("feature"),
        )
    )


def write_features(features_df: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`build_geojson_features` to a new directory, one feature per line."""
    features_df.select("feature").write.text(output_dir)
