"""Conversions to and from spherical Mercator, the projection used by the district maps."""

from pyspark.sql import Column
from pyspark.sql.functions import array, atan, degrees, expr, get, sinh, transform

EARTH_RADIUS_METRES = 6_378_137


def has_valid_coordinates() -> Column:
    """Check whether ``longitude`` and ``latitude`` can be projected. The feed uses (0, 0) for unknown locations."""
    return expr(
        "abs(longitude) <= 180 AND abs(latitude) <= 85 AND NOT (longitude = 0 AND latitude = 0)"
    )


def project_to_mercator() -> dict[str, Column]:
    """Project ``longitude`` and ``latitude`` to columns ``x`` and ``y`` in Mercator metres."""
    return {
        "x": expr(f"{EARTH_RADIUS_METRES} * radians(longitude)"),
        "y": expr(f"{EARTH_RADIUS_METRES} * ln(tan(pi() / 4 + radians(latitude) / 2))"),
    }


def mercator_to_longitude(point: str | Column) -> Column:
    """Return the longitude in degrees of a Mercator [x, y] point."""
    return degrees(get(point, 0) / EARTH_RADIUS_METRES)


def mercator_to_latitude(point: str | Column) -> Column:
    """Return the latitude in degrees of a Mercator [x, y] point."""
    return degrees(atan(sinh(get(point, 1) / EARTH_RADIUS_METRES)))


def to_lon_lat(polygons: str | Column) -> Column:
    """Convert every point in an array of Mercator polygons to [longitude, latitude]."""

    def convert_ring(ring: Column) -> Column:
        return transform(
            ring,
            lambda point: array(
                mercator_to_longitude(point), mercator_to_latitude(point)
            ),
        )

    return transform(polygons, lambda polygon: transform(polygon, convert_ring))
