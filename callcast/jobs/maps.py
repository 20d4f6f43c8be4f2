"""Job that loads district boundaries into the warehouse."""

from pyspark.sql import DataFrame

from callcast.sources.boundaries import read_boundary_folder
from callcast.sources.warehouse import Warehouse

BOUNDARIES = "boundary_shapes"
SKIPPED_BOUNDARIES = "boundary_skips"


def load_boundaries(warehouse: Warehouse, folder: str) -> DataFrame:
    """Publish and return the shapes in a folder of GeoJSON files.

    Unreadable files and skipped features are recorded in a separate table, each with a reason.
    """
    boundaries = read_boundary_folder(warehouse.spark, folder)
    warehouse.replace(SKIPPED_BOUNDARIES, boundaries.skipped)
    return warehouse.replace(BOUNDARIES, boundaries.shapes)
