"""Spatial operations on calls: point-in-polygon joins and hotspot detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from callcast.functions.codes import violates_rule, is_valid_district
from callcast.functions.geo import project_to_mercator, has_valid_coordinates
from callcast.operators.components import connected_components
from callcast.operators.joins import join_lookup
from callcast.runtime import materialize_with_metrics

# Ray casting: a ring contains a point if an eastward ray from the point crosses an odd number of its edges.
_RING_CONTAINS_POINT = """size(filter(ring.edges, e ->
    (e.y1 > y) != (e.y2 > y) AND x < e.x1 + (y - e.y1) / (e.y2 - e.y1) * (e.x2 - e.x1))) % 2 = 1"""
_POLYGON_CONTAINS_POINT = f"""x BETWEEN polygon.west AND polygon.east
    AND filter(polygon.rings, ring -> {_RING_CONTAINS_POINT}).ring_no = array(0)"""


def assign_districts(calls: DataFrame, shapes: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` with the minimum ``district`` among the shapes containing the call, or null if none do.

    Edges are indexed by horizontal strip. Each call is joined to its strip and tested against only the few
    edges in it, so the cost per call is largely independent of the boundaries' level of detail.
    """
    # Using the mean edge height as the strip height puts each edge in at most three strips on average.
    edges, (strip_height,) = materialize_with_metrics(
        _extract_edges(shapes), "greatest(avg(abs(y2 - y1)), 1)"
    )
    projected = calls.withColumns(project_to_mercator()).withColumn(
        "strip", when(has_valid_coordinates(), expr(f"floor(y / {strip_height}D)"))
    )
    candidates = join_lookup(
        projected,
        _build_strip_index(edges, strip_height),
        ["strip"],
        "left",
        weight="edge_count",
    )
    district = expr(
        f"array_min(filter(polygons, polygon -> {_POLYGON_CONTAINS_POINT}).district)"
    )
    return candidates.select(*calls.columns, district.alias(output_col))


def recover_districts(bronze: DataFrame, shapes: DataFrame) -> DataFrame:
    """Look up the district for raw calls that have valid coordinates but no valid district."""
    recoverable = bronze.filter(
        violates_rule(is_valid_district()) & has_valid_coordinates()
    )
    return assign_districts(
        recoverable.select("incident_id", "called_at", "longitude", "latitude"),
        shapes,
        "recovered_district",
    )


def count_redistricted_calls(silver: DataFrame, shapes: DataFrame) -> DataFrame:
    """Count daily calls by recorded district and by district in ``shapes`` ('none' if unmatched)."""
    reassigned = assign_districts(silver, shapes, "new_district").fillna(
        {"new_district": "none"}
    )
    grouped = reassigned.groupBy(
        expr("council_district AS old_district"), "new_district", "called_at_date"
    )
    return grouped.agg(expr("count(*) AS call_count"))


def find_hotspots(
    calls: DataFrame, cell_metres: int = 250, density_factor: float = 2.0
) -> DataFrame:
    """Find grid cells with at least ``density_factor`` times the mean call count and group them into regions.

    Cells that share an edge or corner belong to the same region, identified by its cell with the lowest x, then y.
    """
    counts = (
        calls.filter(has_valid_coordinates())
        .withColumns(project_to_mercator())
        .groupBy(
            expr(f"floor(x / {cell_metres}) AS cell_x"),
            expr(f"floor(y / {cell_metres}) AS cell_y"),
        )
        .agg(expr("count(*) AS calls"))
    )
    cells, (mean_calls,) = materialize_with_metrics(counts, "coalesce(avg(calls), 0)")
    # Encode each cell as a single ID, ordered by x and then y, so that neighbours are at fixed offsets.
    x_stride, y_offset = 2**32, 2**31
    dense_cells = cells.filter(f"calls >= {density_factor * mean_calls}D").selectExpr(
        "*", f"cell_x * {x_stride} + cell_y + {y_offset} AS node"
    )
    forward_neighbours = f"array(node + 1, node + {x_stride - 1}, node + {x_stride}, node + {x_stride + 1})"
    edges = dense_cells.selectExpr(
        "node AS a", f"explode({forward_neighbours}) AS b"
    ).join(dense_cells.selectExpr("node AS b"), "b")
    labelled = dense_cells.join(connected_components(edges), "node", "left").selectExpr(
        "cell_x", "cell_y", "calls", "coalesce(component, node) AS region"
    )
    totals = labelled.groupBy("region").agg(expr("sum(calls) AS region_calls"))
    return join_lookup(labelled, totals, ["region"]).selectExpr(
        "cell_x",
        "cell_y",
        "calls",
        f"(region - pmod(region, {x_stride})) div {x_stride} AS region_x",
        f"pmod(region, {x_stride}) - {y_offset} AS region_y",
        "region_calls",
    )


def _extract_edges(shapes: DataFrame) -> DataFrame:
    """Extract ring edges, dropping horizontal edges (which no ray crosses) and those with a non-finite height."""
    next_vertices = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"
    edge = "struct(get(p, 0) AS x1, get(p, 1) AS y1, get(q, 0) AS x2, get(q, 1) AS y2)"
    return (
        shapes.filter("district IS NOT NULL")
        .selectExpr("district", "explode(coordinates) AS polygon")
        .selectExpr("*", "monotonically_increasing_id() AS polygon_id")
        .selectExpr("district", "polygon_id", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr(
            "district",
            "polygon_id",
            "ring_no",
            f"inline(zip_with(ring, {next_vertices}, (p, q) -> {edge}))",
        )
        .filter("y1 != y2 AND abs(y2 - y1) < double('inf')")
    )


def _build_strip_index(edges: DataFrame, strip_height: float) -> DataFrame:
    """Return one row per strip with the polygons that intersect it and their ring edges in that strip."""
    strips_expr = f"explode(sequence(floor(y1 / {strip_height}D), floor(y2 / {strip_height}D))) AS strip"
    rings = (
        edges.selectExpr("*", strips_expr)
        .repartition("strip")
        .groupBy("strip", "district", "polygon_id", "ring_no")
        .agg(
            expr("collect_list(struct(x1, y1, x2, y2)) AS edges"),
            expr("min(least(x1, x2)) AS west"),
            expr("max(greatest(x1, x2)) AS east"),
        )
    )
    polygons = rings.groupBy("strip", "district", "polygon_id").agg(
        expr("collect_list(struct(ring_no, edges)) AS rings"),
        expr("min(west) AS west"),
        expr("max(east) AS east"),
        expr("sum(size(edges)) AS edge_count"),
    )
    return polygons.groupBy("strip").agg(
        expr("collect_list(struct(district, west, east, rings)) AS polygons"),
        expr("sum(edge_count) AS edge_count"),
    )
