"""DuckDB reference queries for the map plans."""

from callcast.plans.inputs_sql import HAS_VALID_COORDINATES, IS_VALID, MERCATOR, PANEL

REDRAWN_SHAPES = """
documents AS (
    SELECT file_name, json_extract(CASE WHEN json_valid(body) THEN body END, '$.features[*]') AS listed
    FROM boundary_files),
redrawn AS (
    SELECT file_name, feature_no::INT AS feature_no, json_extract_string(feature, '$.properties.District') AS district,
           CASE WHEN kind = 'Polygon' THEN [points::DOUBLE[][][]] ELSE points::DOUBLE[][][][] END AS coordinates
    FROM (SELECT *, json_extract_string(feature, '$.geometry.type') AS kind,
                 json_extract(feature, '$.geometry.coordinates') AS points
          FROM (SELECT file_name, unnest(listed) AS feature, generate_subscripts(listed, 1) AS feature_no
                FROM documents))
    WHERE kind IN ('Polygon', 'MultiPolygon'))"""


def _point_in_polygon_ctes(calls_table: str, boundaries_table: str) -> str:
    """Build ray-casting CTEs; ``located`` maps valid call coordinates to the minimum containing district label."""
    return f"""
polygons AS (
    SELECT row_number() OVER () AS polygon_id, * FROM (SELECT district, unnest(coordinates) AS rings FROM {boundaries_table})),
rings AS (SELECT polygon_id, district, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM polygons),
edges AS (
    SELECT polygon_id, district, ring_no, p[1] AS x1, p[2] AS y1, q[1] AS x2, q[2] AS y2
    FROM (SELECT * EXCLUDE (ring), unnest(ring) AS p, unnest(ring[2:] || ring[:1]) AS q FROM rings)),
positions AS (SELECT DISTINCT longitude, latitude, {MERCATOR} FROM {calls_table} WHERE {HAS_VALID_COORDINATES}),
inside_rings AS (
    SELECT longitude, latitude, district, polygon_id, ring_no
    FROM positions JOIN edges ON y >= least(y1, y2) AND y < greatest(y1, y2)
    WHERE x < x1 + (x2 - x1) * (y - y1) / (y2 - y1) GROUP BY ALL HAVING count(*) % 2 = 1),
located AS (
    SELECT longitude, latitude, min(district) AS holder
    FROM (SELECT longitude, latitude, district, polygon_id FROM inside_rings GROUP BY ALL HAVING max(ring_no) = 1)
    GROUP BY ALL)"""


BOUNDARIES_LON_LAT = """
WITH polygons AS (
    SELECT district, unnest(coordinates) AS rings, generate_subscripts(coordinates, 1)::INT AS polygon_no
    FROM district_boundaries),
rings AS (
    SELECT district, polygon_no, unnest(rings) AS ring, generate_subscripts(rings, 1)::INT AS ring_no FROM polygons),
points AS (SELECT * EXCLUDE (ring), unnest(ring) AS xy, generate_subscripts(ring, 1)::INT AS point_no FROM rings)
SELECT district, polygon_no, ring_no, point_no, degrees(xy[1] / 6378137) AS longitude,
       degrees(2 * atan(exp(xy[2] / 6378137)) - pi() / 2) AS latitude
FROM points
"""

DISTRICT_RECOVERY = f"""
WITH lacking AS (
    SELECT * FROM incidents_bronze WHERE NOT coalesce(council_district BETWEEN 1 AND 7, false) AND {HAS_VALID_COORDINATES}),
{_point_in_polygon_ctes("lacking", "district_boundaries")}
SELECT incident_id, called_at, longitude, latitude, holder AS recovered_district
FROM lacking LEFT JOIN located USING (longitude, latitude)
"""

REDISTRICTED_COUNTS = f"""
WITH {PANEL}, {REDRAWN_SHAPES}, {_point_in_polygon_ctes("silver", "redrawn")}
SELECT council_district AS old_district, coalesce(holder, 'none') AS new_district, called_at_date,
       count(*) AS call_count
FROM silver LEFT JOIN located USING (longitude, latitude) WHERE called_at_date < DATE '2024-05-01' GROUP BY ALL
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE cells AS (
    SELECT floor(x / 250)::BIGINT AS cell_x, floor(y / 250)::BIGINT AS cell_y, count(*) AS calls
    FROM (SELECT {MERCATOR} FROM incidents_bronze WHERE {IS_VALID} AND {HAS_VALID_COORDINATES}) GROUP BY ALL),
crowded AS (SELECT * FROM cells WHERE calls >= 2 * (SELECT avg(calls) FROM cells)),
reach(cell_x, cell_y, to_x, to_y) AS (
    SELECT cell_x, cell_y, cell_x, cell_y FROM crowded
    UNION
    SELECT reach.cell_x, reach.cell_y, c.cell_x, c.cell_y
    FROM reach, range(-1, 2) AS east(dx), range(-1, 2) AS north(dy), crowded c
    WHERE c.cell_x = to_x + dx AND c.cell_y = to_y + dy),
regions AS (SELECT cell_x, cell_y, min([to_x, to_y]) AS region FROM reach GROUP BY ALL)
SELECT cell_x, cell_y, calls, region[1] AS region_x, region[2] AS region_y,
       (sum(calls) OVER (PARTITION BY region))::BIGINT AS region_calls
FROM crowded JOIN regions USING (cell_x, cell_y)
"""

LINKED_CALL_EVENTS = f"""
WITH RECURSIVE calls AS (
    SELECT incident_id, called_at, {MERCATOR} FROM incidents_bronze
    WHERE incident_id IS NOT NULL AND called_at IS NOT NULL AND {HAS_VALID_COORDINATES}),
links AS MATERIALIZED (
    SELECT DISTINCT a.incident_id AS here, b.incident_id AS there
    FROM calls a JOIN calls b ON b.called_at BETWEEN a.called_at - 600000 AND a.called_at + 600000
    WHERE sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) <= 100),
reach(incident_id, other) AS (
    SELECT here, there FROM links UNION SELECT incident_id, there FROM reach JOIN links ON other = here)
SELECT incident_id, min(other) AS event_id, count(*) AS event_size FROM reach GROUP BY incident_id
"""
