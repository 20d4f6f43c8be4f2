"""Common table expressions shared by the plans' DuckDB SQL equivalents."""

from callcast.schema import FEED_FIELDS

FIELDS = ", ".join(FEED_FIELDS)
SERIES = "council_district, priority"
IS_VALID = "priority BETWEEN '1' AND '5' AND council_district BETWEEN 1 AND 7"
HAS_VALID_COORDINATES = "abs(longitude) <= 180 AND abs(latitude) <= 85 AND NOT (longitude = 0 AND latitude = 0)"
MERCATOR = "6378137 * radians(longitude) AS x, 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS y"

_JSON_TYPES = {
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "string": "'VARCHAR'",
}


def typed_json_field_sql(json_expr: str, field_name: str, data_type: str) -> str:
    """Build an expression that extracts a JSON field as ``data_type``, or null on a type mismatch."""
    value_expr = (
        f"try_cast(json_extract_string({json_expr}, '$.{field_name}') AS {data_type})"
    )
    return f"CASE WHEN json_type({json_expr}, '$.{field_name}') IN ({_JSON_TYPES[data_type]}) THEN {value_expr} END"


def parse_date_sql(expr: str) -> str:
    """Build an expression that parses a yyyy-MM-dd string as a date, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({expr} AS DATE) END"


def clean_calls_sql(source: str) -> str:
    """Build a query for the valid calls in ``source``, with normalized keys and derived time columns."""
    return f"""
    SELECT * REPLACE ('P' || priority AS priority, 'D' || floor(council_district)::INT AS council_district),
           epoch_ms(called_at) AS called_at_timestamp,
           epoch_ms(called_at)::DATE AS called_at_date,
           date_trunc('hour', epoch_ms(called_at)) AS called_at_hour
    FROM {source} WHERE {IS_VALID}"""


def hourly_counts_sql(source: str, today: str, keys: str = SERIES) -> str:
    """Build a query for hourly counts of the cleaned calls in ``source`` before ``today``."""
    return f"""
    SELECT {keys}, called_at_hour, count(*) AS call_count FROM {source}
    WHERE called_at_date < DATE '{today}' AND {keys.split(",")[0]} IS NOT NULL GROUP BY ALL"""


def panel_ctes(keys: str = SERIES) -> str:
    """Build the ``silver``, ``gold``, ``span``, ``series``, zero-filled ``dense`` and seven-day ``future`` CTEs."""
    return f"""
silver AS ({clean_calls_sql("incidents_bronze")}),
gold AS ({hourly_counts_sql("silver", "2024-05-01", keys)}),
span AS (
    SELECT min(called_at_hour) AS span_start, max(called_at_hour) AS span_end,
           date_diff('hour', span_start, span_end) + 1 AS hours
    FROM gold),
series AS (SELECT DISTINCT {keys} FROM gold),
dense AS (
    SELECT {keys}, called_at_hour, coalesce(call_count, 0) AS call_count
    FROM (SELECT series.*, unnest(generate_series(span_start, span_end, INTERVAL 1 HOUR)) AS called_at_hour
          FROM series, span)
    LEFT JOIN gold USING ({keys}, called_at_hour)),
future AS ({future_hours_sql("gold", keys)})"""


def future_hours_sql(counts_table: str, keys: str = SERIES) -> str:
    """Build a query for every future hour of each series in ``counts_table``, up to the seven-day horizon."""
    return f"""
    SELECT {keys}, unnest(generate_series(
        known_until + INTERVAL 1 HOUR, known_until::DATE + INTERVAL 7 DAY, INTERVAL 1 HOUR)) AS called_at_hour
    FROM (SELECT DISTINCT {keys} FROM {counts_table}), (SELECT max(called_at_hour) AS known_until FROM {counts_table})"""


def baseline_forecast_sql(counts_table: str) -> str:
    """Build a query that forecasts each future hour as the mean of the same hour in the previous four weeks."""
    return f"""
    SELECT f.council_district, f.priority, f.called_at_hour, coalesce(sum(g.call_count), 0) / 4 AS call_count
    FROM ({future_hours_sql(counts_table)}) f CROSS JOIN range(1, 5) AS weeks(back)
    LEFT JOIN {counts_table} g ON g.council_district = f.council_district AND g.priority = f.priority
        AND g.called_at_hour = f.called_at_hour - to_hours(168 * back)
    GROUP BY ALL"""


def new_records_sql(start_expr: str) -> str:
    """Build a query for records after ``start_expr`` whose incident ID is not in the bronze table."""
    return f"""
    SELECT * FROM records r WHERE called_at > epoch_ms(({start_expr})::TIMESTAMP)
    AND NOT EXISTS (SELECT 1 FROM incidents_bronze b WHERE b.incident_id = r.incident_id)"""


PANEL = panel_ctes()
DISTRICT_PANEL = panel_ctes("council_district")
AREA_PANEL = panel_ctes("patrol_area")

RECORDS = f"""
pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document,
           coalesce(json_type(document, '$.features') = 'ARRAY', false) AS readable
    FROM feed_pages),
features AS (
    SELECT page_id, pull_id, result_offset, fetched_at,
           json_extract(unnest(listed), '$.attributes') AS attributes, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, json_extract(document, '$.features[*]') AS listed FROM pages WHERE readable)),
records AS (
    SELECT *, {", ".join(f"{typed_json_field_sql('attributes', name, data_type)} AS {name}" for name, data_type in FEED_FIELDS.items())}
    FROM features WHERE json_type(attributes) = 'OBJECT')"""

PULL_START = "SELECT coalesce(epoch_ms(max(called_at))::DATE - 1, DATE '2024-02-15') FROM incidents_bronze"
BATCH = f"{RECORDS},\nbatch AS ({new_records_sql(PULL_START)})"
NEW_VALUES = f"""
new_values AS (
    SELECT *, json_type(content) AS kind
    FROM (SELECT {SERIES}, unnest(json_keys(attributes)) AS field, unnest(json_extract(attributes, '$.*')) AS content
          FROM batch)
    WHERE field NOT IN {tuple(FEED_FIELDS)} AND kind != 'NULL')"""
