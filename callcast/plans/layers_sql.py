"""DuckDB reference queries for the silver, gold and panel plans."""

from callcast.plans.inputs_sql import (
    AREA_PANEL,
    BATCH,
    FIELDS,
    IS_VALID,
    NEW_VALUES,
    PANEL,
    RECORDS,
    SERIES,
    clean_calls_sql,
    hourly_counts_sql,
    parse_date_sql,
)

SILVER_STREAM = SILVER_BATCH = clean_calls_sql("incidents_bronze")

SILVER_STRICT_QUARANTINE = """
SELECT *, concat_ws(',',
    CASE WHEN incident_id IS NULL THEN 'no_id' END,
    CASE WHEN called_at IS NULL THEN 'no_time' END,
    CASE WHEN priority IN ('1', '2', '3', '4', '5') THEN NULL ELSE 'bad_priority' END,
    CASE WHEN council_district BETWEEN 1 AND 7 THEN NULL ELSE 'bad_district' END) AS reasons
FROM incidents_bronze WHERE reasons != ''
"""

BRONZE_COMPACTION = f"""
SELECT {FIELDS}, min(load_day) AS load_day, count(*) AS copies, epoch_ms(called_at)::DATE AS called_at_date
FROM incidents_bronze GROUP BY {FIELDS}
"""

GOLD_REFRESH = f"WITH {PANEL} SELECT * FROM gold"

FULL_REBUILD = f"""
WITH {PANEL}, regular AS (SELECT * FROM silver WHERE priority IN ('P1', 'P2', 'P3', 'P4', 'P5'))
{hourly_counts_sql("regular", "2024-05-01")}
"""

GOLD_INCREMENTAL_MERGE = f"""
WITH {PANEL}, {BATCH},
grown AS (SELECT {FIELDS} FROM incidents_bronze UNION ALL SELECT {FIELDS} FROM batch),
new_silver AS ({clean_calls_sql("grown")}),
new_gold AS ({hourly_counts_sql("new_silver", "2024-05-15")})
SELECT {SERIES}, called_at_hour, gold.call_count AS old_count, new_gold.call_count
FROM new_gold LEFT JOIN gold USING ({SERIES}, called_at_hour)
WHERE gold.call_count IS DISTINCT FROM new_gold.call_count
"""

GOLD_POINT_IN_TIME = f"""
WITH silver AS ({clean_calls_sql("incidents_bronze")}),
runs AS (SELECT DISTINCT {parse_date_sql("load_day")} - 1 AS run FROM incidents_bronze),
published AS (
    SELECT {SERIES}, called_at_hour, run, count(*) AS call_count
    FROM (SELECT *, {parse_date_sql("load_day")} - 1 AS loaded FROM silver) JOIN runs ON loaded <= run AND called_at_date < run
    GROUP BY ALL),
changed AS (
    SELECT * FROM published
    QUALIFY call_count IS DISTINCT FROM lag(call_count) OVER (PARTITION BY {SERIES}, called_at_hour ORDER BY run))
SELECT {SERIES}, called_at_hour, run AS valid_from,
       lead(run) OVER (PARTITION BY {SERIES}, called_at_hour ORDER BY run) AS valid_to, call_count
FROM changed
"""

REFRESH_SCHEMA_EVOLUTION = f"""
WITH {BATCH}, {NEW_VALUES},
grown AS (SELECT {SERIES} FROM incidents_bronze UNION ALL SELECT {SERIES} FROM batch),
layers AS (
    SELECT 'bronze' AS layer, count(*) AS total_rows FROM grown
    UNION ALL SELECT 'silver', count(*) FROM grown WHERE {IS_VALID})
SELECT layer, lower(field) AS column_name,
       CASE WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' WHEN bool_and(kind LIKE '%BIGINT') THEN 'integer'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'number' ELSE 'string' END AS stored_as,
       count(*) FILTER (layer = 'bronze' OR {IS_VALID}) AS filled_rows,
       count(DISTINCT content) FILTER (layer = 'bronze' OR {IS_VALID}) AS distinct_values, total_rows
FROM new_values, layers GROUP BY ALL
"""


def _after_run(existing_table: str, comparison_op: str) -> str:
    return f"""
    SELECT {FIELDS} FROM {existing_table} UNION ALL
    SELECT {FIELDS} FROM records r WHERE epoch_ms(fetched_at) {comparison_op} epoch_ms(TIMESTAMP '2024-05-15 15:00:00')
    AND called_at > (SELECT epoch_ms(coalesce(epoch_ms(max(called_at))::DATE - 1, DATE '2024-02-15')) FROM {existing_table})
    AND NOT EXISTS (SELECT 1 FROM {existing_table} s WHERE s.incident_id = r.incident_id)"""


REFRESH_SUCCESSIVE_RUNS = f"""
WITH {RECORDS},
scheduled AS ({_after_run("incidents_bronze", "<")}),
on_demand AS ({_after_run("scheduled", ">=")}),
runs AS (
    SELECT 1 AS run_no, DATE '2024-05-15' AS today, * FROM scheduled
    UNION ALL SELECT 2, DATE '2024-05-15', * FROM on_demand
    UNION ALL SELECT 3, DATE '2024-05-16', * FROM on_demand)
SELECT run_no, epoch_ms(called_at)::DATE AS called_at_date, count(*) AS bronze_rows,
       count(*) FILTER ({IS_VALID}) AS silver_rows,
       count(*) FILTER ({IS_VALID} AND epoch_ms(called_at) < today) AS gold_calls
FROM runs GROUP BY ALL
"""


def _dense_panel_sql(series_keys_sql: str) -> str:
    return f"""
WITH {PANEL},
all_hours AS (
    SELECT unnest(generate_series(min(called_at_hour), max(called_at_hour), INTERVAL 1 HOUR)) AS called_at_hour
    FROM silver)
SELECT {SERIES}, called_at_hour, coalesce(call_count, 0) AS call_count
FROM (SELECT * FROM {series_keys_sql}, all_hours) LEFT JOIN gold USING ({SERIES}, called_at_hour)
WHERE called_at_hour < TIMESTAMP '2024-05-01' ORDER BY ALL
"""


PANEL_DENSE_OBSERVED = _dense_panel_sql(f"(SELECT DISTINCT {SERIES} FROM silver)")

PANEL_DENSE_CARTESIAN = _dense_panel_sql(
    "(SELECT DISTINCT council_district FROM silver), (SELECT DISTINCT priority FROM silver)"
)

PANEL_PATROL_AREAS = f"WITH {AREA_PANEL} SELECT * FROM dense"

PANEL_LOCAL_DAYS = f"""
WITH {PANEL},
daily AS (
    SELECT {SERIES}, timezone('America/New_York', timezone('UTC', called_at_timestamp))::DATE AS local_date,
           count(*) AS calls
    FROM silver WHERE local_date < DATE '2024-05-01' GROUP BY ALL),
dates AS (
    SELECT unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE AS local_date FROM daily)
SELECT {SERIES}, local_date, coalesce(calls, 0) AS call_count,
       ((epoch(timezone('America/New_York', (local_date + 1)::TIMESTAMP))
         - epoch(timezone('America/New_York', local_date::TIMESTAMP))) / 3600)::INT AS day_hours,
       call_count / day_hours AS calls_per_hour
FROM (SELECT * FROM (SELECT DISTINCT {SERIES} FROM daily), dates) LEFT JOIN daily USING ({SERIES}, local_date)
"""
