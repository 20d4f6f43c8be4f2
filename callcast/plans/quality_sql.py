"""DuckDB reference queries for the data quality plans."""

from callcast.plans.inputs_sql import DISTRICT_PANEL, parse_date_sql
from callcast.schema import FEED_FIELDS

_IS_BLANK = {"bigint": "false", "double": "isnan({})", "string": "trim({}, ' ') = ''"}

BRONZE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT left(load_day, 7) AS load_month, '{name}' AS field, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(*) FILTER ({_IS_BLANK[data_type].format(name)}) AS blank_count,
           count(DISTINCT {name}) AS distinct_count
    FROM incidents_bronze GROUP BY load_month"""
    for name, data_type in FEED_FIELDS.items()
)

LOAD_AUDIT = f"""
WITH loads AS (
    SELECT load_day, {parse_date_sql("load_day")} - 1 AS ran_on,
           (SELECT max(called_at) FROM incidents_bronze b WHERE b.load_day < days.load_day) AS mark
    FROM (SELECT DISTINCT load_day FROM incidents_bronze) days),
calls AS (SELECT *, min(load_day) OVER (PARTITION BY incident_id) AS first_load FROM incidents_bronze)
SELECT load_day, coalesce(epoch_ms(mark)::DATE - 1, ran_on - 90) AS since_date, count(*) AS row_count,
       count(*) FILTER (called_at <= mark) AS late_rows, count(*) - count(incident_id) AS rows_without_id,
       count(DISTINCT incident_id) FILTER (first_load = load_day) AS new_ids,
       max(ran_on - epoch_ms(called_at)::DATE)::INT AS max_delay_days
FROM calls JOIN loads USING (load_day) GROUP BY load_day, mark, ran_on
"""

LAYER_RECONCILIATION = """
WITH judged AS (
    SELECT *, epoch_ms(called_at)::DATE AS called_at_date,
           coalesce(priority BETWEEN '1' AND '5', false) AS good_priority,
           coalesce(council_district BETWEEN 1 AND 7, false) AS good_district,
           good_priority AND good_district AND called_at_date < DATE '2024-05-01' AS in_gold
    FROM incidents_bronze)
SELECT called_at_date, count(*) AS bronze_rows, count(*) FILTER (NOT good_priority) AS bad_priority,
       count(*) FILTER (good_priority AND NOT good_district) AS bad_district,
       count(*) FILTER (good_priority AND good_district) AS silver_rows,
       count(DISTINCT row(floor(council_district), priority, hour(epoch_ms(called_at)))) FILTER (in_gold) AS gold_rows,
       count(*) FILTER (in_gold) AS gold_calls
FROM judged GROUP BY called_at_date
"""

COVERAGE_GAPS = f"""
WITH {DISTRICT_PANEL},
with_city AS (SELECT * FROM dense UNION ALL SELECT 'ALL', called_at_hour, sum(call_count) FROM dense GROUP BY ALL),
running AS (
    SELECT *, sum(call_count) OVER (PARTITION BY council_district ORDER BY called_at_hour) AS so_far FROM with_city)
SELECT council_district, min(called_at_hour) AS gap_start, max(called_at_hour) AS gap_end, count(*) AS gap_hours
FROM running WHERE call_count = 0 GROUP BY council_district, so_far HAVING gap_hours >= 4
"""
