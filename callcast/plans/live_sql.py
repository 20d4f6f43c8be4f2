"""DuckDB reference queries for the final state of the streaming tables, after all input is processed."""

from callcast.plans.inputs_sql import AREA_PANEL, SERIES, clean_calls_sql

_TIMED = f"timed AS ({clean_calls_sql('incidents_bronze')} AND called_at IS NOT NULL)"

STREAM_PULL_PROGRESS = """
SELECT pulls.pull_id, page_id, result_offset, (epoch_us(fetched_at) - epoch_us(pulled_at)) // 1000 AS wait_ms
FROM feed_pulls pulls LEFT JOIN feed_pages pages
ON pulls.pull_id = pages.pull_id AND epoch_us(fetched_at) - epoch_us(pulled_at) BETWEEN 0 AND 600000000
"""

STREAM_HOURLY_COUNTS = f"""
WITH {_TIMED}
SELECT {SERIES}, called_at_hour, count(*) AS call_count, count(DISTINCT incident_id) AS incident_count
FROM timed GROUP BY ALL
"""

STREAM_SLIDING_LOAD = f"""
WITH {_TIMED}
SELECT council_district, called_at_hour - to_hours(back) AS window_start,
       called_at_hour + to_hours(6 - back) AS window_end, count(*) AS calls,
       count(*) FILTER (priority IN ('P4', 'P5')) AS high_priority_calls
FROM timed, range(6) AS offsets(back) GROUP BY ALL
"""

STREAM_SURGE_ALERTS = f"""
WITH {_TIMED},
hourly AS (SELECT council_district, called_at_hour, count(*) AS call_count FROM timed GROUP BY ALL)
SELECT *, sum(if(DATE '2024-05-01' - called_at_hour::DATE BETWEEN 1 AND 112, call_count, 0))
          OVER (PARTITION BY council_district, isodow(called_at_hour), hour(called_at_hour)) / 16 AS expected
FROM hourly QUALIFY call_count >= 3 AND call_count > expected + 4 * sqrt(expected)
"""

STREAM_REPEAT_CALLS = """
WITH calls AS (
    SELECT location_id, called_at, incident_id,
           called_at - lag(called_at) OVER (PARTITION BY location_id ORDER BY called_at) AS pause
    FROM (SELECT DISTINCT location_id, called_at, incident_id FROM incidents_bronze)
    WHERE location_id IS NOT NULL AND called_at IS NOT NULL AND incident_id IS NOT NULL),
numbered AS (
    SELECT *, sum(if(pause > 900000, 1, 0)) OVER (PARTITION BY location_id ORDER BY called_at) AS burst FROM calls)
SELECT location_id, epoch_ms(min(called_at)) AS first_call, epoch_ms(max(called_at)) AS last_call,
       count(DISTINCT incident_id) AS incidents
FROM numbered GROUP BY location_id, burst HAVING incidents >= 2
"""

STREAM_AREA_STATUS = f"""
WITH {_TIMED},
calls AS (SELECT *, max(called_at) OVER (PARTITION BY patrol_area) AS latest FROM timed WHERE patrol_area IS NOT NULL)
SELECT patrol_area, count(*) AS total_calls, epoch_ms(max(called_at)) AS last_call,
       min(priority[2:]) FILTER (called_at = latest) AS last_priority,
       count(*) FILTER (called_at > latest - 86400000) AS recent_calls
FROM calls GROUP BY patrol_area
"""

STREAM_FORECAST_UPDATE = f"""
WITH {AREA_PANEL},
daily AS (
    SELECT patrol_area, span_end::DATE + 1 AS forecast_date, called_at_hour::DATE - (span_end::DATE + 1) AS day_no,
           sum(call_count) AS day_calls
    FROM dense, span GROUP BY ALL)
SELECT patrol_area, sum(day_calls)::BIGINT AS calls, if(count(*) > 1, regr_slope(day_calls, day_no), 0) AS slope,
       forecast_date, greatest(avg(day_calls) - slope * avg(day_no), 0) AS call_count_forecast
FROM daily GROUP BY patrol_area, forecast_date
"""
