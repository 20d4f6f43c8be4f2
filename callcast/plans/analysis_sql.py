"""DuckDB SQL equivalents of the exact analysis plans."""

from callcast.plans.inputs_sql import AREA_PANEL, DISTRICT_PANEL, PANEL, SERIES

_HOUR_OF_WEEK = "isodow(called_at_hour), hour(called_at_hour)"

SERIES_CATALOG = f"""
WITH {PANEL}
SELECT {SERIES}, min(called_at_hour) AS first_hour, max(called_at_hour) AS last_hour, count(*) AS active_hours,
       sum(call_count)::BIGINT AS calls, max(call_count) AS peak_count, hours AS panel_hours,
       (hours - count(*)) / hours AS zero_share
FROM gold, span GROUP BY {SERIES}, hours
"""

SERIES_LAG_FEATURES = f"""
WITH {PANEL}
SELECT *, lag(call_count, 1) OVER w AS lag_1, lag(call_count, 24) OVER w AS lag_24,
       lag(call_count, 168) OVER w AS lag_168,
       CASE WHEN lag_24 IS NOT NULL
            THEN sum(call_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END::BIGINT AS sum_24,
       CASE WHEN lag_168 IS NOT NULL
            THEN sum(call_count) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) END::BIGINT AS sum_168
FROM dense WINDOW w AS (PARTITION BY {SERIES} ORDER BY called_at_hour)
"""

SERIES_AUTOCORRELATION = f"""
WITH {AREA_PANEL},
centred AS (SELECT *, call_count - avg(call_count) OVER (PARTITION BY patrol_area) AS deviation FROM dense),
paired AS (
    SELECT *, lag(deviation, lag_hours) OVER (PARTITION BY patrol_area, lag_hours ORDER BY called_at_hour) AS earlier
    FROM centred, (VALUES (1), (2), (3), (6), (12), (24), (168)) lags(lag_hours))
SELECT patrol_area, lag_hours, sum(deviation * earlier) / nullif(sum(deviation * deviation), 0) AS autocorrelation
FROM paired GROUP BY ALL
"""

SERIES_DECOMPOSITION = f"""
WITH {DISTRICT_PANEL},
trended AS (
    SELECT *, (sum(call_count) OVER (w ROWS BETWEEN 83 PRECEDING AND 83 FOLLOWING)
               + (lag(call_count, 84) OVER w + lead(call_count, 84) OVER w) / 2) / 168 AS trend
    FROM dense WINDOW w AS (PARTITION BY council_district ORDER BY called_at_hour) QUALIFY trend IS NOT NULL)
SELECT *, avg(call_count - trend) OVER (PARTITION BY council_district, {_HOUR_OF_WEEK}) AS seasonal,
       call_count - trend - seasonal AS remainder
FROM trended
"""

SERIES_ANOMALIES = f"""
WITH {PANEL},
usual AS (SELECT *, median(call_count::DOUBLE) OVER (PARTITION BY {SERIES}, {_HOUR_OF_WEEK}) AS expected FROM dense)
SELECT *, median(abs(call_count - expected)) OVER (PARTITION BY {SERIES}, {_HOUR_OF_WEEK}) AS spread,
       (call_count - expected) / greatest(spread, 1) AS score
FROM usual QUALIFY abs(score) >= 4
"""

# Minimizing squared error is equivalent to maximizing sum(segment_total^2 / segment_length). Scale the score
# by the fourth power of the series length before the integer division so that distinct scores cannot tie.
SERIES_LEVEL_SHIFTS = f"""
WITH {AREA_PANEL},
daily AS (SELECT patrol_area, called_at_hour::DATE AS call_date, sum(call_count) AS calls FROM dense GROUP BY ALL),
splits AS (
    SELECT *, count(*) OVER so_far AS early_days, sum(calls) OVER so_far AS early_calls,
           count(*) OVER whole - early_days AS late_days, sum(calls) OVER whole - early_calls AS late_calls
    FROM daily WINDOW whole AS (PARTITION BY patrol_area), so_far AS (PARTITION BY patrol_area ORDER BY call_date))
SELECT patrol_area, call_date + 1 AS shift_date, early_calls / early_days AS mean_before,
       late_calls / late_days AS mean_after
FROM splits WHERE early_days >= 14 AND late_days >= 14
QUALIFY row_number() OVER (PARTITION BY patrol_area ORDER BY
    (early_calls * early_calls * late_days + late_calls * late_calls * early_days)
    * pow(early_days + late_days, 4)::HUGEINT // (early_days * late_days) DESC, call_date) = 1
"""

HOUR_OF_WEEK_PROFILE = f"""
WITH {DISTRICT_PANEL}
SELECT council_district, isodow(called_at_hour)::INT AS weekday, hour(called_at_hour)::INT AS hour_of_day,
       count(*) AS weeks, avg(call_count) AS mean_calls,
       list(call_count ORDER BY call_count)[ceil(9 * count(*) / 10)::INT] AS p90_calls, max(call_count) AS max_calls
FROM dense GROUP BY 1, 2, 3
"""

PEAK_HOURS = f"""
WITH {AREA_PANEL}
SELECT patrol_area, (row_number() OVER busiest)::INT AS place, called_at_hour, call_count FROM gold
WINDOW busiest AS (PARTITION BY patrol_area ORDER BY call_count DESC, called_at_hour) QUALIFY place <= 5
"""

VOLUME_SUBTOTALS = f"""
WITH {PANEL},
hourly AS (
    SELECT call_month, {SERIES}, sum(call_count) AS hour_calls
    FROM (SELECT *, strftime(called_at_hour, '%Y-%m') AS call_month FROM gold)
    GROUP BY called_at_hour, CUBE (call_month, {SERIES}))
SELECT coalesce(call_month, 'ALL') AS call_month, coalesce(council_district, 'ALL') AS council_district,
       coalesce(priority, 'ALL') AS priority, sum(hour_calls)::BIGINT AS calls, count(*) AS active_hours,
       max(hour_calls)::BIGINT AS peak_hour_calls
FROM hourly GROUP BY 1, 2, 3
"""

WEEKLY_KPI_HISTORY = f"""
WITH {PANEL},
daily AS (
    SELECT council_district, called_at_hour::DATE AS week_end, sum(call_count) AS all_calls,
           sum(if(priority IN ('P4', 'P5'), call_count, 0)) AS high_calls
    FROM dense GROUP BY ALL),
fortnights AS (
    SELECT e.council_district, e.week_end, e.week_end - d.week_end < 7 AS recent, d.all_calls, d.high_calls
    FROM daily e JOIN daily d ON e.council_district = d.council_district AND e.week_end - d.week_end BETWEEN 0 AND 13)
SELECT council_district, week_end, (sum(all_calls) FILTER (recent))::BIGINT AS calls,
       (sum(all_calls) FILTER (NOT recent))::BIGINT AS prior_calls,
       (sum(high_calls) FILTER (recent))::BIGINT AS high_priority_calls,
       (sum(high_calls) FILTER (NOT recent))::BIGINT AS prior_high_priority_calls,
       100 * (calls - prior_calls) / nullif(prior_calls, 0) AS change_pct
FROM fortnights GROUP BY council_district, week_end HAVING count(*) = 14
"""
