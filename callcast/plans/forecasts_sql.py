"""DuckDB SQL equivalents of the closed-form forecast plans."""

from callcast.plans.inputs_sql import (
    AREA_PANEL,
    FIELDS,
    PANEL,
    RECORDS,
    SERIES,
    baseline_forecast_sql,
    clean_calls_sql,
    future_hours_sql,
)

_LAGGED_CTE = f"""
lagged AS (
    SELECT *, date_diff('hour', called_at_hour, span_end) AS age, lag(call_count, 168) OVER w AS last_week,
           (last_week + lag(call_count, 336) OVER w + lag(call_count, 504) OVER w + lag(call_count, 672) OVER w)
           / 4 AS four_weeks
    FROM dense, span WINDOW w AS (PARTITION BY {SERIES} ORDER BY called_at_hour))"""

FORECAST_SEASONAL_TREND = f"""
WITH {PANEL},
timed AS (
    SELECT *, hour(called_at_hour) AS slot, date_diff('hour', span_start, called_at_hour) AS t
    FROM dense, span WHERE hours >= 48),
slots AS (SELECT {SERIES}, slot, count(*) AS n, avg(t) AS mean_t, avg(call_count) AS mean_y FROM timed GROUP BY ALL),
centred AS (SELECT {SERIES}, t - mean_t AS dt, call_count - mean_y AS dy FROM timed JOIN slots USING ({SERIES}, slot)),
slopes AS (SELECT {SERIES}, sum(dt * dy) / sum(dt * dt) AS slope, sum(dt * dt) AS spread FROM centred GROUP BY ALL),
fits AS (
    SELECT {SERIES}, slope, spread, sum(pow(dy - slope * dt, 2)) / (count(*) - 25) AS noise
    FROM centred JOIN slopes USING ({SERIES}) GROUP BY ALL),
ahead AS (
    SELECT *, date_diff('hour', span_start, called_at_hour) - mean_t AS dt, mean_y + slope * dt AS fitted,
           1.644853627 * sqrt(noise * (1 + 1 / n + dt * dt / spread)) AS margin
    FROM (SELECT *, hour(called_at_hour) AS slot FROM future, span)
    JOIN slots USING ({SERIES}, slot) JOIN fits USING ({SERIES}))
SELECT {SERIES}, called_at_hour, greatest(fitted, 0) AS call_count_forecast,
       greatest(fitted - margin, 0) AS call_count_lower, greatest(fitted + margin, 0) AS call_count_upper
FROM ahead
"""

FORECAST_EXPONENTIAL_SMOOTHING = f"""
WITH {AREA_PANEL},
histories AS (
    SELECT patrol_area, list([call_count, hour(called_at_hour) + 2]::DOUBLE[] ORDER BY called_at_hour) AS counts,
           avg(call_count) FILTER (called_at_hour < span_start + INTERVAL 168 HOUR) AS start_level
    FROM dense, span GROUP BY patrol_area),
states AS (
    SELECT patrol_area, list_reduce(
        list_prepend(list_resize([start_level], 25, 0), counts),
        lambda state, seen: list_transform(state, lambda term, i:
            term + (seen[1] - state[1] - state[seen[2]::INT])
                   * CASE i WHEN 1 THEN 0.01 WHEN seen[2] THEN 0.05 ELSE 0 END)
    ) AS state
    FROM histories)
SELECT patrol_area, span_end + to_hours(ahead) AS called_at_hour,
       greatest(state[1] + state[hour(called_at_hour) + 2], 0) AS call_count_forecast
FROM states, span, range(1, 25) AS steps(ahead)
"""

_SLOT = "date_diff('hour', span_start, called_at_hour) % period_hours AS slot"

FORECAST_MODEL_SELECTION = f"""
WITH {AREA_PANEL},
candidates(period_hours, cycles) AS (VALUES (24, 8), (24, 16), (168, 8), (168, 16)),
aged AS (
    SELECT *, date_diff('hour', called_at_hour, span_end) AS age, {_SLOT}
    FROM dense, span, candidates),
means AS (
    SELECT patrol_area, period_hours, cycles, slot,
           coalesce(list_sum((list(call_count ORDER BY age) FILTER (age >= 168))[:cycles]), 0) / cycles AS trial,
           list_sum(list(call_count ORDER BY age)[:cycles]) / cycles AS latest
    FROM aged GROUP BY patrol_area, period_hours, cycles, slot),
winners AS (
    SELECT patrol_area, period_hours, cycles, sum(pow(call_count - trial, 2)) AS holdout_error
    FROM aged JOIN means USING (patrol_area, period_hours, cycles, slot) WHERE age < 168
    GROUP BY patrol_area, period_hours, cycles
    QUALIFY row_number() OVER (PARTITION BY patrol_area ORDER BY holdout_error, period_hours, cycles) = 1)
SELECT patrol_area, called_at_hour, period_hours, cycles, holdout_error, coalesce(latest, 0) AS call_count_forecast
FROM (SELECT *, {_SLOT} FROM future JOIN winners USING (patrol_area), span)
LEFT JOIN means USING (patrol_area, period_hours, cycles, slot)
"""

FORECAST_BACKTEST = f"""
WITH {PANEL}, {_LAGGED_CTE},
before_fold AS (
    SELECT {SERIES}, fold, hour(called_at_hour) AS slot, avg(call_count) AS hour_of_day
    FROM lagged, range(4) AS folds(fold) WHERE age >= 168 * (fold + 1) GROUP BY ALL),
tested AS (
    SELECT *, age // 168 AS fold, hour(called_at_hour) AS slot, ((671 - age) % 168 // 24 + 1)::INT AS lead_day
    FROM lagged WHERE age < 672 AND hours >= 1344),
errors AS (
    SELECT unnest(['last_week', 'four_weeks', 'hour_of_day']) AS model, {SERIES}, lead_day,
           call_count - unnest([last_week, four_weeks, hour_of_day]) AS miss
    FROM tested JOIN before_fold USING ({SERIES}, fold, slot))
SELECT model, {SERIES}, lead_day, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse FROM errors GROUP BY ALL
"""

FORECAST_INTERVAL_COVERAGE = f"""
WITH {PANEL}, {_LAGGED_CTE},
errors AS (SELECT {SERIES}, age, call_count - four_weeks AS miss FROM lagged WHERE hours >= 1512),
radii AS (
    SELECT {SERIES}, abs(miss) AS radius FROM errors WHERE age BETWEEN 168 AND 839
    QUALIFY row_number() OVER (PARTITION BY {SERIES} ORDER BY radius) = 606)
SELECT {SERIES}, radius, count(*) FILTER (abs(miss) <= radius) AS covered, count(*) FILTER (miss > radius) AS above,
       count(*) FILTER (miss < -radius) AS below, covered / 168 AS coverage
FROM errors JOIN radii USING ({SERIES}) WHERE age < 168 GROUP BY {SERIES}, radius
"""

FORECAST_SCORECARD = f"""
WITH {PANEL}, {RECORDS},
baseline AS ({baseline_forecast_sql("gold")}),
delivered AS (SELECT {FIELDS} FROM incidents_bronze UNION ALL SELECT {FIELDS} FROM records),
truths AS (
    SELECT {SERIES}, called_at_hour, count(DISTINCT incident_id) AS truth FROM ({clean_calls_sql("delivered")}) GROUP BY ALL)
SELECT council_district, called_at_hour::DATE AS called_at_date, sum(call_count) AS forecast_calls,
       sum(coalesce(truth, 0))::BIGINT AS actual_calls, sum(abs(call_count - coalesce(truth, 0))) AS absolute_error
FROM baseline LEFT JOIN truths USING ({SERIES}, called_at_hour) GROUP BY ALL
"""

# At the optimum, series, district and city adjustments sum to 0; the aggregation constraints then determine all three.
FORECAST_HIERARCHY = f"""
WITH {PANEL},
nodes AS (
    SELECT coalesce(council_district, 'ALL') AS council_district, coalesce(priority, 'ALL') AS priority,
           called_at_hour, sum(call_count) AS call_count
    FROM gold GROUP BY called_at_hour, ROLLUP (gold.council_district, gold.priority)),
bases AS (
    SELECT f.council_district, f.priority, f.called_at_hour, median(coalesce(n.call_count, 0)::DOUBLE) AS base
    FROM ({future_hours_sql("nodes")}) f CROSS JOIN range(1, 5) AS weeks(back)
    LEFT JOIN nodes n ON n.council_district = f.council_district AND n.priority = f.priority
        AND n.called_at_hour = f.called_at_hour - to_hours(168 * back)
    GROUP BY ALL),
districts AS (
    SELECT council_district, called_at_hour, count(*) - 1 AS n, sum(base) FILTER (priority = 'ALL') AS own,
           sum(base) FILTER (priority != 'ALL') - own AS excess
    FROM bases WHERE council_district != 'ALL' GROUP BY council_district, called_at_hour),
city AS (
    SELECT called_at_hour, (sum(own + excess / (n + 1)) - base) / (1 + sum(n / (n + 1))) AS city_change
    FROM districts JOIN (SELECT called_at_hour, base FROM bases WHERE council_district = 'ALL') USING (called_at_hour)
    GROUP BY called_at_hour, base)
SELECT {SERIES}, called_at_hour, base AS base_forecast,
       base + CASE WHEN council_district = 'ALL' THEN city_change
                   WHEN priority = 'ALL' THEN (excess - n * city_change) / (n + 1)
                   ELSE -(excess + city_change) / (n + 1) END AS call_count_forecast
FROM bases JOIN city USING (called_at_hour) LEFT JOIN districts USING (council_district, called_at_hour)
"""
