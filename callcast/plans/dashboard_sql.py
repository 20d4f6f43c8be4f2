"""DuckDB SQL equivalents of the dashboard plans."""

from callcast.plans.inputs_sql import PANEL, baseline_forecast_sql


def with_display_keys(source: str) -> str:
    """Build a query that maps counts or forecasts to the dashboard's display keys and column names."""
    return f"""
    SELECT 'District ' || right(council_district, 1) AS district,
           try_cast(regexp_extract(right(priority, 1), '[0-9]') AS INT) AS priority,
           called_at_hour AS call_hour, call_count AS incidents
    FROM {source}"""


def _time_bucket_sql(width_hours: str) -> str:
    return f"epoch_ms((round_even(epoch(call_hour) / 3600 / {width_hours}, 0) * {width_hours} * 3600000)::BIGINT)"


def _dashboard_ctes(predicate: str = "priority BETWEEN 1 AND 5") -> str:
    return f"""{PANEL},
baseline AS ({baseline_forecast_sql("gold")}),
actuals AS ({with_display_keys("gold")} WHERE called_at_hour >= (SELECT span_end::DATE - INTERVAL 2 MONTH FROM span)),
selected AS (SELECT *, max(call_hour) OVER () AS latest FROM actuals WHERE {predicate}),
overlaid AS (
    SELECT 'actual' AS kind, * EXCLUDE (latest) FROM selected
    UNION ALL SELECT 'forecast', * FROM ({with_display_keys("baseline")}) WHERE {predicate}),
trend AS (
    SELECT kind, district, {_time_bucket_sql("6")} AS call_hour, sum(incidents) AS incidents
    FROM overlaid WHERE district IN (SELECT district FROM selected) GROUP BY 1, 2, 3),
weeks AS (
    SELECT metric,
           coalesce(sum(amount) FILTER (call_hour > latest - INTERVAL 7 DAY), 0)::BIGINT AS last_week,
           coalesce(sum(amount) FILTER (
               call_hour BETWEEN latest - INTERVAL 14 DAY AND latest - INTERVAL 7 DAY), 0)::BIGINT AS prior_week
    FROM (VALUES ('incidents'), ('high_priority')) metrics(metric)
    LEFT JOIN (SELECT 'incidents' AS metric, incidents AS amount, * FROM selected
               UNION ALL SELECT 'high_priority', 1, * FROM selected WHERE priority IN (4, 5)) USING (metric)
    GROUP BY metric),
kpis AS (
    SELECT *, round_even((last_week / nullif(prior_week, 0) - 1) * 100 * 10, 0)::BIGINT / 10 AS change_pct,
           format('{{:,}}', last_week) AS value_text, printf('%.1f%%', change_pct) AS delta_text
    FROM weeks),
totals AS (
    SELECT district, sum(incidents)::BIGINT AS incidents, count(*) FILTER (priority IN (4, 5)) AS high_priority
    FROM selected WHERE call_hour > latest - INTERVAL 7 DAY GROUP BY district),
shares AS (
    SELECT *, round_even(incidents / nullif(sum(incidents) OVER (PARTITION BY kind, call_hour), 0) * 100 * 100, 0)
              / 100 AS pct_total
    FROM (SELECT kind, call_hour, 'Priority ' || priority AS priority, sum(incidents) AS incidents
          FROM overlaid GROUP BY 1, 2, 3)),
mix AS (
    SELECT * FROM shares s WHERE kind = 'actual'
    OR call_hour >= (SELECT max(call_hour) FROM shares a WHERE a.kind = 'actual' AND a.priority = s.priority))"""


_DASHBOARD_CTES = _dashboard_ctes()

DASHBOARD_DEFAULT_PAGE = f"""
WITH {_dashboard_ctes("district = 'District 1' AND priority BETWEEN 1 AND 5")}
SELECT 'trend' AS panel, kind, district AS label, 'incidents' AS measure, call_hour, incidents AS amount FROM trend
UNION ALL SELECT 'kpis', 'actual', metric, 'last_week', NULL, last_week FROM kpis
UNION ALL SELECT 'kpis', 'actual', metric, 'change_pct', NULL, change_pct FROM kpis
UNION ALL SELECT 'map', 'actual', district, 'incidents', NULL, incidents FROM totals
UNION ALL SELECT 'map', 'actual', district, 'high_priority', NULL, high_priority FROM totals
UNION ALL SELECT 'mix', kind, priority, 'incidents', call_hour, incidents FROM mix
UNION ALL SELECT 'mix', kind, priority, 'pct_total', call_hour, pct_total FROM mix
"""

SERVING_ACTUALS = f"WITH {_DASHBOARD_CTES} SELECT * FROM actuals"

SERVING_FORECASTS = f"""
WITH {PANEL},
old_gold AS (SELECT * FROM gold WHERE called_at_hour < TIMESTAMP '2024-04-28'),
baseline AS ({baseline_forecast_sql("old_gold")})
{with_display_keys("baseline")} WHERE called_at_hour > (SELECT span_end FROM span)
"""

DASHBOARD_OPTIONS = f"""
WITH {_DASHBOARD_CTES}
SELECT *, (row_number() OVER (PARTITION BY field ORDER BY choice))::INT AS place
FROM (SELECT 'district' AS field, district AS choice FROM actuals
      UNION SELECT 'priority', priority::VARCHAR FROM actuals WHERE priority IS NOT NULL)
"""

TREND_OVERLAY = f"WITH {_DASHBOARD_CTES} SELECT * FROM trend"

TREND_BUCKETS = f"""
WITH {_DASHBOARD_CTES},
lines AS (
    SELECT district, call_hour, incidents FROM selected
    UNION ALL SELECT 'Aggregated Districts', call_hour, incidents FROM selected)
SELECT width_hours, district, {_time_bucket_sql("width_hours")} AS call_hour, sum(incidents)::BIGINT AS incidents
FROM lines, (VALUES (1), (3), (6), (12)) widths(width_hours) GROUP BY 1, 2, 3
"""

WEEKLY_KPIS = f"WITH {_DASHBOARD_CTES} SELECT * FROM kpis"

DISTRICT_SUMMARY = f"WITH {_DASHBOARD_CTES} SELECT * FROM totals LEFT JOIN district_colors USING (district)"

DISTRICT_DETAIL = f"""
WITH {_DASHBOARD_CTES}
SELECT district, priority, call_hour, selected.incidents, totals.incidents AS week_incidents,
       high_priority AS week_high_priority, color
FROM selected JOIN totals USING (district) LEFT JOIN district_colors USING (district)
"""

PRIORITY_MIX = f"""
WITH {_DASHBOARD_CTES} SELECT call_hour, priority, incidents::BIGINT AS incidents, pct_total FROM mix WHERE kind = 'actual'
"""

PRIORITY_MIX_OVERLAY = f"WITH {_DASHBOARD_CTES} SELECT * FROM mix"

_REQUESTED_CTE = """
requested AS (
    SELECT request_id, aggregate_districts, time_aggregation, actuals.*
    FROM (SELECT *, unnest(list_distinct(districts)) AS district FROM dashboard_requests)
    JOIN actuals USING (district) WHERE list_contains(priorities, priority))"""

REQUEST_KPIS = f"""
WITH {_DASHBOARD_CTES}, {_REQUESTED_CTE},
dated AS (
    SELECT *, max(call_hour) OVER (PARTITION BY request_id) AS latest,
           call_hour > latest - INTERVAL 7 DAY AS this_week,
           call_hour BETWEEN latest - INTERVAL 14 DAY AND latest - INTERVAL 7 DAY AS week_before
    FROM requested)
SELECT request_id, max(latest) AS latest_hour,
       coalesce(sum(dated.incidents) FILTER (this_week), 0)::BIGINT AS incidents,
       coalesce(sum(dated.incidents) FILTER (week_before), 0)::BIGINT AS prior_incidents,
       count(*) FILTER (this_week AND priority IN (4, 5)) AS high_priority,
       count(*) FILTER (week_before AND priority IN (4, 5)) AS prior_high_priority
FROM dashboard_requests LEFT JOIN dated USING (request_id) GROUP BY request_id
"""

REQUEST_TRENDS = f"""
WITH {_DASHBOARD_CTES}, {_REQUESTED_CTE},
widths(time_aggregation, width) AS (VALUES ('hourly', 1), ('3-hours', 3), ('6-hours', 6), ('2', 6), ('12-hours', 12))
SELECT request_id, if(aggregate_districts, 'Aggregated Districts', district) AS district,
       {_time_bucket_sql("width")} AS call_hour, sum(incidents)::BIGINT AS incidents
FROM requested JOIN widths USING (time_aggregation) GROUP BY 1, 2, 3
"""
