"""DuckDB SQL equivalents of the feed plans."""

from callcast.plans.inputs_sql import (
    FIELDS,
    RECORDS,
    parse_date_sql,
    typed_json_field_sql,
)

PLANNED_PAGES_CTES = f"""
counts AS (
    SELECT pull_id, {parse_date_sql("since_date")} AS since, CASE WHEN json_valid(count_body) THEN count_body END AS reply,
           {typed_json_field_sql("reply", "count", "bigint")} AS number, CASE WHEN number >= 0 THEN number END AS announced
    FROM feed_pulls),
planned AS (SELECT pull_id, since, unnest(range(0, announced + 2000, 2000)) AS result_offset FROM counts)"""

FEED_PAGED_SCAN = f"""
WITH {RECORDS}, {PLANNED_PAGES_CTES},
chosen AS (
    SELECT page_id, since FROM pages JOIN planned USING (pull_id, result_offset) WHERE readable
    QUALIFY row_number() OVER (PARTITION BY pull_id, result_offset ORDER BY fetched_at DESC, page_id DESC) = 1)
SELECT pull_id, result_offset, {FIELDS} FROM records JOIN chosen USING (page_id)
WHERE called_at > epoch_ms(since::TIMESTAMP)
"""

FEED_PAGE_PLAN = f"""
WITH {RECORDS}, {PLANNED_PAGES_CTES}
SELECT pull_id, result_offset, count(page_id) AS replies,
       CASE WHEN bool_or(readable) THEN 'ok' WHEN count(page_id) > 0 THEN 'failed' ELSE 'missing' END AS status
FROM planned LEFT JOIN pages USING (pull_id, result_offset) GROUP BY pull_id, result_offset
"""

FEED_PULL_RECONCILIATION = f"""
WITH {RECORDS}, {PLANNED_PAGES_CTES}
SELECT pull_id, announced, count(page_id) AS received,
       count(DISTINCT row({FIELDS})) FILTER (page_id IS NOT NULL) AS distinct_records,
       count(DISTINCT incident_id) AS distinct_ids, announced - distinct_records AS shortfall
FROM counts LEFT JOIN records USING (pull_id) GROUP BY pull_id, announced
"""

FEED_SCHEMA_REPORT = f"""
WITH {RECORDS},
members AS (
    SELECT page_id, place, fetched_at, unnest(json_keys(attributes)) AS field,
           json_type(unnest(json_extract(attributes, '$.*'))) AS kind,
           generate_subscripts(json_keys(attributes), 1) AS member_no
    FROM records),
last_members AS (
    SELECT * FROM members
    QUALIFY row_number() OVER (PARTITION BY page_id, place, field ORDER BY member_no DESC) = 1)
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(coalesce(kind, 'null')) END AS json_type,
       count(*) AS record_count, count(DISTINCT page_id) AS page_count,
       make_timestamp(epoch_us(min(fetched_at))) AS first_seen
FROM last_members GROUP BY ALL
"""
