"""DuckDB SQL equivalents of the ingest plans."""

from callcast.plans.inputs_sql import (
    BATCH,
    FIELDS,
    NEW_VALUES,
    PULL_START,
    RECORDS,
    parse_date_sql,
)
from callcast.schema import FEED_FIELDS

_FIELDS_WITH_LOAD_DAY = f"{FIELDS}, '2024-05-16' AS load_day"
_IS_LATEST = "row_number() OVER (PARTITION BY incident_id ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1"

INGEST_INCREMENTAL = f"WITH {BATCH} SELECT {_FIELDS_WITH_LOAD_DAY} FROM batch"

INGEST_COLD_START = f"""
WITH {RECORDS} SELECT {_FIELDS_WITH_LOAD_DAY} FROM records WHERE called_at > epoch_ms(TIMESTAMP '2024-02-15')
"""

INGEST_RERUN_SAFE = f"WITH {BATCH} SELECT DISTINCT {_FIELDS_WITH_LOAD_DAY} FROM batch WHERE incident_id IS NOT NULL"

INGEST_NEW_FIELDS = f"""
WITH {BATCH},
widened AS (SELECT {FIELDS}, load_day FROM incidents_bronze UNION ALL SELECT {_FIELDS_WITH_LOAD_DAY} FROM batch),
{NEW_VALUES},
filled AS (
    SELECT column_name, false AS added, filled_rows
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM widened) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)
    UNION ALL
    SELECT lower(field), true, count(*) FROM new_values GROUP BY ALL)
SELECT *, (SELECT count(*) FROM widened) AS total_rows FROM filled
"""

INGEST_LATE_BACKFILL = f"""
WITH {RECORDS}
SELECT {_FIELDS_WITH_LOAD_DAY} FROM records ANTI JOIN incidents_bronze USING (incident_id)
WHERE incident_id IS NOT NULL AND called_at <= epoch_ms(({PULL_START})::TIMESTAMP)
QUALIFY {_IS_LATEST}
"""

INGEST_UPSERT = f"""
WITH {RECORDS},
newest AS (SELECT {FIELDS} FROM records WHERE incident_id IS NOT NULL QUALIFY {_IS_LATEST}),
kept AS (
    SELECT {FIELDS} FROM incidents_bronze WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY incident_id
        ORDER BY load_day DESC, {", ".join(f"{name} DESC NULLS LAST" for name in FEED_FIELDS)}) = 1)
SELECT *, 'matched' AS origin FROM newest SEMI JOIN kept USING (incident_id)
UNION ALL SELECT *, 'inserted' FROM newest ANTI JOIN kept USING (incident_id)
UNION ALL SELECT *, 'kept' FROM kept ANTI JOIN newest USING (incident_id)
"""

INCIDENT_VERSION_HISTORY = f"""
WITH {RECORDS},
everything AS (
    SELECT incident_id, priority, council_district, ({parse_date_sql("load_day")} - 1)::TIMESTAMP AS seen_at
    FROM incidents_bronze
    UNION ALL SELECT incident_id, priority, council_district, make_timestamp(epoch_us(fetched_at)) FROM records),
sightings AS (
    SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(council_district) THEN council_district END AS council_district)
    FROM everything WHERE incident_id IS NOT NULL AND seen_at IS NOT NULL),
changes AS (
    SELECT *, row_number() OVER in_order AS sighting_no FROM sightings
    WINDOW in_order AS (PARTITION BY incident_id ORDER BY seen_at, priority NULLS FIRST, council_district NULLS FIRST)
    QUALIFY sighting_no = 1 OR priority IS DISTINCT FROM lag(priority) OVER in_order
        OR council_district IS DISTINCT FROM lag(council_district) OVER in_order)
SELECT incident_id, (row_number() OVER versions)::INT AS version_no, priority, council_district,
       seen_at AS valid_from, lead(seen_at) OVER versions AS valid_to
FROM changes WINDOW versions AS (PARTITION BY incident_id ORDER BY sighting_no)
"""
