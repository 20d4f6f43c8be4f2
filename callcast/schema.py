"""Schemas, key columns and names of the input and output tables."""

# Schema of a raw call record from the feed. `called_at` is in epoch milliseconds.
FEED_FIELDS = {
    "incident_id": "bigint",
    "called_at": "bigint",
    "priority": "string",
    "council_district": "double",
    "patrol_area": "bigint",
    "location_id": "bigint",
    "longitude": "double",
    "latitude": "double",
    "call_type": "string",
    "response_minutes": "double",
    "remarks": "string",
}
REQUIRED_FIELDS = ("incident_id", "called_at", "priority", "council_district")

SERIES_KEYS = ("council_district", "priority")
DISTRICT_KEYS = ("council_district",)
AREA_KEYS = ("patrol_area",)
# UTC date of the call, used as the partition column of the large tables.
CALL_DATE = "called_at_date"
# Sentinel key value for rollup rows that aggregate over that key.
ALL = "ALL"

RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FEED_FIELDS.items()
)
BRONZE_SCHEMA = f"{RECORD_SCHEMA}, load_day string"
PULLS_SCHEMA = (
    "pull_id bigint, pulled_at timestamp, since_date string, count_body string"
)
PAGES_SCHEMA = "page_id bigint, pull_id bigint, result_offset bigint, fetched_at timestamp, body string"
REQUESTS_SCHEMA = (
    "request_id bigint, submitted_at timestamp, districts array<string>, priorities array<int>, "
    "aggregate_districts boolean, time_aggregation string"
)
# A polygon is an array of rings, exterior ring first; a ring is an array of [x, y] points.
POLYGON_TYPE = "array<array<array<double>>>"
BOUNDARIES_SCHEMA = f"district string, coordinates array<{POLYGON_TYPE}>"
BOUNDARY_FILES_SCHEMA = "file_name string, body string"
COLORS_SCHEMA = "district string, color string"

BRONZE = "incidents_bronze"
SILVER = "incidents_silver"
GOLD = "hourly_call_counts"
FORECASTS = "hourly_call_forecasts"
