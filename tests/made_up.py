"""Test data builders. All calls, feed responses and maps are synthetic, and some are deliberately malformed."""

import json
import math
import random
import uuid
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from callcast.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from callcast.functions.geo import EARTH_RADIUS_METRES
from callcast.sources.dataset import TABLE_SCHEMAS

LAST_LOAD = date(2024, 5, 1)
PULLED_AT = datetime(2024, 5, 15, 13, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_epoch_ms(text: str) -> int:
    """Convert a UTC timestamp such as '2024-04-30 10:15' to epoch milliseconds."""
    return round(datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp() * 1000)


def at(text: str) -> datetime:
    """Parse a UTC timestamp as a naive datetime, matching the output of the comparison helpers."""
    return datetime.fromisoformat(text)


def position(x: float, y: float) -> dict:
    """Convert Mercator coordinates in metres to longitude and latitude."""
    return {
        "longitude": math.degrees(x / EARTH_RADIUS_METRES),
        "latitude": math.degrees(math.atan(math.sinh(y / EARTH_RADIUS_METRES))),
    }


def record(
    incident_id: int | None, called_at: str | int | None = "2024-04-30 10:00", **fields
) -> dict:
    """Build a valid call record in the feed format."""
    called_at = to_epoch_ms(called_at) if isinstance(called_at, str) else called_at
    return {
        "incident_id": incident_id,
        "called_at": called_at,
        "priority": "1",
        "council_district": 1.0,
    } | fields


def make_call(
    incident_id: int | None, called_at: str | int | None = "2024-04-30 10:00", **fields
) -> dict:
    """Build a valid call row for the bronze table."""
    return record(incident_id, called_at, load_day="2024-05-02") | fields


def body(*records: dict | None) -> str:
    return json.dumps(
        {"features": [{"attributes": attributes} for attributes in records]}
    )


def page(
    page_id: int,
    response_body: str | None,
    pull_id: int = 1,
    offset: int = 0,
    seconds: float = 1,
) -> dict:
    fetched_at = PULLED_AT + timedelta(seconds=seconds)
    return {
        "page_id": page_id,
        "pull_id": pull_id,
        "result_offset": offset,
        "fetched_at": fetched_at,
        "body": response_body,
    }


def pull(pull_id: int, count: int | str | None, since: str = "2024-04-30") -> dict:
    count_body = json.dumps({"count": count}) if isinstance(count, int) else count
    return {
        "pull_id": pull_id,
        "pulled_at": PULLED_AT,
        "since_date": since,
        "count_body": count_body,
    }


def make_square(x: float, y: float, side: float) -> list[list[float]]:
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def feature(district: str | None, geometry_type: str | None, coordinates=None) -> dict:
    geometry = (
        {"type": geometry_type, "coordinates": coordinates} if geometry_type else None
    )
    return {
        "type": "Feature",
        "properties": {"District": district} if district else {},
        "geometry": geometry,
    }


def make_feature_collection(*features: dict | None) -> str:
    return json.dumps({"type": "FeatureCollection", "features": features})


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split(" ") for column in TABLE_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({column: _arrow_type(sql_type) for column, sql_type in columns}),
    )


def make_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from ``rows`` using the schema of the input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_bronze_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_input_df(spark, "incidents_bronze", rows)


def pages(spark: SparkSession, *response_bodies: str | None) -> DataFrame:
    """Build a DataFrame with one feed page per response body, fetched in the given order."""
    return make_input_df(
        spark,
        "feed_pages",
        [page(i, text, seconds=i) for i, text in enumerate(response_bodies)],
    )


def append_to_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file of rows to each named table under ``folder``."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it so that a running stream never reads a partial file.
        pq.write_table(make_arrow_table(name, rows), table_dir / "_landing")
        (table_dir / "_landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def make_empty_tables() -> dict[str, list[dict]]:
    return {name: [] for name in TABLE_SCHEMAS}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build a small ten-week dataset with nulls, duplicates, ties, boundary values and malformed responses."""
    rng = random.Random(7)
    calls = make_edge_case_calls(rng)
    return {
        "incidents_bronze": calls,
        "feed_pulls": _make_edge_case_pulls(),
        "feed_pages": _make_edge_case_pages(rng),
        "dashboard_requests": _make_edge_case_requests(rng),
        "district_colors": [
            {"district": name, "color": "#112233"}
            for name in ("District 1", "district 2")
        ],
        **_make_edge_case_maps(),
    }


def make_edge_case_calls(rng: random.Random, count: int = 2500) -> list[dict]:
    calls = []
    for i in range(count):
        row = _make_edge_case_record(
            rng, i, to_epoch_ms("2024-02-19 05:00"), to_epoch_ms("2024-05-01 12:00")
        )
        called_at = datetime.fromtimestamp(
            (row["called_at"] or to_epoch_ms("2024-04-01")) / 1000, UTC
        )
        load_day = (
            (called_at + timedelta(days=rng.choice([2, 2, 2, 9]))).date().isoformat()
        )
        row["load_day"] = (
            rng.choice(["2024-02-30", "2024-4-1", "", "soon"])
            if rng.random() < 0.01
            else load_day
        )
        calls += [row] * rng.choice([1] * 20 + [2, 5])
        if row["called_at"] and rng.random() < 0.2:
            gap_ms = rng.choice(
                [
                    0,
                    10 * MINUTE_MS,
                    10 * MINUTE_MS + 1,
                    15 * MINUTE_MS,
                    15 * MINUTE_MS + 1,
                    -DAY_MS,
                ]
            )
            calls.append(
                row
                | {
                    "incident_id": count + i,
                    "called_at": row["called_at"] + gap_ms,
                    "priority": "2",
                }
            )
    calls += [
        make_call(-1, "2024-05-01 00:00", priority="4x", patrol_area=900),
        make_call(-2, None, priority="3y", patrol_area=901),
        make_call(-3, "2024-04-30 23:59:59.999", patrol_area=902),
        make_call(-4, "2024-02-29 00:00", priority="1９"),
    ]
    rng.shuffle(calls)
    return calls


def _make_edge_case_record(
    rng: random.Random, incident_id: int, start_ms: int, end_ms: int
) -> dict:
    def sample_value(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    called_at = rng.randrange(start_ms, end_ms)
    location_id = 0 if rng.random() < 0.33 else rng.randrange(300)
    coords = position(
        -1490.5 + location_id * 7919 % 3000, -990.5 + location_id * 104729 % 2000
    )
    invalid_coords = [
        (0.0, 0.0),
        (None, 1.0),
        (math.nan, 0.001),
        (0.001, 89.0),
        (181.0, 0.001),
        (0.001, -90.0),
    ]
    return {
        "incident_id": sample_value(incident_id, None, 7, 7, 7, incident_id // 2),
        "called_at": sample_value(
            called_at,
            None,
            called_at - called_at % HOUR_MS,
            called_at - called_at % DAY_MS,
        ),
        "priority": sample_value(
            rng.choice("12345"),
            None,
            "",
            " ",
            "0",
            "10",
            "2A",
            "4.5",
            "3 ",
            "5 ",
            "50",
            "２",
        ),
        "council_district": sample_value(
            rng.choice([1.0, 1.0, 2.0, 7.0]), None, math.nan, 0.0, -0.0, 2.9, 7.5
        ),
        "patrol_area": sample_value(
            rng.choice([101, 101, 102, 103]), None, -5, rng.randrange(200, 206)
        ),
        "location_id": sample_value(location_id, None),
        **sample_value(
            coords,
            *(
                {"longitude": longitude, "latitude": latitude}
                for longitude, latitude in invalid_coords
            ),
        ),
        "call_type": sample_value("ALARM", None, "alarm", "ALARM  ", "  "),
        "response_minutes": sample_value(
            round(rng.expovariate(0.1), 1), None, -1.0, 0.0, math.nan, math.inf
        ),
        "remarks": sample_value(None, "", "\t", 'said "wait"\nthen left', "🚧 Straße"),
    }


def _make_edge_case_pulls() -> list[dict]:
    invalid_counts = [
        None,
        "",
        '{"count"',
        '{"count":-1}',
        '{"count":"3"}',
        '{"count":2.5}',
        '{"count":3} x',
        "[3]",
    ]
    return [
        pull(1, 4500, "2024-03-01"),
        pull(2, 2000),
        pull(3, 0),
        pull(4, 1, "2024-4-30"),
        pull(5, 1, "2024-02-30"),
        *(pull(6 + i, text) for i, text in enumerate(invalid_counts)),
        pull(50, 2_500_000),
    ]


def _make_edge_case_pages(rng: random.Random) -> list[dict]:
    def make_feed_record() -> dict | None:
        row = _make_edge_case_record(
            rng,
            rng.randrange(2000, 5600),
            to_epoch_ms("2024-04-25"),
            to_epoch_ms("2024-05-15 12:00"),
        )
        row |= {
            name: "n/a"
            for name, value in row.items()
            if isinstance(value, float) and not math.isfinite(value)
        }
        schema_drift_cases = [
            {"priority": 3},
            {"incident_id": "12"},
            {"called_at": 1.5},
            {"council_district": "3"},
            {"council_district": 3},
            {"remarks": {"nested": [1]}},
            {"latitude": True},
            {"Call_Source": "radio"},
            {"units sent.total": 2, "never_set": None},
            {"tags": ["a", "b"]},
        ]
        row |= rng.choice(schema_drift_cases) if rng.random() < 0.3 else {}
        fields = [
            field for field in row.items() if field[1] is not None or rng.random() < 0.5
        ]
        return dict(rng.sample(fields, len(fields)))

    duplicates = [make_feed_record() for _ in range(5)]
    valid_bodies = [
        body(
            *(make_feed_record() for _ in range(15)),
            *rng.choices(duplicates, k=3),
            None,
            {},
        )
        for _ in range(40)
    ]
    invalid_bodies = [
        None,
        "",
        "<html>503</html>",
        '{"error":{"code":429}}',
        valid_bodies[0][:-2],
        valid_bodies[1] + "}",
        '{"features":null}',
    ]
    edge_case_bodies = [
        '{"features": []}',
        valid_bodies[2].replace("[{", '[3, null, {"attributes": 4}, {', 1),
        f"[{valid_bodies[3]}]",
    ]
    return [
        page(
            page_id,
            text,
            pull_id=rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 6, 10, 99]),
            offset=rng.choice([0, 0, 2000, 4000, 6000, 8000, 1000, -2000]),
            seconds=rng.choice([-1, 0, 5, 5, 61.0005, 600, 600.000001]),
        )
        for page_id, text in enumerate(valid_bodies + invalid_bodies + edge_case_bodies)
    ]


def _make_edge_case_requests(rng: random.Random) -> list[dict]:
    districts = [
        "District 1",
        "District 2",
        "District 5",
        "District 7",
        "district 1",
        None,
    ]
    return [
        {
            "request_id": request_id,
            "submitted_at": PULLED_AT,
            "districts": rng.choices(districts, k=rng.randrange(5)),
            "priorities": rng.choices([0, 1, 2, 3, 4, 5, 9, None], k=rng.randrange(5)),
            "aggregate_districts": rng.random() < 0.5,
            "time_aggregation": rng.choice(
                ["hourly", "3-hours", "6-hours", "12-hours", "2", "daily"]
            ),
        }
        for request_id in range(60)
    ]


def _make_edge_case_maps() -> dict[str, list[dict]]:
    overlapping_holes = [
        make_square(-1500, -1000, 1500),
        make_square(-1200, -800, 500),
        make_square(-1000, -600, 500),
    ]
    triangle = [[[-500.0, -900.0], [1400.0, -700.0], [300.0, 900.0], [-500.0, -900.0]]]
    multipolygon = [
        [make_square(900, 300, 500)],
        [make_square(-1100, -700, 200)],
        [make_square(900, 300, 500)],
        [],
    ]
    revised_geojson = make_feature_collection(
        feature("D9", "Point", [0, 0]),
        feature("D2", "Polygon", overlapping_holes),
        feature("D8", None),
        None,
        feature(None, "Polygon", [make_square(-2000, -2000, 4000)]),
        feature("D2", "MultiPolygon", multipolygon),
        feature("D1", "polygon", triangle),
    )
    file_contents = [
        revised_geojson,
        make_feature_collection(feature("D1", "Polygon", triangle)),
        revised_geojson[:-5],
        make_feature_collection(),
        "",
        "[]",
    ]
    return {
        "district_boundaries": [
            {"district": "D1", "coordinates": [overlapping_holes]},
            {"district": "D2", "coordinates": [triangle]},
            {"district": "D7b", "coordinates": multipolygon},
            {"district": "D5", "coordinates": []},
        ],
        "boundary_files": [
            {"file_name": f"_map {i}+.json", "body": text}
            for i, text in enumerate(file_contents)
        ],
    }


def _arrow_type(sql_type: str) -> pa.DataType:
    return (
        pa.list_(_arrow_type(sql_type[6:-1]))
        if sql_type.startswith("array<")
        else _ARROW_TYPES[sql_type]
    )
