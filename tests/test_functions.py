"""Tests for column expressions against pandas, NumPy and hand-computed values."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, to_date

from callcast.functions import clock, codes, geo
from tests.compare import collect_sorted_rows, collect_sorted_values


def evaluate(spark, schema: str, rows: list[tuple], column) -> list:
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


@pytest.mark.parametrize("width", [1, 3, 6, 12])
def test_time_buckets_match_pandas_before_and_after_epoch(spark, width):
    hours = pd.Series(pd.to_datetime(np.arange(-100, 100), unit="h"))
    hours_df = spark.range(-100, 100).select(clock.hour_at(col("id")).alias("hour"))
    result_df = hours_df.select(
        "hour", clock.nearest_bucket("hour", width), clock.floor_bucket("hour", width)
    )
    assert collect_sorted_rows(result_df) == list(
        zip(hours, hours.dt.round(f"{width}h"), hours.dt.floor(f"{width}h"))
    )


def test_priority_number_requires_trailing_ascii_digit(spark):
    keys = [
        ("P2",),
        ("P10",),
        ("P4.5",),
        ("P2A",),
        ("P3 ",),
        ("P1９",),
        ("P1-",),
        ("P1.",),
    ]
    assert evaluate(spark, "key string", keys, codes.priority_number("key")) == [
        2,
        0,
        5,
        *[None] * 5,
    ]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-1",
        "2024-02-01 00:00",
        "2024-02-01\n",
        " 2024-02-01",
        "",
        None,
    ]
    actual = evaluate(
        spark,
        "text string",
        [(text,) for text in date_strings],
        clock.parse_date("text").cast("string"),
    )
    assert actual == ["2024-02-29", *[None] * 7]


def test_local_day_hours_handles_dst_transitions(spark):
    days = [("2024-03-10",), ("2024-11-03",), ("2024-06-01",)]
    hours = clock.local_day_hours(to_date("day"), "America/New_York")
    assert evaluate(spark, "day string", days, hours) == [23, 25, 24]


def test_mercator_projection_round_trip(spark):
    positions_df = spark.createDataFrame(
        [(-70.38, 37.61), (179.9, -84.0)], "longitude double, latitude double"
    )
    point = array("x", "y")
    round_trip_df = positions_df.withColumns(geo.project_to_mercator()).select(
        geo.mercator_to_longitude(point), geo.mercator_to_latitude(point)
    )
    assert np.allclose(
        collect_sorted_rows(round_trip_df),
        collect_sorted_rows(positions_df),
        rtol=0,
        atol=1e-10,
    )


@pytest.mark.parametrize("most_ranges", [1, 3, 100])
def test_range_filter_covers_all_intervals_and_is_exact_with_enough_ranges(
    spark, most_ranges
):
    rng = random.Random(1)
    intervals = [
        (start, start + rng.randrange(1, 30))
        for start in rng.sample(range(-400, 400), 30)
    ]
    expected = {value for start, end in intervals for value in range(start, end)}
    actual = set(
        collect_sorted_values(
            spark.range(-500, 500).where(
                clock.build_range_filter("id", intervals, most_ranges)
            ),
            "id",
        )
    )
    assert actual == expected if most_ranges == 100 else actual > expected
