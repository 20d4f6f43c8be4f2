"""Tests for cleaning, panels and dashboard metrics on inputs small enough to verify by hand."""

import math
from datetime import date

import pytest
from callcast.jobs import upkeep
from callcast.operators import series
from callcast.operators.cleaning import clean_calls
from callcast.operators.panel import Panel, zero_filled_counts
from callcast.plans import inputs
from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.made_up import at, make_bronze_df, make_call, to_epoch_ms

TODAY = date(2024, 5, 1)


def test_priority_filter_uses_lexicographic_range_unless_strict(spark):
    codes = ["1", "5", "10", "4.5", "2A", "3 ", "50", "5 ", " 1", "", "9", "２", None]
    calls_df = make_bronze_df(spark, [make_call(1, priority=code) for code in codes])
    assert collect_sorted_values(clean_calls(calls_df), "priority") == [
        "P1",
        "P10",
        "P2A",
        "P3 ",
        "P4.5",
        "P5",
    ]
    assert collect_sorted_values(clean_calls(calls_df, strict=True), "priority") == [
        "P1",
        "P5",
    ]


def test_districts_are_truncated_to_integers(spark):
    calls_df = make_bronze_df(
        spark,
        [
            make_call(1, council_district=value)
            for value in (1.0, 3.9, 7.0, 0.0, 7.5, math.nan, None)
        ],
    )
    assert collect_sorted_values(clean_calls(calls_df), "council_district") == [
        "D1",
        "D3",
        "D7",
    ]


def test_strict_cleaning_accounts_for_every_row(spark, warehouse, awkward_dir):
    calls_df = inputs.read_bronze(spark, awkward_dir)
    rejected_df = upkeep.build_strict_silver(warehouse, calls_df)
    accepted_df = warehouse.read(upkeep.STRICT_SILVER)
    assert accepted_df.count() + rejected_df.count() == calls_df.count()
    assert set(collect_sorted_values(accepted_df, "priority")) == {
        "P1",
        "P2",
        "P3",
        "P4",
        "P5",
    }


def test_compaction_partitions_by_call_date(spark, warehouse):
    compacted_df = upkeep.compact(
        warehouse,
        make_bronze_df(
            spark,
            [
                make_call(1),
                make_call(1),
                make_call(2, "2024-01-01"),
                make_call(3, None),
            ],
        ),
    )
    partition_values = sorted(
        file.split("/")[-2].partition("=")[2] for file in compacted_df.inputFiles()
    )
    assert partition_values == [
        "2024-01-01",
        "2024-04-30",
        "__HIVE_DEFAULT_PARTITION__",
    ]


@pytest.mark.parametrize(
    ("todays_calls", "hours"), [([], 3), ([make_call(5, "2024-05-01 00:05")], 24)]
)
def test_zero_fill_range_is_computed_before_excluding_current_day(
    spark, todays_calls, hours
):
    calls = [make_call(1, f"2024-04-30 {time}") for time in ("00:10", "00:50", "02:05")]
    calls += [
        make_call(4, "2024-04-30 01:30", council_district=2.0, priority="4"),
        *todays_calls,
    ]
    for include_all_pairs, pair_count in ((False, 2), (True, 4)):
        counts = collect_sorted_values(
            zero_filled_counts(
                clean_calls(make_bronze_df(spark, calls)), TODAY, include_all_pairs
            ),
            "call_count",
        )
        assert (len(counts), sum(counts)) == (pair_count * hours, 4)


def test_zero_filled_counts_are_empty_before_first_complete_day(spark):
    assert zero_filled_counts(
        clean_calls(
            make_bronze_df(
                spark, [make_call(1, "2024-05-01 03:00"), make_call(2, None)]
            )
        ),
        TODAY,
    ).isEmpty()


@pytest.mark.parametrize("calls", [3, 3_000_000_007])
def test_level_shift_ties_resolve_to_earliest_date(spark, calls):
    counts_df = spark.range(45).selectExpr(
        "1 AS key",
        "DATE '2024-01-01' + int(id) AS day",
        f"if(id div 15 = 1, {calls}L, 1) AS n",
    )
    assert collect_sorted_values(
        series.detect_level_shifts(Panel.of(counts_df, ["key"], "day", "n")),
        "shift_date",
    ) == [date(2024, 1, 16)]


def test_autocorrelation_is_null_for_constant_or_short_series(spark):
    counts_df = spark.range(6).selectExpr(
        "id % 2 AS key",
        "timestamp_seconds(id div 2 * 3600) AS at",
        "7 + id % 2 * id AS n",
    )
    result_df = series.compute_autocorrelation(
        Panel.of(counts_df, ["key"], "at", "n"), lags=(2, 3)
    )
    assert collect_sorted_rows(result_df) == [
        (0, 2, None),
        (0, 3, None),
        (1, 2, -0.5),
        (1, 3, None),
    ]
