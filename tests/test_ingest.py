"""Tests for the ingest and merge jobs across multiple runs."""

import random
from datetime import date
from decimal import Decimal
from itertools import groupby

import pytest

from callcast.jobs import ingest, merge
from callcast.operators.cleaning import clean_calls
from callcast.operators.counts import gold_counts
from callcast.operators.ingest import exclude_existing_ids, get_ingest_start_date
from callcast.operators.versions import build_version_history
from callcast.plans.ingest import ingest_rerun_safe
from callcast.schema import BRONZE
from callcast.sources.publishing import TableEntry
from callcast.sources.warehouse import Warehouse
from tests.compare import (
    assert_same_rows,
    get_input_files,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.made_up import at, body, make_bronze_df, make_call, pages, record
from tests.stops import Stopped, inject_failure_at_each_call, stopping

TODAY = date(2024, 5, 15)


@pytest.fixture
def stocked(spark, warehouse):
    """Return a warehouse whose latest call is on 1 May, so ingestion starts from 30 April."""
    ingest.import_calls(
        warehouse,
        make_bronze_df(
            spark, [make_call(1, "2024-05-01 12:00"), make_call(None, None)]
        ),
    )
    return warehouse


def test_ingest_requests_overlap_window_and_appends_only_new_records(spark, stocked):
    requested_dates = []
    payload = body(
        record(1),
        record(2),
        record(2),
        record(None),
        record(3, "2024-04-30 00:00"),
        record(4, None),
    )

    appended = ingest.ingest(
        stocked,
        lambda since: requested_dates.append(since) or pages(spark, payload),
        TODAY,
    )

    assert requested_dates == [date(2024, 4, 30)]
    assert appended.row_count == 3
    assert collect_sorted_rows(appended.read().select("incident_id", "load_day")) == [
        (key, "2024-05-16") for key in (None, 2, 2)
    ]
    assert stocked.read(BRONZE).count() == 5


@pytest.mark.parametrize("table_exists", [False, True])
def test_ingest_loads_last_90_days_when_table_is_missing_or_empty(
    spark, warehouse, table_exists
):
    if table_exists:
        ingest.import_calls(warehouse, make_bronze_df(spark, []))
    payload = body(record(1, "2024-02-15 00:00"), record(0, "2024-02-15 00:00:00.001"))
    ingest.ingest(warehouse, pages(spark, payload), TODAY)
    assert collect_sorted_values(warehouse.read(BRONZE), "incident_id") == [0]


def test_ingest_start_date_uses_latest_call_regardless_of_age(spark):
    existing_df = make_bronze_df(
        spark, [make_call(1, "2023-01-10 00:00"), make_call(2, "2022-05-05")]
    )
    assert get_ingest_start_date(existing_df, TODAY) == date(2023, 1, 9)
    assert get_ingest_start_date(existing_df, TODAY, overlap_days=7) == date(2023, 1, 3)


def test_exclude_existing_ids_supports_string_ids(spark):
    batch_df, existing_df = (
        spark.createDataFrame(ids, "incident_id string")
        for ids in ([("a",), ("b",), (None,)], [("a",)])
    )
    assert collect_sorted_values(
        exclude_existing_ids(batch_df, existing_df), "incident_id"
    ) == [None, "b"]


@pytest.mark.parametrize("appends_before_stop", [0, 1, 2])
def test_ingest_distinct_is_idempotent_across_failures_and_reruns(
    spark, stocked, appends_before_stop
):
    feed = pages(
        spark,
        body(record(2), record(2), record(2, priority="3"), record(None), record(None)),
        "<html>",
    )
    with stopping(Warehouse, "append", after=appends_before_stop), pytest.raises(
        Stopped
    ):
        ingest.ingest_distinct(stocked, feed, TODAY)
    assert stocked.read(BRONZE).count() == 2

    assert [
        ingest.ingest_distinct(stocked, feed, TODAY).row_count for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_values(stocked.read(ingest.RECORDS_WITHOUT_ID), "place") == [
        3,
        4,
    ]
    assert collect_sorted_values(stocked.read(ingest.UNREADABLE_PAGES), "body") == [
        "<html>"
    ]


def test_ingest_rerun_safe_returns_same_rows_on_rerun(spark, warehouse, awkward_dir):
    first, second = (
        ingest_rerun_safe(spark, awkward_dir, TODAY, warehouse.namespace).toArrow()
        for _ in range(2)
    )
    assert len(first) > 0
    assert_same_rows(first, second)


def test_schema_evolution_preserves_column_mapping_and_values_across_runs(
    spark, stocked
):
    first_payload = body(
        record(1, only_on_stored=1),
        record(2, Units=1, units=2, unset=None),
        record(3, Priority="high"),
    )
    ingest.ingest(stocked, pages(spark, first_payload), TODAY)
    ingest.ingest(stocked, pages(spark, body(record(4, Units=3, tags=[1]))), TODAY)
    ingest.ingest(stocked, pages(spark, body(record(5, units="many"))), TODAY)

    bronze_df = stocked.read(BRONZE).filter("incident_id > 1")
    assert bronze_df.columns[12:-1] == [
        "feed_priority",
        "feed_units",
        "units",
        "tags",
        "feed_feed_units",
    ]
    assert collect_sorted_rows(
        bronze_df.select("incident_id", *bronze_df.columns[12:-1])
    ) == [
        (2, None, 1, 2, None, None),
        (3, "high", None, None, None, None),
        (4, None, 3, None, "[1]", None),
        (5, None, None, None, None, "many"),
    ]


def test_infers_narrowest_lossless_type_for_new_fields(spark, stocked):
    long_fraction = "0.12345678901234567890123"
    # Each case holds two JSON literals and their expected parsed values.
    cases = {
        "flags": ("true", "false", [True, False]),
        "counts": ("1", "-9223372036854775808", [1, -(2**63)]),
        "whole": ("3.0", "2", [3.0, 2.0]),
        "rates": ("0.0001", "25E-301", [0.0001, 25e-301]),
        "precise": (long_fraction, "1e3", [Decimal(long_fraction), Decimal(1000)]),
        "large": (
            "9007199254740993",
            "0.5",
            [Decimal(9007199254740993), Decimal("0.5")],
        ),
        "huge": ("1e400", "1", ["1e400", "1"]),
        "endless": ("1." + "3" * 50, "null", ["1." + "3" * 50, None]),
        "quoted": ('"7"', "7", ["7", "7"]),
        "nested": ('{"a":[1e400]}', '"1e5 \\" 2e5"', ['{"a":[1e400]}', '1e5 " 2e5']),
    }
    json_fields = [
        ", ".join(f'"{name}": {case[row]}' for name, case in cases.items())
        for row in (0, 1)
    ]
    payloads = [
        body(record(2 + row, x=0)).replace(
            '"x": 0', f'"latitude": 42e-1, {json_fields[row]}'
        )
        for row in (0, 1)
    ]

    actual = (
        ingest.ingest(stocked, pages(spark, *payloads), TODAY)
        .read()
        .orderBy("incident_id")
        .toArrow()
        .to_pydict()
    )

    for name, (*_, expected) in cases.items():
        assert [(type(value), value) for value in actual[name]] == [
            (type(value), value) for value in expected
        ], name
    assert actual["latitude"] == [4.2, 4.2]


def test_ingest_does_not_limit_new_fields_per_page(spark, stocked):
    ingest.ingest(
        stocked,
        pages(spark, body(record(2, **{f"extra{n}": n for n in range(1001)}))),
        TODAY,
    )
    assert collect_sorted_values(stocked.read(BRONZE), "extra1000") == [
        None,
        None,
        1000,
    ]


def test_backfill_appends_latest_version_of_late_record_once(spark, stocked):
    feed = pages(
        spark,
        body(record(5, "2024-04-01", priority="1")),
        body(
            record(5, "2024-04-01", priority="2"),
            record(5, "2024-04-30 00:00", priority="3"),
            record(6),
        ),
    )
    assert collect_sorted_rows(
        ingest.backfill(stocked, feed, TODAY).read().select("incident_id", "priority")
    ) == [(5, "3")]
    assert ingest.backfill(stocked, feed, TODAY).row_count == 0


def test_merge_incidents_upserts_across_partitions_atomically_and_idempotently(
    spark, warehouse
):
    existing_df = make_bronze_df(
        spark,
        [make_call(1, "2024-01-05"), make_call(2, "2024-02-05"), make_call(3, None)],
    )
    merge.build_current_incidents(warehouse, existing_df)
    feed = pages(
        spark,
        body(
            record(2, "2024-03-05", priority="4"),
            record(3, "2024-03-06"),
            record(4, None),
        ),
    )
    january_files = [
        file
        for file in get_input_files(warehouse.read(merge.CURRENT_INCIDENTS))
        if "2024-01-05" in file
    ]

    for _ in inject_failure_at_each_call(
        TableEntry, "alter", lambda: merge.merge_incidents(warehouse, feed)
    ):
        assert (
            collect_sorted_values(warehouse.read(merge.CURRENT_INCIDENTS), "origin")
            == ["kept"] * 3
        )

    for _ in range(2):
        merged_df = merge.merge_incidents(warehouse, feed).select(
            "incident_id", "priority", "origin"
        )
        assert collect_sorted_rows(merged_df) == [
            (1, "1", "kept"),
            (2, "4", "matched"),
            (3, "1", "matched"),
            (4, "1", "inserted"),
        ]
    assert january_files and set(january_files) < get_input_files(merged_df)


def test_version_numbers_are_consecutive_for_frequently_updated_incident(spark):
    rng = random.Random(8)
    observations = sorted(
        {(rng.randrange(3000), rng.choice("1112")) for _ in range(400)}
    )
    observations_df = spark.createDataFrame(
        observations, "second int, priority string"
    ).selectExpr(
        "timestamp_seconds(second) AS seen_at",
        "7 AS incident_id",
        "priority",
        "double(NULL) AS council_district",
    )
    starts = [
        next(run)
        for _, run in groupby(observations, key=lambda observation: observation[1])
    ]
    ends = [second for second, _ in starts[1:]] + [None]

    history_df = build_version_history(
        observations_df.union(observations_df)
    ).selectExpr(
        "version_no", "unix_seconds(valid_from)", "priority", "unix_seconds(valid_to)"
    )
    assert collect_sorted_rows(history_df) == [
        (version_no, *start, end)
        for version_no, (start, end) in enumerate(zip(starts, ends), 1)
    ]


def test_merge_gold_matches_full_rebuild_without_rewriting_other_partitions(
    spark, warehouse
):
    existing_df = make_bronze_df(
        spark,
        [
            make_call(1, "2024-04-10 08:00"),
            make_call(2, "2024-04-30 09:10"),
            make_call(3, "2024-05-01 07:00"),
        ],
    )
    batch_df = make_bronze_df(
        spark, [make_call(4, "2024-04-30 09:20"), make_call(5, "2024-05-15 00:00")]
    )
    last_run = date(2024, 5, 1)
    merge.build_gold_by_date(warehouse, existing_df, last_run)
    unaffected_files = [
        file
        for file in get_input_files(warehouse.read(merge.GOLD_BY_DATE))
        if "2024-04-10" in file
    ]

    changes_df = merge.merge_gold(warehouse, existing_df, batch_df, last_run, TODAY)

    assert collect_sorted_rows(changes_df) == [
        ("D1", "P1", at("2024-04-30 09:00"), 1, 2),
        ("D1", "P1", at("2024-05-01 07:00"), None, 1),
    ]
    assert merge.merge_gold(warehouse, existing_df, batch_df, last_run, TODAY).isEmpty()
    gold_df = warehouse.read(merge.GOLD_BY_DATE)
    assert_same_rows(
        gold_df.drop("called_at_date"),
        gold_counts(clean_calls(existing_df.union(batch_df)), TODAY),
    )
    assert unaffected_files and set(unaffected_files) < get_input_files(gold_df)
