"""Tests for the scheduled refresh job, from feed ingestion to forecasts, and its CLI."""

from datetime import date

import pytest
from callcast.jobs import refresh
from callcast.operators.cleaning import clean_calls
from callcast.operators.counts import gold_counts
from callcast.plans.forecasts import forecast_refresh
from callcast.schema import BRONZE, FORECASTS, GOLD, SILVER
from tests.compare import (
    assert_same_rows,
    get_input_files,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.made_up import body, make_call, append_to_tables, to_epoch_ms, pages, record
from tests.stops import Stopped, stopping

TODAY = date(2024, 5, 15)
TABLES = (BRONZE, SILVER, GOLD, FORECASTS)


@pytest.fixture
def feed(spark):
    calls = [
        record(1, "2024-05-13 10:00"),
        record(None, "2024-05-14 23:30"),
        record(2, "2024-05-14", priority="2A"),
    ]
    return pages(spark, body(*calls, record(3, "2024-05-15 08:00")))


def sizes(warehouse) -> list[int]:
    return [warehouse.read(name).count() for name in TABLES]


def test_refresh_is_idempotent_and_next_day_appends_only_new_rows(
    spark, warehouse, feed
):
    assert refresh.refresh(warehouse, feed, TODAY) == 4
    initial_rows = [collect_sorted_rows(warehouse.read(name)) for name in TABLES]
    assert sizes(warehouse) == [4, 4, 3, 2 * 145]

    assert refresh.refresh(warehouse, feed, TODAY) == 0
    assert [
        collect_sorted_rows(warehouse.read(name)) for name in TABLES
    ] == initial_rows

    next_feed = pages(
        spark, body(record(3, "2024-05-15 08:00"), record(4, "2024-05-15 23:00"))
    )
    assert refresh.refresh(warehouse, next_feed, date(2024, 5, 16)) == 1
    assert sizes(warehouse) == [5, 5, 5, 2 * 145]


def test_same_day_refresh_loads_new_pages_exactly_once(spark, warehouse, feed):
    refresh.refresh(warehouse, feed, TODAY)
    extended_feed = feed.union(
        pages(
            spark, body(record(4, "2024-05-14 09:00"), record(None, "2024-05-15 09:00"))
        )
    )
    assert [refresh.refresh(warehouse, extended_feed, TODAY) for _ in range(2)] == [
        2,
        0,
    ]
    assert sizes(warehouse) == [6, 6, 4, 2 * 145]


def test_incremental_refresh_recomputes_only_affected_partitions_and_matches_full_rebuild(
    spark, warehouse, feed
):
    refresh.refresh(warehouse, feed, TODAY)
    unaffected_files = {
        file
        for file in get_input_files(warehouse.read(GOLD))
        if "called_at_date=2024-05-13" in file
    }
    with stopping(refresh, "update_gold", times=3), pytest.raises(Stopped):
        refresh.refresh(
            warehouse, pages(spark, body(record(4, "2024-05-14 23:10"))), TODAY
        )

    for run_date in (date(2024, 5, 17), TODAY):
        refresh.refresh(warehouse, pages(spark), run_date)
        assert_same_rows(
            refresh.read_gold(warehouse),
            gold_counts(clean_calls(warehouse.read(BRONZE)), run_date),
        )
    assert unaffected_files and unaffected_files < get_input_files(warehouse.read(GOLD))
    assert all(
        "/called_at_date=" in file
        for name in (BRONZE, SILVER)
        for file in get_input_files(warehouse.read(name))
    )


def test_new_feed_field_propagates_to_existing_silver_table(spark, warehouse, feed):
    refresh.refresh(warehouse, feed, TODAY)
    next_feed = pages(
        spark, body(record(4, "2024-05-15 23:00") | {"Call.Source": "radio"})
    )
    refresh.refresh(warehouse, next_feed, date(2024, 5, 16))
    assert collect_sorted_values(warehouse.read(SILVER), "`call.source`") == [
        None
    ] * 4 + ["radio"]


def test_downstream_stages_are_retried_twice_without_reingesting(warehouse, feed):
    requested_dates = []
    with stopping(refresh, "publish_forecasts", times=2):
        refresh.refresh(
            warehouse, lambda since: requested_dates.append(since) or feed, TODAY
        )
    assert len(requested_dates) == 1
    assert sizes(warehouse) == [4, 4, 3, 2 * 145]

    with stopping(refresh, "refresh_counts", times=3), pytest.raises(Stopped):
        refresh.refresh(warehouse, feed, TODAY)


def test_downstream_stages_require_successful_ingest(spark, warehouse, feed):
    with stopping(refresh, "ingest"), pytest.raises(Stopped):
        refresh.refresh(warehouse, feed, TODAY)
    assert refresh.refresh(warehouse, pages(spark, body()), TODAY) == 0
    assert not any(map(warehouse.exists, TABLES))


def test_only_full_refresh_applies_new_cleaning_rule_to_existing_rows(warehouse, feed):
    refresh.refresh(warehouse, feed, TODAY)
    bronze_files = sorted(warehouse.read(BRONZE).inputFiles())

    def refresh_and_collect_priorities(**options) -> list[str]:
        return collect_sorted_values(
            refresh.refresh_counts(
                warehouse, warehouse.stream(BRONZE), TODAY, **options
            ),
            "priority",
        )

    assert refresh_and_collect_priorities(strict=True) == ["P1", "P1", "P2A"]
    assert refresh_and_collect_priorities(strict=True, full_refresh=True) == [
        "P1",
        "P1",
    ]
    assert refresh_and_collect_priorities(strict=True) == ["P1", "P1"]
    assert warehouse.read(SILVER).count() == 3
    assert sorted(warehouse.read(BRONZE).inputFiles()) == bronze_files
