"""Test streaming tables with shuffled input batches, failure recovery and runs with no new data."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from callcast.jobs.ingest import RECORDS_WITHOUT_ID, UNREADABLE_PAGES
from callcast.plans import inputs, live_sql
from callcast.plans.inputs_sql import FIELDS, RECORDS
from callcast.plans.layers_sql import SILVER_STREAM
from callcast.runtime import default_settings
from callcast.schema import BRONZE
from callcast.sources.dataset import stream_table
from callcast.sources.warehouse import Warehouse
from callcast.streaming import areas, feed, repeats
from callcast.streaming.silver import update_silver
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_input_files,
    fetch_one_row,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.made_up import (
    LAST_LOAD,
    at,
    make_edge_case_tables,
    make_call,
    append_to_tables,
)
from tests.stops import stopping


def split_into_thirds(table_name: str) -> list[list[dict]]:
    rows = make_edge_case_tables()[table_name]
    random.Random(5).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def crash_after(method_name: str, run_stream) -> None:
    """Inject a failure after the first table write, before the batch is committed to the checkpoint."""
    with stopping(Warehouse, method_name, finish=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_stream()


def test_area_trends_resumed_on_later_date_match_fresh_run(
    spark, warehouse, awkward_dir
):
    def run_stream(target_warehouse: Warehouse, run_date: date):
        return areas.build_area_trends_table(
            target_warehouse, inputs.read_bronze_stream(spark, awkward_dir), run_date
        ).catch_up()

    run_stream(warehouse, date(2024, 4, 28))
    assert_same_rows(
        run_stream(warehouse, date(2024, 5, 2)),
        run_stream(Warehouse.scratch(spark), date(2024, 5, 2)),
    )
    with pytest.raises(ValueError, match="cannot move back"):
        run_stream(warehouse, date(2024, 4, 1))
    with default_settings(spark, {"spark.callcast.areaBuckets": "5"}), pytest.raises(
        ValueError, match="5 buckets"
    ):
        run_stream(warehouse, LAST_LOAD)


@pytest.mark.parametrize(
    ("build", "memory", "statement"),
    [
        (repeats.repeat_calls, repeats.PLACED_CALLS, "STREAM_REPEAT_CALLS"),
        (areas.area_status, areas.RECENT_CALLS, "STREAM_AREA_STATUS"),
    ],
)
def test_batch_with_late_and_current_calls_skips_intermediate_partitions(
    spark, warehouse, tmp_path, build, memory, statement
):
    def run_stream(first_id: int, *months: int):
        call_times = [
            (month, f"2024-0{month}-10 12:0{minute}")
            for month in months
            for minute in (0, 5)
        ]
        calls = [
            make_call(incident_id, timestamp, location_id=1, patrol_area=month)
            for incident_id, (month, timestamp) in enumerate(call_times, first_id)
        ]
        table = build(
            warehouse,
            stream_table(
                spark, append_to_tables(tmp_path, incidents_bronze=calls), BRONZE
            ),
        )
        return table.catch_up(), get_input_files(warehouse.read(table.name))

    _, files_before = run_stream(0, 1, 2, 3)
    (february_file,) = (
        file for file in get_input_files(warehouse.read(memory)) if "2024-02-10" in file
    )
    # Deliberately corrupt this file so that any batch that reads it fails.
    Path(february_file.removeprefix("file:")).write_text("not to be read")
    result_df, files_after = run_stream(100, 1, 3)

    assert len(files_before & files_after) == 1
    assert_matches_sql(result_df, str(tmp_path), getattr(live_sql, statement))


def test_silver_processes_bronze_rows_exactly_once_after_batch_failure(
    spark, warehouse, tmp_path, awkward_dir
):
    first_batch, second_batch, third_batch = split_into_thirds(BRONZE)
    bronze_stream = stream_table(
        spark, append_to_tables(tmp_path, incidents_bronze=first_batch), BRONZE
    )
    initial_files = set(update_silver(warehouse, bronze_stream).inputFiles())

    append_to_tables(tmp_path, incidents_bronze=second_batch)
    append_to_tables(tmp_path, incidents_bronze=third_batch)
    with pytest.raises(StreamingQueryException):
        update_silver(
            warehouse,
            bronze_stream.filter("assert_true(spark_partition_id() = 0) IS NULL"),
        )
    all_files = set(update_silver(warehouse, bronze_stream).inputFiles())

    silver_df = update_silver(warehouse, bronze_stream)
    assert initial_files < all_files == set(silver_df.inputFiles())
    assert_matches_sql(silver_df, awkward_dir, SILVER_STREAM)


def test_late_call_merges_two_sessions_in_running_stream(spark, warehouse, tmp_path):
    def make_calls_at_same_location(*calls):
        return [
            make_call(incident_id, f"2024-{timestamp}", location_id=1)
            for incident_id, timestamp in calls
        ]

    initial_calls = make_calls_at_same_location(
        (1, "03-31 23:30"), (2, "03-31 23:40"), (2, "04-01 00:10"), (3, "04-01 00:20")
    )
    table = repeats.repeat_calls(
        warehouse,
        stream_table(
            spark, append_to_tables(tmp_path, incidents_bronze=initial_calls), BRONZE
        ),
    )
    query = table.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_values(table.read(), "incidents") == [2, 2]
        append_to_tables(
            tmp_path, incidents_bronze=make_calls_at_same_location((4, "03-31 23:55"))
        )
        query.processAllAvailable()
    finally:
        query.stop()

    assert collect_sorted_rows(table.read()) == [
        (1, at("2024-03-31 23:30"), at("2024-04-01 00:20"), 4)
    ]


def test_pulls_and_pages_join_regardless_of_arrival_order(
    spark, warehouse, tmp_path, awkward_dir
):
    def run_stream():
        streams = (
            stream_table(spark, str(tmp_path), table_name)
            for table_name in ("feed_pulls", "feed_pages")
        )
        return feed.build_pull_progress_table(warehouse, *streams).catch_up()

    for batch_index, (pulls, pages) in enumerate(
        zip(split_into_thirds("feed_pulls"), split_into_thirds("feed_pages"))
    ):
        append_to_tables(tmp_path, feed_pulls=pulls, feed_pages=pages)
        if batch_index == 1:
            crash_after("append", run_stream)
        assert_matches_sql(run_stream(), str(tmp_path), live_sql.STREAM_PULL_PROGRESS)
    checkpoint_dir = Path(
        warehouse.progress_folder(feed.PULL_PROGRESS).removeprefix("file:")
    )
    assert "RocksDB" in (checkpoint_dir / "offsets" / "0").read_text()


def test_new_incidents_are_deduplicated_and_match_source_records(
    spark, warehouse, tmp_path, awkward_dir
):
    def run_stream():
        pages_stream = stream_table(spark, str(tmp_path), "feed_pages")
        return feed.build_new_incidents_table(
            warehouse, pages_stream, inputs.read_bronze(spark, awkward_dir)
        ).catch_up()

    for batch_index, pages in enumerate(split_into_thirds("feed_pages")):
        append_to_tables(tmp_path, feed_pages=pages)
        if batch_index == 1:
            crash_after("append", run_stream)
        new_incidents_df = run_stream()

    sql_summary = fetch_one_row(
        awkward_dir,
        f"""WITH {RECORDS} SELECT
            (SELECT list(DISTINCT incident_id ORDER BY incident_id) FROM records
             ANTI JOIN incidents_bronze USING (incident_id) WHERE incident_id IS NOT NULL) AS new_ids,
            (SELECT count(*) FROM (FROM result EXCEPT SELECT {FIELDS}, page_id FROM records)) AS invented,
            (SELECT count(*) FROM records WHERE incident_id IS NULL) AS without_id,
            (SELECT count(*) FROM pages WHERE NOT readable) AS unreadable""",
        result=new_incidents_df,
    )
    assert sql_summary == {
        "new_ids": collect_sorted_values(new_incidents_df, "incident_id"),
        "invented": 0,
        "without_id": warehouse.read(RECORDS_WITHOUT_ID).count(),
        "unreadable": warehouse.read(UNREADABLE_PAGES).count(),
    }
