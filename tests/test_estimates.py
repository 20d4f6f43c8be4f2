"""Tests that compare sketches, the ID filter and samples with exact results."""

from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest

from callcast.jobs.upkeep import KNOWN_IDS, update_id_filter
from callcast.operators.sketches import rolling_distinct_locations
from callcast.plans import analysis, inputs
from callcast.plans.ingest import approx_known_ids
from callcast.plans.inputs_sql import PANEL, RECORDS, SERIES
from callcast.runtime import default_settings
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    fetch_one_row,
    collect_sorted_rows,
    run_sql,
    collect_sorted_values,
)
from tests.made_up import make_call, append_to_tables

on_edge_case_and_large_tables = pytest.mark.parametrize(
    "data_dir", ["awkward", "large"], indirect=True
)


def assert_no_violations(data_dir: str, violations_sql: str, result_df) -> None:
    assert run_sql(data_dir, violations_sql, result=result_df).to_pylist() == []


@on_edge_case_and_large_tables
def test_rolling_location_estimates_are_within_five_percent(spark, data_dir):
    violations_sql = f"""WITH {PANEL},
        seen AS (
            SELECT DISTINCT unnest([council_district, 'ALL']) AS council_district, called_at_date, location_id
            FROM silver WHERE called_at_date < '2024-05-01' AND location_id IS NOT NULL),
        dates AS (SELECT unnest(generate_series(min(called_at_date), max(called_at_date), INTERVAL 1 DAY))::DATE
                  AS window_end FROM seen),
        truth AS (
            SELECT council_district, called_at_date + ahead::INT AS window_end, count(DISTINCT location_id) AS n
            FROM seen, range(28) AS later(ahead) GROUP BY ALL)
        SELECT * FROM (FROM (SELECT DISTINCT council_district FROM seen), dates)
        LEFT JOIN truth USING (council_district, window_end) FULL JOIN result USING (council_district, window_end)
        WHERE locations IS NULL OR abs(locations - coalesce(n, 0)) > if(n IS NULL, 0, greatest(3, 0.05 * n))"""
    assert_no_violations(
        data_dir, violations_sql, analysis.approx_rolling_locations(spark, data_dir)
    )


def test_location_estimates_ignore_duplicates_and_row_order(spark, large_dir):
    calls_df = inputs.silver(spark, large_dir)
    assert_same_rows(
        rolling_distinct_locations(calls_df.union(calls_df).repartition(5)),
        rolling_distinct_locations(calls_df),
    )


def test_empty_window_has_zero_locations(spark, tmp_path):
    calls = [
        make_call(1, "2024-01-01", location_id=1),
        make_call(2, "2024-01-31", location_id=1),
    ]
    result_df = analysis.approx_rolling_locations(
        spark, append_to_tables(tmp_path, incidents_bronze=calls)
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == (
        [1] * 28 + [0, 0, 1]
    ) * 2


@on_edge_case_and_large_tables
def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    violations_sql = f"""WITH {PANEL},
        times AS (SELECT {SERIES}, response_minutes AS value FROM silver WHERE isfinite(value) AND value >= 0),
        estimates AS (SELECT *, unnest([0.5, 0.9, 0.99]) AS q, unnest([p50, p90, p99]) AS estimate FROM result)
        SELECT {SERIES}, q FROM times FULL JOIN estimates USING ({SERIES}) GROUP BY {SERIES}, q, calls
        HAVING (count(value) = calls AND bool_or(value = estimate) AND bool_and(p90 BETWEEN p50 AND p99)
                AND avg((value < estimate)::INT) <= q + 0.005 AND avg((value <= estimate)::INT) >= q - 0.005)
               IS NOT TRUE"""
    assert_no_violations(
        data_dir, violations_sql, analysis.approx_response_quantiles(spark, data_dir)
    )


@on_edge_case_and_large_tables
def test_finds_all_frequent_locations_with_bounded_count_error(spark, data_dir):
    violations_sql = f"""WITH {PANEL},
        truth AS (
            SELECT council_district, location_id, count(*) AS n, sum(n) OVER (PARTITION BY council_district) AS total
            FROM silver WHERE location_id IS NOT NULL GROUP BY 1, 2)
        SELECT * FROM truth FULL JOIN result USING (council_district, location_id)
        WHERE if(calls IS NULL, n < 0.005 * total,
                 n >= 0.004 * total AND abs(calls - n) <= 0.001 * total AND district_calls = total) IS NOT TRUE"""
    assert_no_violations(
        data_dir, violations_sql, analysis.approx_frequent_locations(spark, data_dir)
    )


@pytest.mark.parametrize("data_dir", ["awkward", "medium"], indirect=True)
def test_id_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    result_df = approx_known_ids(spark, data_dir)
    expected_ids_sql = f"WITH {RECORDS} SELECT DISTINCT incident_id FROM records WHERE incident_id IS NOT NULL"
    assert_matches_sql(result_df.select("incident_id"), data_dir, expected_ids_sql)
    rates = fetch_one_row(
        data_dir,
        """SELECT avg(maybe_stored::INT) FILTER (known) AS hits, avg(maybe_stored::INT) FILTER (NOT known) AS alarms
        FROM (SELECT *, EXISTS (FROM incidents_bronze b WHERE b.incident_id = r.incident_id) AS known FROM result r)""",
        result=result_df,
    )
    assert rates["hits"] == 1 and rates["alarms"] < 0.02


def test_saved_id_filter_is_compact_updates_incrementally_and_resizes_when_full(
    spark, warehouse
):
    def make_ids_df(start: int, end: int):
        return spark.range(start, end).toDF("incident_id")

    def hit_rate(id_filter, ids_df) -> float:
        return id_filter.screen(ids_df).selectExpr("avg(int(maybe_stored))").first()[0]

    initial_filter = update_id_filter(warehouse, make_ids_df(0, 400_000))
    files = [
        Path(unquote(urlsplit(file).path))
        for file in warehouse.read(KNOWN_IDS).inputFiles()
    ]
    assert sum(file.stat().st_size for file in files) < 4 * 400_000

    updated_filter = update_id_filter(
        warehouse, make_ids_df(0, 600_000), load=make_ids_df(400_000, 600_000)
    )
    assert updated_filter.size == initial_filter.size
    assert (
        hit_rate(updated_filter, make_ids_df(0, 600_000)) == 1
        and hit_rate(updated_filter, make_ids_df(-50_000, 0)) < 0.02
    )

    rebuilt_filter = update_id_filter(
        warehouse, make_ids_df(0, 700_000), load=make_ids_df(600_000, 700_000)
    )
    assert (
        rebuilt_filter.size > initial_filter.size
        and hit_rate(rebuilt_filter, make_ids_df(0, 700_000)) == 1
    )


@on_edge_case_and_large_tables
def test_sample_is_weighted_subset_with_matching_time_distribution(spark, data_dir):
    violations_sql = f"""WITH {PANEL},
        mixed AS (
            SELECT {SERIES}, incident_id, called_at, count(weight) AS drawn, count(*) - drawn AS held,
                   sum(weight) AS weight
            FROM (FROM result UNION ALL BY NAME FROM silver WHERE called_at IS NOT NULL) GROUP BY 1, 2, 3, 4),
        shares AS (
            SELECT *, sum(drawn) OVER so_far / sum(drawn) OVER whole
                      - sum(held) OVER so_far / sum(held) OVER whole AS gap
            FROM mixed WINDOW whole AS (PARTITION BY {SERIES}), so_far AS (PARTITION BY {SERIES} ORDER BY called_at))
        SELECT {SERIES} FROM shares GROUP BY ALL
        HAVING (bool_and(drawn <= held) AND sum(drawn) = least(sum(held), 200) AND max(abs(gap)) <= 0.2
                AND abs(sum(weight) - sum(held)) < 1e-6) IS NOT TRUE"""
    assert_no_violations(
        data_dir, violations_sql, analysis.series_sample(spark, data_dir)
    )


def test_sampling_treats_duplicates_independently_and_is_deterministic(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path,
        incidents_bronze=[make_call(0)] * 3000
        + [make_call(key) for key in range(1, 6001)],
    )
    sampled_ids = collect_sorted_values(
        analysis.series_sample(spark, data_dir), "incident_id"
    )
    assert 40 <= sampled_ids.count(0) <= 95

    with default_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.callcast.broadcastRows": "0",
        },
    ):
        assert (
            collect_sorted_values(
                analysis.series_sample(spark, data_dir), "incident_id"
            )
            == sampled_ids
        )
    assert (
        collect_sorted_values(
            analysis.series_sample(spark, data_dir, seed=1), "incident_id"
        )
        != sampled_ids
    )
