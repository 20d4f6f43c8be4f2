"""Tests for the descriptive models: call rates, area clustering and priority imputation."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from callcast.models import call_rates, clusters, priority
from callcast.operators.cleaning import clean_calls
from callcast.plans import analysis, inputs
from callcast.plans.analysis import HOLDOUT_START
from callcast.plans.inputs_sql import AREA_PANEL, PANEL, SERIES
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    fetch_one_row,
    collect_sorted_rows,
    run_sql,
    collect_sorted_values,
)
from tests.made_up import make_bronze_df, make_call


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_call_rates_match_observed_marginals_without_three_way_interaction(
    spark, data_dir
):
    result_df = analysis.call_rate_model(spark, data_dir)
    totals_sql = f"""WITH {PANEL} SELECT {SERIES}, hour(called_at_hour) AS hour_of_day, sum(call_count) AS observed
                 FROM gold WHERE regexp_full_match(priority, 'P[1-5]') GROUP BY ALL"""
    assert_matches_sql(
        result_df.where("observed > 0").drop("fitted"), data_dir, totals_sql
    )

    result_pdf = result_df.toPandas().sort_values(call_rates.FACTORS)
    shape = result_pdf[call_rates.FACTORS].nunique().tolist()
    observed = result_pdf["observed"].to_numpy(float).reshape(shape)
    expected = np.ones(shape)
    for axis in [0, 1, 2] * 2000:
        expected *= observed.sum(axis, keepdims=True) / np.maximum(
            expected.sum(axis, keepdims=True), 1e-300
        )
    assert np.allclose(result_pdf["fitted"], expected.ravel(), rtol=0, atol=1e-3)


@pytest.mark.parametrize("scale", [1, 500])
def test_call_rates_converge_to_limit_when_no_finite_fit_exists(spark, scale):
    # With two opposite corner cells empty, the observed table is the only one with these marginals.
    cells = list(product([1.0, 2.0], "12", ["03", "04"]))[1:-1]
    calls = [
        make_call(1, f"2024-04-01 {hour}:00", council_district=district, priority=code)
        for base_count, (district, code, hour) in enumerate(cells, 1)
        for _ in range(base_count * scale)
    ]
    result_pdf = call_rates.fit_call_totals(
        clean_calls(make_bronze_df(spark, calls))
    ).toPandas()
    assert len(result_pdf) == 8 and np.allclose(
        result_pdf["fitted"], result_pdf["observed"], rtol=0, atol=1e-3
    )


def test_call_rates_preserve_marginals_of_sparse_table(spark):
    rng = random.Random(2)
    cells = [
        (rng.randint(1, 7), rng.choice("12345"), rng.randrange(24)) for _ in range(90)
    ]
    calls = [
        make_call(
            1, f"2024-04-01 {hour:02}:00", council_district=district, priority=code
        )
        for district, code, hour in cells
    ]
    result_pdf = call_rates.fit_call_totals(
        clean_calls(make_bronze_df(spark, calls + calls[:1] * 50_000))
    ).toPandas()
    for factor_pair in combinations(call_rates.FACTORS, 2):
        marginals = result_pdf.groupby(list(factor_pair))[["observed", "fitted"]].sum()
        assert np.allclose(
            marginals["fitted"], marginals["observed"], rtol=0, atol=1e-3
        )


@pytest.mark.parametrize("data_dir", ["medium", "large"], indirect=True)
def test_clusters_are_compact_stable_and_numbered_by_area(spark, data_dir):
    result_pdf = (
        analysis.area_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("patrol_area")
        .sort_index()
    )
    hourly_pdf = run_sql(
        data_dir, f"WITH {AREA_PANEL} SELECT *, hour(called_at_hour) AS hour FROM gold"
    ).to_pandas()
    counts = hourly_pdf.pivot_table(
        "call_count", "patrol_area", "hour", "sum", fill_value=0
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(result_pdf["cluster_no"]).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[
        np.arange(len(result_pdf)), result_pdf["cluster_no"] - 1
    ]

    assert result_pdf["cluster_no"].drop_duplicates().tolist() == [1, 2, 3, 4]
    assert result_pdf["calls"].tolist() == counts.sum(axis=1).tolist()
    assert np.allclose(result_pdf["distance"], assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (assigned_distances**2).sum() <= 0.85 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("shapes", [1, 3, 4, 5])
def test_cluster_count_is_capped_by_distinct_profile_count(spark, shapes):
    calls = [
        make_call(1, f"2024-04-01 {min(area, shapes - 1):02}:00", patrol_area=area)
        for area in range(300)
    ]
    profiles_df = clusters.build_daily_profiles(
        clean_calls(make_bronze_df(spark, calls))
    )
    result_df = clusters.cluster_profiles(profiles_df)

    assert set(collect_sorted_values(result_df, "cluster_no")) == set(
        range(1, min(shapes, 4) + 1)
    )
    assert_same_rows(clusters.cluster_profiles(profiles_df.repartition(7)), result_df)


def test_empty_kmeans_clusters_are_filled(spark, small_dir, monkeypatch):
    monkeypatch.setattr(
        clusters, "KMeans", lambda **options: KMeans(**options | {"k": 2})
    )
    assert set(
        collect_sorted_values(
            analysis.area_profile_clusters(spark, small_dir), "cluster_no"
        )
    ) == {1, 2, 3, 4}


@pytest.mark.parametrize("data_dir", ["small", "medium"], indirect=True)
def test_priority_accuracy_is_comparable_to_mode_per_call_type_baseline(
    spark, data_dir
):
    imputation = priority.impute_priorities(
        inputs.read_bronze(spark, data_dir), HOLDOUT_START
    )
    accuracies = fetch_one_row(
        data_dir,
        """WITH usual AS (
            SELECT upper(trim(call_type)) AS kind, mode(priority) AS commonest FROM incidents_bronze
            WHERE regexp_full_match(priority, '[1-5]') AND load_day < '2024-04-01' GROUP BY ALL)
        SELECT avg((predicted_priority::VARCHAR = priority)::INT) AS model, avg((commonest = priority)::INT) AS rival
        FROM result LEFT JOIN usual ON kind IS NOT DISTINCT FROM upper(trim(call_type)) WHERE held_out""",
        result=imputation.rows,
    )
    assert imputation.accuracy == pytest.approx(accuracies["model"])
    assert accuracies["model"] >= accuracies["rival"] - 0.02


def test_priority_is_predicted_for_all_non_training_rows(spark, awkward_dir):
    result_df = analysis.priority_imputation(spark, awkward_dir)
    non_training_sql = """SELECT incident_id, called_at, call_type, priority,
                       coalesce(regexp_full_match(priority, '[1-5]'), false) AS held_out
                FROM incidents_bronze WHERE NOT (held_out AND load_day < '2024-04-01')"""
    assert_matches_sql(
        result_df.drop("predicted_priority"), awkward_dir, non_training_sql
    )
    assert set(collect_sorted_values(result_df, "predicted_priority")) <= {
        1,
        2,
        3,
        4,
        5,
    }


def test_call_types_are_normalized_and_unseen_types_get_most_frequent_priority(spark):
    train_df = make_bronze_df(
        spark,
        [make_call(1, call_type="CAFÉ", priority="5")] * 3
        + [make_call(2, call_type="B", priority="2")] * 9,
    )
    test_df = make_bronze_df(
        spark,
        [
            make_call(1, call_type=" café  "),
            make_call(2, call_type="new"),
            make_call(3, response_minutes=4.0),
        ],
    )

    predictions_df = priority.predict_priorities(train_df, test_df).select(
        "incident_id", "predicted_priority"
    )
    assert collect_sorted_rows(predictions_df) == [(1, 5), (2, 2), (3, 2)]
    assert collect_sorted_values(
        priority.predict_priorities(train_df.limit(0), test_df), "predicted_priority"
    ) == [1, 1, 1]
