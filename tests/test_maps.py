"""Tests for GeoJSON loading and export, connected components and event linking."""

import json
import random

import numpy as np
import pytest

from callcast.functions.clock import MINUTE_MS
from callcast.jobs.maps import SKIPPED_BOUNDARIES, load_boundaries
from callcast.operators import events
from callcast.operators.components import connected_components, reduce_to_spanning_edges
from callcast.operators.events import link_incidents_into_events
from callcast.operators.spatial import assign_districts
from callcast.plans.dashboard_sql import DISTRICT_SUMMARY
from callcast.plans.maps import district_map_features
from callcast.sources.dataset import read_table
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.made_up import (
    make_bronze_df,
    make_call,
    make_feature_collection,
    feature,
    make_input_df,
    to_epoch_ms,
    position,
    make_square,
)
from tests.stages import finished_stages


def reference_connected_components(edges) -> dict[int, int]:
    """Map each node to the smallest node in its component by propagating labels until convergence."""
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[labels[a]], labels[labels[b]])
    return labels


def test_load_boundaries_reads_directory_and_reports_skipped_inputs(
    warehouse, tmp_path
):
    polygon = [make_square(0.5, 1e-7, 10.0)]
    valid_geojson = make_feature_collection(
        feature("D9", "Point", [0, 0]),
        feature("D1", "Polygon", polygon),
        feature("D8", None),
    )
    (tmp_path / "north + 100%.geojson").write_text(
        json.dumps(json.loads(valid_geojson), indent=2)
    )
    # Two intentionally corrupt files: one truncated and one empty.
    (tmp_path / "cut.geojson").write_text(valid_geojson[:-3])
    (tmp_path / "blank.geojson").write_text("")

    boundaries_df = load_boundaries(warehouse, str(tmp_path))

    assert collect_sorted_rows(boundaries_df) == [
        ("north + 100%.geojson", 2, "D1", [polygon])
    ]
    assert collect_sorted_rows(warehouse.read(SKIPPED_BOUNDARIES)) == [
        ("blank.geojson", None, "unreadable file"),
        ("cut.geojson", None, "unreadable file"),
        ("north + 100%.geojson", 1, "Point geometry"),
        ("north + 100%.geojson", 3, "no geometry"),
    ]


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_exported_features_include_metrics_and_all_coordinates_in_degrees(
    spark, data_dir, tmp_path
):
    result_df = district_map_features(
        spark, data_dir, export_folder=str(tmp_path / "map")
    )

    metrics_sql = f"SELECT district AS feature_id, incidents, high_priority FROM ({DISTRICT_SUMMARY})"
    assert_matches_sql(result_df.drop("district", "feature"), data_dir, metrics_sql)
    boundaries = dict(
        collect_sorted_rows(read_table(spark, data_dir, "district_boundaries"))
    )
    rows = collect_sorted_rows(result_df)
    for district, feature_id, incidents, high_priority, feature_json in rows:
        expected_coordinates = [
            [
                [
                    pytest.approx(list(position(*point).values()), abs=1e-9)
                    for point in ring
                ]
                for ring in polygon
            ]
            for polygon in boundaries[district]
        ]
        assert json.loads(feature_json) == {
            "type": "Feature",
            "id": feature_id,
            "properties": {
                "District": district,
                "incidents": incidents,
                "high_priority": high_priority,
            },
            "geometry": {"type": "MultiPolygon", "coordinates": expected_coordinates},
        }
    lines = [
        line
        for file in (tmp_path / "map").glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(lines) == sorted(row[-1] for row in rows)


def test_invalid_polygon_does_not_affect_other_districts(spark):
    # The first district's ring is intentionally invalid.
    invalid_ring = [
        [50.0, 50.0],
        [60.0, np.nan],
        [70.0],
        None,
        [80.0, np.inf],
        [50.0, 50.0],
    ]
    boundaries = [
        {"district": "D1", "coordinates": [[invalid_ring]]},
        {"district": "D2", "coordinates": [[make_square(0, 0, 20)]]},
    ]
    calls_df = make_bronze_df(
        spark,
        [
            make_call(1, **position(5, 5)),
            make_call(2, **position(55, 55)),
            make_call(3),
        ],
    )

    result_df = assign_districts(
        calls_df, make_input_df(spark, "district_boundaries", boundaries), "found"
    )
    assert collect_sorted_rows(result_df.select("incident_id", "found")) == [
        (1, "D2"),
        (2, None),
        (3, None),
    ]


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(1000, 1400), 400)
    edges = [
        *((node, node + 1) for node in range(-200, 200)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, node) for node in range(2000, 2300)),
        *((rng.randrange(3000, 3500), rng.randrange(3000, 3500)) for _ in range(250)),
    ]
    edges = [(a, b) for a, b in edges if a != b]
    result_df = connected_components(
        spark.createDataFrame([*edges, *edges[:9], (7, 7)], "a long, b long"),
        edges_per_task,
    )
    assert collect_sorted_rows(result_df) == sorted(
        reference_connected_components(edges).items()
    )


def test_event_linking_matches_brute_force_for_dense_clusters_near_thresholds(spark):
    rng = random.Random(6)
    points = [
        (
            rng.uniform(-900, 900),
            rng.uniform(-3000, -2000),
            rng.randrange(90 * MINUTE_MS),
        )
        for _ in range(250)
    ]
    # Pairs of dense diagonal clusters, where bounding boxes alone cannot determine whether calls should be linked.
    for pair_index, (x_gap, gap_minutes) in enumerate(
        [(141.0, 0), (141.5, 0), (143.0, 0), (130.0, 13), (141.0, 12.9)]
    ):
        for x_offset, delay_minutes in ((0, 0), (x_gap, gap_minutes)):
            for _ in range(150):
                diagonal_offset = rng.uniform(0, 45)
                time_ms = (rng.uniform(0, 3) + delay_minutes) * MINUTE_MS
                points.append(
                    (
                        1000 * pair_index + diagonal_offset + x_offset,
                        diagonal_offset,
                        int(time_ms),
                    )
                )
    ids = [i if i % 97 else 5 for i in range(250)] + list(range(250, len(points)))
    calls = [
        make_call(key, to_epoch_ms("2024-04-01") + t, **position(x, y))
        for key, (x, y, t) in zip(ids, points)
    ]

    deltas = np.array(points)[:, None] - np.array(points)
    adjacency = (np.hypot(deltas[..., 0], deltas[..., 1]) <= 100) & (
        abs(deltas[..., 2]) <= 10 * MINUTE_MS
    )
    event_by_incident = reference_connected_components(
        [(ids[a], ids[b]) for a, b in np.argwhere(np.triu(adjacency))]
    )
    event_ids = list(event_by_incident.values())

    expected = sorted(
        (key, event_id, event_ids.count(event_id))
        for key, event_id in event_by_incident.items()
    )
    assert (
        collect_sorted_rows(
            link_incidents_into_events(make_bronze_df(spark, calls + calls[:50]))
        )
        == expected
    )


@pytest.mark.parametrize("quiet_block_calls", [0, 12, 10**6])
def test_event_linking_is_independent_of_block_density_threshold(
    spark, monkeypatch, quiet_block_calls
):
    monkeypatch.setattr(events, "_QUIET_BLOCK_CALLS", quiet_block_calls)
    points = (
        np.random.default_rng(7)
        .uniform((-1100, -1100, 0), (1100, 1100, 160 * MINUTE_MS), (800, 3))
        .round()
    )
    calls = [
        make_call(key, to_epoch_ms("2024-04-01") + int(t), **position(x, y))
        for key, (x, y, t) in enumerate(points.tolist())
    ]

    deltas = points[:, None] - points
    adjacency = (np.hypot(deltas[..., 0], deltas[..., 1]) <= 100.001) & (
        abs(deltas[..., 2]) <= 10 * MINUTE_MS
    )
    result_df = link_incidents_into_events(
        make_bronze_df(spark, calls), metres=100.001
    ).drop("event_size")
    assert collect_sorted_rows(result_df) == sorted(
        reference_connected_components(np.argwhere(np.triu(adjacency)).tolist()).items()
    )


def test_event_linking_limits_shuffle_size_for_sparse_calls(spark):
    calls_df = spark.range(0, 100_000, 1, 4).selectExpr(
        "id AS incident_id",
        "id * 10000 AS called_at",
        "-70 + hash(id) / 2e10 AS longitude",
        "43 + hash(id, 1) / 2e10 AS latitude",
    )
    with finished_stages(spark) as stages:
        assert (
            link_incidents_into_events(calls_df).filter("event_size > 0").count()
            == 100_000
        )
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 150 * 100_000


def test_spanning_edges_preserve_components_with_fewer_edges(spark):
    edges = [
        (a, b)
        for start in range(0, 900, 90)
        for b in range(start, start + 90)
        for a in range(start, b)
    ]
    spanning_edges = collect_sorted_rows(
        reduce_to_spanning_edges(
            spark.createDataFrame(edges, "a long, b long").coalesce(1), 15_000
        )
    )
    assert len(spanning_edges) < 2 * 900
    assert reference_connected_components(
        spanning_edges
    ) == reference_connected_components(edges)
