"""Test iterative station graph jobs against reference implementations of standard algorithms."""

from collections import Counter

import pytest

from tests import plain_graphs
from tests.job_runs import parametrize_jobs
from tests.support import assert_same_rows, read_parquet_rows


def trips(outcome, *attributes):
    rows = outcome.table("bike_trips")
    edges = [
        tuple(row[c] for c in ("start_station", "end_station", *attributes))
        for row in rows
    ]
    return [edge for edge in edges if None not in edge[:2]]


@parametrize_jobs("station_pagerank")
def test_pagerank_deduplicates_edges(outcome):
    assert_same_rows(outcome.rows, plain_graphs.pagerank(set(trips(outcome)), steps=10))


@parametrize_jobs("station_pagerank_converged")
def test_converged_pagerank_approximates_exact_solution(outcome):
    assert dict(outcome.rows) == pytest.approx(
        dict(plain_graphs.pagerank(trips(outcome))), rel=1e-3
    )


@parametrize_jobs("connected_components")
def test_connected_components(outcome):
    assert_same_rows(outcome.rows, plain_graphs.connected_components(trips(outcome)))


@parametrize_jobs("strong_components")
def test_strongly_connected_components(outcome):
    assert_same_rows(outcome.rows, plain_graphs.strong_components(trips(outcome)))


@parametrize_jobs("station_communities")
def test_communities_match_label_propagation(outcome):
    assert_same_rows(
        outcome.rows, plain_graphs.label_propagation(trips(outcome), steps=5)
    )


@parametrize_jobs("subscriber_shortest_paths")
def test_shortest_paths_use_only_subscriber_trips(outcome):
    edges = trips(outcome, "rider_type")
    [hub] = plain_graphs.top_vertices_by_degree(edges, 1)
    paths = plain_graphs.shortest_paths(
        [e[:2] for e in edges if e[2] == "Subscriber"], hub
    )
    assert_same_rows(
        outcome.rows, [(v, len(p) - 1, p) for v, p in paths.items() if len(p) <= 5]
    )


@parametrize_jobs("landmark_distances")
def test_distances_are_measured_from_station_to_landmark(outcome):
    edges = trips(outcome)
    expected = [
        (station, landmark, len(path) - 1)
        for landmark in plain_graphs.top_vertices_by_degree(edges, 2)
        for station, path in plain_graphs.shortest_paths(
            [e[::-1] for e in edges], landmark
        ).items()
    ]
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs("fastest_routes")
def test_fastest_routes(outcome):
    edges = trips(outcome, "duration_s")
    valid_edges = [edge for edge in edges if (edge[2] or 0) > 0]
    costs = plain_graphs.shortest_path_costs(
        valid_edges, *plain_graphs.top_vertices_by_degree(edges, 1)
    )

    def get_predecessor(station):
        predecessors = [
            s
            for s, d, w in valid_edges
            if d == station and costs.get(s) == costs[station] - w
        ]
        return min(predecessors, default=None)

    assert_same_rows(
        outcome.rows, [(v, cost, get_predecessor(v)) for v, cost in costs.items()]
    )


@parametrize_jobs("station_triangles")
def test_each_triangle_is_written_once_with_sorted_vertices(outcome):
    triangles = read_parquet_rows(outcome.folder / "triangles")
    assert all(a < b < c for a, b, c in triangles)
    assert (
        0
        < 3 * len(set(triangles))
        == 3 * len(triangles)
        == sum(n for _, n in outcome.rows)
    )


@parametrize_jobs(
    ["station_pagerank_converged", "strong_components", "connected_components"], "empty"
)
def test_empty_input_returns_no_stations(outcome):
    assert outcome.rows == []


@parametrize_jobs("nearest_busy_station_paths", also_large=True)
def test_finds_all_shortest_paths_to_nearest_targets(outcome):
    edges = trips(outcome)
    stations = plain_graphs.get_vertices(trips(outcome))
    departures = Counter(src for src, _ in edges)
    mean_departures = len(edges) / len(stations)
    targets = {
        station for station in stations if departures[station] > 2 * mean_departures
    }
    expected = [
        (station, path_no, path[-1], len(path) - 1, path)
        for station in stations
        if departures[station] < mean_departures
        for path_no, path in enumerate(
            plain_graphs.paths_to_nearest(set(edges), station, targets), 1
        )
    ]
    assert expected
    assert_same_rows(outcome.rows, expected)
