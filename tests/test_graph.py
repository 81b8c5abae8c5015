"""Tests for graph algorithms on difficult inputs: hubs, long chains and string vertex IDs."""

import pytest
from pyspark.sql import functions as F

from flintmill.graph.components import connected_components, strong_components
from flintmill.graph.iteration import NotConvergedError, adjacency
from flintmill.graph.pagerank import converged_pagerank, pagerank
from flintmill.graph.paths import cheapest_paths, paths_to_nearest_goals, shortest_paths
from flintmill.graph.structure import subgraph
from flintmill.session import ROWS_PER_BLOCK, overridden
from flintmill.workspace import materialize, materialize_counted
from tests import plain_graphs
from tests.support import assert_same_rows, get_physical_plan

STAR = [*((0, leaf) for leaf in range(1, 30)), (1, 0), (2, 2), (5, 40), (41, 42)]
RING = [(n, (n + 1) % 150) for n in range(150)]


def create_edges_df(spark, pairs):
    return materialize(spark.createDataFrame(pairs, ["src", "dst"]).coalesce(2))


def test_pagerank_with_salted_hub_matches_reference(spark, as_if_large):
    assert_same_rows(
        pagerank(create_edges_df(spark, STAR), steps=3),
        plain_graphs.pagerank(STAR, steps=3),
    )


def test_shortest_paths_from_salted_hub_match_reference(spark, as_if_large):
    expected = [
        (v, len(path) - 1, path)
        for v, path in plain_graphs.shortest_paths(STAR, 0).items()
    ]
    assert_same_rows(
        shortest_paths(create_edges_df(spark, STAR), spark.range(1)), expected
    )


def test_cheapest_paths_materializes_only_updated_vertices_per_iteration(
    spark, monkeypatch, at_any_size
):
    row_counts = []

    def spy_materialize_counted(df):
        materialized_df, n_rows = materialize_counted(df)
        row_counts.append(n_rows)
        return materialized_df, n_rows

    monkeypatch.setattr(
        "flintmill.graph.paths.materialize_counted", spy_materialize_counted
    )
    # Vertex 10 is reached first by a high-cost direct edge, then nine hops later by a cheaper path.
    chain = [(n, n + 1, 1) for n in range(10)]
    leaf_edges = [(0, n, 1) for n in range(100, 140)]
    edges_df = spark.createDataFrame(
        [*chain, *leaf_edges, (0, 10, 50)], "src long, dst long, cost int"
    )
    expected_paths = [(dst, src + 1, src) for src, dst, _ in chain + leaf_edges]
    assert_same_rows(
        cheapest_paths(edges_df, spark.range(1), "cost"),
        [(0, 0, None), *expected_paths],
    )
    assert row_counts == [1, 42, *[1] * 9, 0]


def test_goal_search_respects_edge_filter_and_max_path_length(spark):
    edges_df = create_edges_df(
        spark, [(0, 1), (1, 2), (1, 3), (2, 4), (3, 4), (1, 4), (4, 5)]
    )
    is_source, is_goal = F.lit(True), F.col("id") >= 4
    edge_filter = F.col("dst") - F.col("src") < 3
    paths_df = paths_to_nearest_goals(
        spark.range(5), edges_df, is_source, is_goal, edge_filter, 2
    )
    expected = [(1, [1, 2, 4]), (2, [1, 3, 4]), (1, [2, 4]), (1, [3, 4]), (1, [4])]
    assert_same_rows(paths_df.select("path_no", "path"), expected)


def test_iteration_does_not_shuffle_edges_or_materialized_state(spark):
    with overridden(spark, {ROWS_PER_BLOCK.key: 50}), adjacency(
        create_edges_df(spark, RING)
    ) as graph:
        state_df = materialize(graph.edges.groupBy(F.col("dst").alias("id")).count())
        plan_lines = get_physical_plan(graph.follow(state_df)).splitlines()
    [exchange_index] = [i for i, line in enumerate(plan_lines) if "Exchange" in line]
    assert any(
        "InMemoryRelation" in line
        for line in plan_lines[exchange_index - 2 : exchange_index]
    )


def test_edge_partitions_grow_in_size_before_count(spark):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    with overridden(
        spark, {ROWS_PER_BLOCK.key: 10, "spark.sql.shuffle.partitions": 4 * cores}
    ):
        for edges_per_core in (50, 500, 1_500):
            edges_df = spark.range(edges_per_core * cores).selectExpr(
                "id AS src", "id + 1 AS dst"
            )
            with adjacency(edges_df) as graph:
                partition_counts.append(graph.edges.rdd.getNumPartitions())
    assert partition_counts == [cores, cores, 2 * cores]


def test_adjacency_does_not_modify_caller_session(spark, as_if_large):
    original_conf = spark.conf.getAll
    with adjacency(create_edges_df(spark, STAR)) as graph:
        assert spark.conf.getAll == original_conf
        assert ROWS_PER_BLOCK.get(graph.edges.sparkSession) == ROWS_PER_BLOCK.get(spark)
        assert graph.leave(graph.edges.select("src")).sparkSession is spark


def test_connected_components_converges_quickly_on_long_chain(spark):
    components_df = connected_components(
        create_edges_df(spark, RING[:-1]), max_iterations=16
    )
    assert_same_rows(components_df, [(n, 0, 150) for n in range(150)])


def test_strong_components_of_long_cycle_with_tail(spark):
    edges = [
        (f"v{a:03}", f"v{b:03}")
        for a, b in [*RING, (7, 200), (200, 201), (201, 200), (201, 202)]
    ]
    expected_tail = [("v200", "v200", 2), ("v201", "v200", 2), ("v202", "v202", 1)]
    expected = [*((f"v{n:03}", "v000", 150) for n in range(150)), *expected_tail]
    assert_same_rows(strong_components(create_edges_df(spark, edges)), expected)


def test_non_convergence_raises_and_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(NotConvergedError):
        connected_components(create_edges_df(spark, RING), max_iterations=1)
    with pytest.raises(NotConvergedError):
        converged_pagerank(create_edges_df(spark, STAR), max_steps=5)
    assert spark.conf.getAll == original_conf


def test_subgraph_has_no_dangling_edges(spark):
    assert_same_rows(
        subgraph(create_edges_df(spark, STAR), spark.range(3)),
        [(0, 1), (0, 2), (1, 0), (2, 2)],
    )
