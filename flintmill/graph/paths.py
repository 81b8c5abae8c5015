"""Unweighted and weighted shortest paths. Each step expands only the newly improved vertices."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from flintmill.functions.columns import record
from flintmill.graph.iteration import adjacency
from flintmill.graph.structure import (
    is_self_loop,
    join_vertex_attributes,
    reverse_edges,
)
from flintmill.operators.joins import Lookup
from flintmill.operators.ranking import number_rows
from flintmill.workspace import materialize, materialize_counted

# Each hop stores its updates as a layer. Compact at this many layers to keep query plans small.
_MAX_LAYERS = 8


def merge_min_values(
    state: DataFrame, messages: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the minimum `best` per key across both inputs, flagging new minimums as `improved`."""
    current = state.select(*keys, "best", F.col("best").alias("held"))
    return (
        current.unionByName(messages, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.min("best").alias("best"), F.min("held").alias("held"))
        .select(
            *keys, "best", (~F.col("best").eqNullSafe(F.col("held"))).alias("improved")
        )
    )


def _relax(
    edges: DataFrame,
    initial_state: DataFrame,
    message_expr: Column,
    max_hops: int | None = None,
) -> DataFrame:
    """Propagate minimum values along edges until convergence, or for at most `max_hops` hops.

    `initial_state` has `id`, `best` and any additional keys. `message_expr` computes the value sent
    to an edge's destination from its source's `best`. Each hop writes only the improved values.
    """
    other_keys = [name for name in initial_state.columns if name not in ("id", "best")]
    keys = ["id", *other_keys]

    def merge_layers(layers: list[DataFrame]) -> DataFrame:
        return (
            reduce(DataFrame.unionByName, layers)
            .groupBy(*keys)
            .agg(F.min("best").alias("best"))
        )

    frontier, n_improved = materialize_counted(initial_state)
    with adjacency(edges) as graph:
        frontier = graph.enter(frontier)
        layers = [frontier]
        for hop in count(1):
            if n_improved == 0 or (max_hops is not None and hop > max_hops):
                break
            if len(layers) == _MAX_LAYERS:
                layers = [materialize(merge_layers(layers))]
            messages = graph.follow(frontier).select(
                F.col("dst").alias("id"), *other_keys, message_expr.alias("best")
            )
            state = merge_min_values(
                reduce(DataFrame.unionByName, layers), messages, keys
            )
            frontier, n_improved = materialize_counted(
                state.filter("improved").drop("improved")
            )
            layers.append(frontier)
        return graph.leave(materialize(merge_layers(layers)))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(~is_self_loop()).select("src", "dst").distinct()


def shortest_paths(
    edges: DataFrame, sources: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Return a shortest `path` and its `hops` from any `id` in `sources` to each reachable vertex.

    Ties are broken by the lexicographically smallest sequence of ids.
    """
    initial_state = sources.select(
        "id", record(hops=F.lit(0), path=F.array("id")).alias("best")
    )
    extended_path = record(
        hops=F.col("best.hops") + 1, path=F.array_append("best.path", F.col("dst"))
    )
    return _relax(
        _distinct_edges(edges), initial_state, extended_path, max_hops
    ).select("id", "best.*")


def paths_to_nearest_goals(
    vertices: DataFrame,
    edges: DataFrame,
    start_condition: Column,
    goal_condition: Column,
    edge_condition: Column | None = None,
    max_hops: int | None = None,
) -> DataFrame:
    """Return every shortest `path` from each start vertex to its nearest goal vertices.

    Rows also have the start vertex's `id`, `path_no` (the path's sorted position for that vertex),
    `goal` and `hops`. A single backward search from all goals computes the distances, so only edges
    leading closer to a goal are traversed and no partial path is discarded.
    """
    eligible_edges = materialize(
        _distinct_edges(
            edges if edge_condition is None else edges.filter(edge_condition)
        )
    )
    goals = vertices.filter(goal_condition).select("id", F.lit(0).alias("best"))
    reached = _relax(reverse_edges(eligible_edges), goals, F.col("best") + 1, max_hops)
    distances = Lookup(reached.select("id", F.col("best").alias("hops")))
    path_edges = join_vertex_attributes(eligible_edges, distances).filter(
        F.col("src_hops") == F.col("dst_hops") + 1
    )

    is_incomplete = F.size("path") <= F.col("hops")
    sources = distances.join(
        vertices.filter(start_condition).select("id"), ["id"], "inner"
    )
    frontier, n_incomplete = materialize_counted(
        sources.withColumn("path", F.array("id")), is_incomplete
    )
    completed = frontier.filter(~is_incomplete)
    with adjacency(path_edges.select("src", "dst")) as graph:
        while n_incomplete:
            extended_paths = graph.follow(frontier.filter(is_incomplete)).select(
                F.col("dst").alias("id"),
                "hops",
                F.array_append("path", F.col("dst")).alias("path"),
            )
            frontier, n_incomplete = materialize_counted(extended_paths, is_incomplete)
            completed = completed.unionByName(
                graph.leave(frontier.filter(~is_incomplete))
            )
    paths = completed.select(
        F.get("path", 0).alias("id"), F.col("id").alias("goal"), "hops", "path"
    )
    numbered = number_rows(paths, ["path"], "path_no", by=["id"])
    return numbered.select("id", "path_no", "goal", "hops", "path")


def hops_to_landmarks(edges: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each vertex to each reachable `landmark`, given by `id`."""
    initial_state = landmarks.select(
        "id", F.col("id").alias("landmark"), F.lit(0).alias("best")
    )
    distances = _relax(
        _distinct_edges(reverse_edges(edges)), initial_state, F.col("best") + 1
    )
    return distances.withColumnRenamed("best", "hops")


def cheapest_paths(edges: DataFrame, sources: DataFrame, weight_col: str) -> DataFrame:
    """Return the minimum `cost` from any `id` in `sources` to each reachable vertex.

    Only edges with positive weight are used. `previous` is the smallest predecessor id on any
    minimum-cost path, or null for a source.
    """
    is_integral = isinstance(edges.schema[weight_col].dataType, IntegralType)
    cost_type = "long" if is_integral else "double"
    weighted_edges = (
        edges.filter(~is_self_loop() & (F.col(weight_col) > 0))
        .groupBy("src", "dst")
        .agg(F.min(weight_col).cast(cost_type).alias("weight"))
    )
    null_id = F.lit(None).cast(edges.schema["src"].dataType)
    initial_value = record(cost=F.lit(0).cast(cost_type), previous=null_id)
    message_expr = record(cost=F.col("best.cost") + F.col("weight"), previous="src")
    initial_state = sources.select("id", initial_value.alias("best"))
    return _relax(weighted_edges, initial_state, message_expr).select("id", "best.*")
