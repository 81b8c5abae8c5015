"""PageRank. Ranks start at 1 and are not normalized; dangling vertices do not redistribute rank."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.functions.columns import alias_columns, record
from flintmill.graph.iteration import Adjacency, adjacency, iterations
from flintmill.workspace import materialize, materialize_with_metrics

# Each step reads the previous one only once, so several can run as one query between checkpoints.
_STEPS_PER_CHECKPOINT = 5
_MAX_VERTICES = 2**63


def _build_weighted_edges(edges: DataFrame, count_parallel_edges: bool) -> DataFrame:
    """Compute edge `weight`s and add an `is_tally` self-loop holding each vertex's out-weight.

    The self-loop keeps vertices with no incoming edges in the result, and gives each vertex its
    total outgoing weight and previous rank without an extra join.
    """
    input_edges = (
        edges if count_parallel_edges else edges.select("src", "dst").distinct()
    )
    edge_structs = (
        record(src=src, dst=dst, is_tally=F.lit(src == dst), weight=F.lit(weight))
        for src, dst, weight in (
            ("src", "dst", 1),
            ("src", "src", 1),
            ("dst", "dst", 0),
        )
    )
    grouped = input_edges.select(F.inline(F.array(*edge_structs))).groupBy(
        "src", "dst", "is_tally"
    )
    return grouped.agg(F.sum("weight").alias("weight"))


def _initialize_ranks(graph: Adjacency) -> DataFrame:
    out_weights = graph.edges.filter("is_tally")
    return out_weights.select("src", F.lit(1.0), "weight").toDF(
        "id", "pagerank", "leaving"
    )


def _iterate_ranks(
    graph: Adjacency, ranks: DataFrame, steps: int, reset_prob: float
) -> DataFrame:
    is_tally = F.col("is_tally")
    rank = F.col("pagerank")
    weight = F.col("weight")
    incoming_rank = F.sum(
        F.when(is_tally, 0.0).otherwise(rank * weight / F.col("leaving"))
    )
    aggregates = alias_columns(
        {
            "pagerank": reset_prob + (1 - reset_prob) * incoming_rank,
            "leaving": F.max(F.when(is_tally, weight)),
            "previous": F.max(F.when(is_tally, rank)),
        }
    )
    for _ in range(steps):
        ranks = graph.follow(ranks).groupBy(F.col("dst").alias("id")).agg(*aggregates)
    return ranks


def pagerank(
    edges: DataFrame,
    steps: int = 10,
    reset_prob: float = 0.15,
    count_parallel_edges: bool = False,
) -> DataFrame:
    """Return each vertex's `pagerank` after `steps` steps. A `reset_prob` of 0 disables damping."""
    with adjacency(_build_weighted_edges(edges, count_parallel_edges)) as graph:
        ranks = _initialize_ranks(graph)
        for steps_done in range(0, steps, _STEPS_PER_CHECKPOINT):
            ranks = _iterate_ranks(
                graph, ranks, min(steps - steps_done, _STEPS_PER_CHECKPOINT), reset_prob
            )
            ranks = materialize(ranks.drop("previous"))
        return graph.leave(ranks.select("id", "pagerank"))


def _relative_error_bound(reset_prob: float) -> Column:
    """Return an aggregate that bounds every vertex's relative error using the last step's deltas.

    The error is the deltas propagated along all paths, just as the fixed point is `reset_prob`
    propagated along them. Deltas of at most c * reset_prob therefore guarantee a relative error of
    at most c. Deltas of at most c * rank give c times the mean path length, which damping bounds.
    Combining both bounds avoids requiring hubs to converge beyond double precision.
    """
    mean_path_length = (math.log(_MAX_VERTICES / reset_prob) + 1) / reset_prob
    error_scale = reset_prob + F.col("previous") / mean_path_length
    return 2 * F.max(F.abs(F.col("pagerank") - F.col("previous")) / error_scale)


def converged_pagerank(
    edges: DataFrame,
    tolerance: float = 0.001,
    reset_prob: float = 0.15,
    count_parallel_edges: bool = True,
    max_steps: int = 500,
) -> DataFrame:
    """Return each vertex's `pagerank`, within a relative `tolerance` of the exact fixed point."""
    if not 0 < reset_prob <= 1:
        raise ValueError(
            "PageRank is only sure to settle with a reset above 0 and at most 1"
        )
    with adjacency(_build_weighted_edges(edges, count_parallel_edges)) as graph:
        ranks = _initialize_ranks(graph)
        for _ in iterations(max_steps // _STEPS_PER_CHECKPOINT, "PageRank"):
            ranks, metrics = materialize_with_metrics(
                _iterate_ranks(graph, ranks, _STEPS_PER_CHECKPOINT, reset_prob),
                error=_relative_error_bound(reset_prob),
            )
            if (metrics["error"] or 0) <= tolerance / (1 + tolerance):
                break
        return graph.leave(ranks.select("id", "pagerank"))
