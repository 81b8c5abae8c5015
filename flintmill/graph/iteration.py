"""Utilities for iterative algorithms: iteration limits and edges prepared for repeated joins."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flintmill.operators.joins import SALT, replicate_hot_keys, salt_hot_keys
from flintmill.operators.skew import hot_keys
from flintmill.session import (
    HOT_KEY_MIN_ROWS,
    ROWS_PER_BLOCK,
    child_session,
    rebind_to_session,
    shuffle_partitions,
)
from flintmill.workspace import materialize_counted

# Once every core has a task, tasks grow to this many blocks of edges before more are added.
_BLOCKS_PER_TASK = 100


class NotConvergedError(RuntimeError):
    """Raised instead of returning a partial result when an algorithm hits its iteration limit."""


def iterations(limit: int, algorithm_name: str) -> Iterator[int]:
    """Yield 1 through `limit`, then raise `NotConvergedError` if the loop has not exited."""
    yield from range(1, limit + 1)
    raise NotConvergedError(f"{algorithm_name} did not finish in {limit} iterations")


@dataclass(frozen=True)
class Adjacency:
    """Edges pre-partitioned by source, so that each step shuffles only vertex rows."""

    edges: DataFrame
    hubs: DataFrame | None
    outer_session: SparkSession

    def enter(self, state: DataFrame) -> DataFrame:
        """Rebind the initial state to the session used for iteration."""
        return rebind_to_session(self.edges.sparkSession, state)

    def leave(self, result: DataFrame) -> DataFrame:
        """Rebind a result to the caller's session."""
        return rebind_to_session(self.outer_session, result)

    def follow(self, vertices: DataFrame) -> DataFrame:
        """Join each vertex row to its outgoing edges, renaming `id` to `src`."""
        sources = vertices.withColumnRenamed("id", "src")
        if self.hubs is None:
            return self.edges.join(sources.hint("merge"), "src")
        return self.edges.join(
            replicate_hot_keys(sources, self.hubs, ["src"]).hint("merge"), ["src", SALT]
        )


def _choose_num_partitions(spark: SparkSession, n_edges: int) -> int:
    """Choose a partition count, kept low because every task reports metrics on every step."""
    n_blocks = math.ceil((n_edges + 1) / ROWS_PER_BLOCK.get(spark))
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_blocks / (n_cores * _BLOCKS_PER_TASK))
    return min(n_blocks, n_waves * n_cores, shuffle_partitions(spark))


@contextmanager
def adjacency(edges: DataFrame) -> Iterator[Adjacency]:
    """Partition and cache `edges` for the duration of a `with` block, salting hot source keys.

    The cache is backed by a checkpoint, so losing an executor costs at most one shuffle. Iteration
    runs in a child session with a fixed number of shuffle partitions. State grouped by vertex then
    keeps its partitioning across checkpoints and joins to the edges without a shuffle.
    """
    spark = edges.sparkSession
    checkpointed, n_edges = materialize_counted(edges)
    n_partitions = _choose_num_partitions(spark, n_edges)
    session_conf = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.enabled": False,
    }
    checkpointed = rebind_to_session(child_session(spark, session_conf), checkpointed)

    hubs = (
        hot_keys(checkpointed, ["src"])
        if n_edges > HOT_KEY_MIN_ROWS.get(spark)
        else None
    )
    keys = ["src"] if hubs is None else ["src", SALT]
    salted = (
        checkpointed if hubs is None else salt_hot_keys(checkpointed, hubs, ["src"])
    )
    partitioned = (
        salted.repartition(n_partitions, *keys).sortWithinPartitions(*keys).persist()
    )
    try:
        yield Adjacency(partitioned, hubs, spark)
    finally:
        partitioned.unpersist()
