"""Connected components, strongly connected components and communities, labelled by vertex id."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.functions.columns import record
from flintmill.graph.iteration import adjacency, iterations
from flintmill.graph.paths import merge_min_values
from flintmill.graph.structure import (
    symmetrize_edges,
    is_self_loop,
    join_vertex_attributes,
    reverse_edges,
    to_undirected,
    get_vertex_ids,
)
from flintmill.operators.joins import Lookup, join_lookup, with_group_totals
from flintmill.workspace import (
    delete_stored_table,
    materialize,
    materialize_counted,
    store_table,
)

# Most graphs converge within this many steps; only longer chains justify an extra join per step.
_STEPS_BEFORE_SHORTCUTS = 12


def _random_priority(vertex_col: str, seed: int) -> Column:
    """Return a pseudorandom sort key, so that no vertex numbering causes worst-case behaviour."""
    return record(draw=F.xxhash64(F.lit(seed), vertex_col), id=vertex_col)


def _label_by_min_id(members: DataFrame) -> DataFrame:
    """Replace `leader` with `component` (the group's minimum id) and `component_size`."""
    aggregates = {"component": F.min("id"), "component_size": F.count("*")}
    return with_group_totals(materialize(members), ["leader"], **aggregates).drop(
        "leader"
    )


def find_component_roots(edges: DataFrame, max_iterations: int = 200) -> DataFrame:
    """Return the `id` and component root (`leader`) of each vertex that has a neighbour.

    Uses randomized contraction: each vertex merges into the minimum of itself and its neighbours
    under a random ordering, until no edges remain. Each iteration removes a constant fraction of
    the vertices, regardless of graph diameter (Bögeholz, Brand and Todor, 2020). The first
    iteration orders by id instead, which immediately resolves components whose members are all
    adjacent to the minimum id.
    """
    remaining_edges = store_table(to_undirected(edges))
    levels = []
    for level in iterations(max_iterations, "connected components"):
        random_leader = F.min(
            F.least(_random_priority("src", level), _random_priority("dst", level))
        )["id"]
        leader = random_leader if levels else F.min(F.least("src", "dst"))
        leaders = Lookup(
            symmetrize_edges(remaining_edges)
            .groupBy(F.col("src").alias("id"))
            .agg(leader.alias("leader"))
        )
        levels.append(leaders.table)
        contracted = (
            join_vertex_attributes(remaining_edges, leaders)
            .select("src_leader", "dst_leader")
            .toDF("src", "dst")
        )
        remaining_edges = store_table(
            to_undirected(contracted), superseding=remaining_edges
        )
        if remaining_edges.isEmpty():
            break

    # Resolve roots from the last (smallest) level backwards to join each large table only once.
    roots = levels.pop()
    for members in reversed(levels):
        joined = join_lookup(members, roots.toDF("leader", "final"), ["leader"])
        roots = joined.select("id", F.coalesce("final", "leader").alias("leader"))
    return roots


def connected_components(edges: DataFrame, max_iterations: int = 200) -> DataFrame:
    """Return each vertex's `component` and `component_size`, ignoring edge direction."""
    roots = join_lookup(
        get_vertex_ids(edges), find_component_roots(edges, max_iterations), ["id"]
    )
    return _label_by_min_id(roots.withColumn("leader", F.coalesce("leader", "id")))


def _min_ancestor_and_descendant(edges: DataFrame, seed: int) -> DataFrame:
    """Find each vertex's minimum `ancestor` and `descendant` by random priority, itself included."""
    keys = ["id", "forward"]
    bidirectional_edges = edges.withColumn("forward", F.lit(True)).unionByName(
        reverse_edges(edges).withColumn("forward", F.lit(False))
    )
    state = get_vertex_ids(edges).select(
        "id",
        F.explode(F.lit([True, False])).alias("forward"),
        _random_priority("id", seed).alias("best"),
        F.lit(True).alias("improved"),
    )
    with adjacency(
        bidirectional_edges.withColumnRenamed("forward", "runs_forward")
    ) as graph:
        state = graph.enter(state)
        for step in count(1):
            messages = (
                graph.follow(state.filter("improved"))
                .filter(F.col("forward") == F.col("runs_forward"))
                .select(F.col("dst").alias("id"), "forward", "best")
            )
            if step > _STEPS_BEFORE_SHORTCUTS:
                # Pointer jumping: reachability is transitive, so the distance covered doubles.
                pointers = state.select(*keys, F.col("best.id").alias("relative"))
                pointer_targets = store_table(
                    state.select(F.col("id").alias("relative"), "forward", "best")
                )
                shortcuts = join_lookup(
                    pointers, pointer_targets, ["relative", "forward"], "inner"
                )
                messages = messages.unionByName(shortcuts.drop("relative"))
            state, n_improved = materialize_counted(
                merge_min_values(state, messages, keys), F.col("improved")
            )
            if step > _STEPS_BEFORE_SHORTCUTS:
                delete_stored_table(pointer_targets)
            if n_improved == 0:
                break
        state = graph.leave(state)
    ancestor, descendant = (
        F.max(F.when(F.col("forward") == forward, F.col("best.id")))
        for forward in (True, False)
    )
    return state.groupBy("id").agg(
        record(ancestor=ancestor, descendant=descendant).alias("leader")
    )


def strong_components(edges: DataFrame, max_iterations: int = 200) -> DataFrame:
    """Return each vertex's strongly connected `component` and `component_size`.

    If a vertex's minimum ancestor is also its minimum descendant, it belongs to that vertex's
    component. All members of a component share both values, so edges whose endpoints differ are
    removed, and the search repeats on the remaining graph.
    """
    remaining_edges = store_table(
        edges.filter(~is_self_loop()).select("src", "dst").distinct()
    )
    assignments = get_vertex_ids(edges).withColumn(
        "leader", F.lit(None).cast(edges.schema["src"].dataType)
    )
    for level in iterations(max_iterations, "strong components"):
        if remaining_edges.isEmpty():
            break
        labels = Lookup(_min_ancestor_and_descendant(remaining_edges, level))
        resolved = labels.table.filter(
            F.col("leader.ancestor") == F.col("leader.descendant")
        )
        assignments = assignments.union(resolved.select("id", "leader.ancestor"))
        is_unresolved = F.col("src_leader.ancestor") != F.col("src_leader.descendant")
        labels_match = F.col("src_leader") == F.col("dst_leader")
        unresolved_edges = join_vertex_attributes(remaining_edges, labels).filter(
            is_unresolved & labels_match
        )
        remaining_edges = store_table(
            unresolved_edges.select("src", "dst"), superseding=remaining_edges
        )
    leader = F.coalesce(F.max("leader"), "id").alias("leader")
    return _label_by_min_id(assignments.groupBy("id").agg(leader))


def label_propagation(edges: DataFrame, steps: int = 5) -> DataFrame:
    """Return each vertex's `community` and `community_size` after `steps` propagation rounds.

    Each edge, excluding self-loops, gives each endpoint one vote for the other's label. Ties are
    broken by the smallest label.
    """
    weighted_edges = (
        symmetrize_edges(edges.select("src", "dst").filter(~is_self_loop()))
        .groupBy("src", "dst")
        .count()
    )
    # Add zero-weight self-loops so that vertices with no votes keep their labels.
    weighted_edges = weighted_edges.union(
        get_vertex_ids(edges).select("id", "id", F.lit(0))
    )
    top_label = F.min_by("community", F.struct(-F.col("votes"), "community"))
    with adjacency(weighted_edges) as graph:
        labels = (
            graph.edges.filter(is_self_loop())
            .select("src", "dst")
            .toDF("id", "community")
        )
        for _ in range(steps):
            labels = materialize(
                graph.follow(labels)
                .groupBy(F.col("dst").alias("id"), "community")
                .agg(F.sum("count").alias("votes"))
                .groupBy("id")
                .agg(top_label.alias("community"))
            )
        return with_group_totals(
            graph.leave(labels), ["community"], community_size=F.count("*")
        )
