"""Motif finding: triangles and three-edge temporal cycles."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.functions.columns import record
from flintmill.functions.dates import MICROS_PER_SECOND, epoch_micros
from flintmill.functions.numbers import floor_divide
from flintmill.graph.structure import (
    symmetrize_edges,
    is_self_loop,
    join_vertex_attributes,
    to_undirected,
)
from flintmill.operators.joins import Lookup, join_lookup
from flintmill.operators.windows import OrderedGroups
from flintmill.workspace import materialize

_TRIANGLE_VERTICES = ("a", "b", "c")
_TRIANGLE_EDGES = ("ab", "bc", "ca")


def triangles(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """List each undirected triangle once as `a` < `b` < `c`, treating each `by` group as a graph.

    Edges are oriented from the lower-degree endpoint to the higher. This bounds out-degree by the
    square root of twice the edge count, with hubs having the lowest. A triangle is then an
    out-neighbour shared by both endpoints of an edge (Schank and Wagner, 2005).
    """
    undirected = materialize(to_undirected(edges, by))
    edges_by_vertex = symmetrize_edges(undirected).groupBy(
        *by, F.col("src").alias("id")
    )
    degrees = Lookup(edges_by_vertex.agg(F.count("*").alias("degree")))
    is_degree_ordered = F.col("src_degree") <= F.col("dst_degree")
    oriented = join_vertex_attributes(undirected, degrees, by).select(
        *by,
        F.when(is_degree_ordered, F.col("src")).otherwise(F.col("dst")).alias("src"),
        F.when(is_degree_ordered, F.col("dst")).otherwise(F.col("src")).alias("dst"),
    )
    neighbours = Lookup(
        oriented.groupBy(*by, "src").agg(F.collect_list("dst").alias("targets"))
    )
    edges_with_neighbours = neighbours.join(
        neighbours.table.filter(F.size("targets") > 1).withColumn(
            "dst", F.explode("targets")
        ),
        [*by, "dst"],
        "inner",
        renamed={"src": "dst", "targets": "further"},
    )
    sorted_vertices = F.sort_array(F.array("src", "dst", "third"))
    return edges_with_neighbours.select(
        *by,
        "src",
        "dst",
        F.explode(F.array_intersect("targets", "further")).alias("third"),
    ).select(
        *by,
        *(sorted_vertices[i].alias(name) for i, name in enumerate(_TRIANGLE_VERTICES)),
    )


def _find_cycle_edges(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the three legs of each closed walk a, b, c whose time ranges allow a temporal cycle."""
    time_range = record(first=F.min("moment"), last=F.max("moment"))
    edge_spans = Lookup(edges.groupBy(*by, "src", "dst").agg(time_range.alias("span")))
    self_loops = edge_spans.table.filter(is_self_loop())
    non_loops = edge_spans.table.filter(~is_self_loop())
    both_directions = F.array(record(a="a", b="b", c="c"), record(a="a", b="c", c="b"))
    triangle_walks = triangles(non_loops, by).select(*by, F.inline(both_directions))
    self_loop_walks = non_loops.join(self_loops, [*by, "src"], "left_semi").select(
        *by, "src", "dst", "src"
    )
    cycles = candidates = materialize(triangle_walks.union(self_loop_walks))
    for side in _TRIANGLE_EDGES:
        renames = {"src": side[0], "dst": side[1], "span": side}
        cycles = edge_spans.join(
            cycles, [*by, *side], "inner", renamed=renames, keys_from=candidates
        )

    def build_walk_if_feasible(sides: Sequence[str]) -> Column:
        a, b, c = (F.col(side[0]) for side in sides)
        is_feasible = (a != b) & (b != c)
        for earlier, later in combinations(sides, 2):
            is_feasible &= F.col(earlier)["first"] < F.col(later)["last"]
        return F.when(is_feasible, record(a=a, b=b, c=c))

    walks = F.array(
        *(
            build_walk_if_feasible(_TRIANGLE_EDGES[start:] + _TRIANGLE_EDGES[:start])
            for start in range(3)
        )
    )
    legs = (
        record(leg=F.lit(leg), src=src, dst=dst)
        for leg, (src, dst) in enumerate(_TRIANGLE_EDGES, 1)
    )
    return (
        cycles.select(*by, F.inline(walks))
        .dropna()
        .select("*", F.inline(F.array(*legs)))
    )


def find_temporal_cycles(
    edges: DataFrame, by: Sequence[str], time_col: str, edge_id_col: str
) -> DataFrame:
    """Count each group's cycles a-b, b-c, c-a with increasing `time_col`, and find the fastest.

    `b` must differ from `a` and `c`. The result has `n_cycles`, plus `seconds`, `first_edge`, `a`,
    `b` and `c` for the cycle with the shortest duration in whole seconds. Ties are broken by the
    smallest ids.

    Edge triples are never enumerated. Each walk's edges are scanned in reverse time order, and
    running aggregates give the number of completions and the earliest completion time for every
    second leg, then for every first leg.
    """
    walk_keys = [*by, *_TRIANGLE_VERTICES]
    edges = edges.select(
        *by, "src", "dst", edge_id_col, epoch_micros(time_col).alias("moment")
    )
    edge_counts = edges.groupBy(*by, "src", "dst", "moment").agg(
        F.count("*").alias("n"), F.min(edge_id_col).alias("id")
    )

    def when_leg(leg: int, value_col: str) -> Column:
        return F.when(F.col("leg") == leg, F.col(value_col))

    def when_positive(count_col: str, value: Column) -> Column:
        return F.when(F.col(count_col) > 0, value)

    leg_counts = (
        join_lookup(
            edge_counts, _find_cycle_edges(edges, by), [*by, "src", "dst"], "inner"
        )
        .groupBy(*walk_keys, "moment")
        .agg(
            *(F.sum(when_leg(leg, "n")).alias(f"n{leg}") for leg in (1, 2, 3)),
            *(F.min(when_leg(leg, "id")).alias(f"id{leg}") for leg in (1, 2)),
        )
    )
    cycle_counts = (
        OrderedGroups.of_derived(leg_counts, walk_keys, [F.desc("moment")])
        .running(
            inclusive=False,
            thirds_after=("sum", "n3"),
            next_third=("min", when_positive("n3", F.col("moment"))),
        )
        .derive(endings=F.col("n2") * F.col("thirds_after"))
        .running(
            inclusive=False,
            endings_after=("sum", "endings"),
            next_ending=(
                "min",
                when_positive("endings", F.struct("next_third", "id2")),
            ),
        )
        .derive(cycles=F.col("n1") * F.col("endings_after"))
        .rows()
    )
    seconds = floor_divide(
        F.col("next_ending.next_third") - F.col("moment"), MICROS_PER_SECOND
    )
    candidate = record(
        seconds=seconds, first_edge="id1", second="next_ending.id2", a="a", b="b", c="c"
    )
    return (
        cycle_counts.filter(F.col("cycles") > 0)
        .groupBy(*by)
        .agg(F.sum("cycles").alias("n_cycles"), F.min(candidate).alias("quickest"))
        .select(*by, "n_cycles", "quickest.*")
        .drop("second")
    )
