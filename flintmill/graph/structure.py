"""Vertices, degrees, subgraphs and neighbourhood aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.functions.columns import alias_columns, record
from flintmill.operators.joins import Lookup


def is_self_loop() -> Column:
    """Return whether an edge's source and destination are the same vertex."""
    return F.col("src") == F.col("dst")


def get_vertex_ids(edges: DataFrame) -> DataFrame:
    """Return the distinct `id` values of all edge endpoints."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap `src` and `dst` on every edge."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, in a single pass."""
    attributes = [name for name in edges.columns if name not in ("src", "dst")]
    both_directions = F.array(
        record(src="src", dst="dst"), record(src="dst", dst="src")
    )
    return edges.select(F.inline(both_directions), *attributes)


def to_undirected(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return distinct undirected edges with `src` < `dst`, excluding self-loops."""
    endpoints = {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    return (
        edges.filter(~is_self_loop()).select(*by, *alias_columns(endpoints)).distinct()
    )


def join_vertex_attributes(
    edges: DataFrame, vertices: Lookup, by: Sequence[str] = ()
) -> DataFrame:
    """Add the attributes of both endpoints as `src_NAME` and `dst_NAME`; drop dangling edges."""
    attributes = [name for name in vertices.table.columns if name not in (*by, "id")]
    joined = edges
    for endpoint in ("src", "dst"):
        renames = {
            "id": endpoint,
            **{name: f"{endpoint}_{name}" for name in attributes},
        }
        joined = vertices.join(
            joined, [*by, endpoint], "inner", renamed=renames, keys_from=edges
        )
    return joined


def subgraph(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the edges with both endpoints among the `id` values of `vertices`."""
    return join_vertex_attributes(
        edges, Lookup(vertices.select("id").distinct())
    ).select(edges.columns)


def triplets(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Join each edge to its endpoints' vertex rows, as `src_vertex` and `dst_vertex` structs."""
    return join_vertex_attributes(
        edges, Lookup(vertices.select("id", F.struct("*").alias("vertex")))
    )


def aggregate_messages(
    edges: DataFrame, to_src: Column, to_dst: Column, **aggregates: Column
) -> DataFrame:
    """Send a `message` to each endpoint of every edge and aggregate non-null messages by vertex."""
    message_structs = F.array(
        record(id="src", message=to_src), record(id="dst", message=to_dst)
    )
    messages = edges.select(F.inline(message_structs)).filter(F.isnotnull("message"))
    return messages.groupBy("id").agg(*alias_columns(aggregates))


def top_vertices_by_out_degree(edges: DataFrame, n: int) -> DataFrame:
    """Return the `id` of the top `n` vertices by out-degree, breaking ties by smallest id.

    Parallel edges count once, and self-loops are not counted.
    """
    out_degrees = aggregate_messages(
        edges.select("src", "dst").distinct(),
        to_src=(~is_self_loop()).cast("int"),
        to_dst=F.lit(0),
        n_targets=F.sum("message"),
    )
    return out_degrees.orderBy(F.desc("n_targets"), "id").limit(n).select("id")
