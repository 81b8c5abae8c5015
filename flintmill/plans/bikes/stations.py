"""Connectivity, centrality and community detection jobs on the station graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import record
from flintmill.graph import components
from flintmill.graph.motifs import triangles
from flintmill.graph.pagerank import converged_pagerank, pagerank
from flintmill.graph.structure import (
    aggregate_messages,
    is_self_loop,
    triplets,
    get_vertex_ids,
)
from flintmill.plans import job
from flintmill.plans.bikes.inputs import (
    SUBSCRIBER,
    rename_vertices_to_stations,
    trip_edges,
)
from flintmill.sources.files import write_and_reopen
from flintmill.workspace import resolve_output_dir


@job
def station_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degree metrics, neighbour count, subscriber trips and top destination per station."""
    routes = (
        trip_edges(spark, data_dir)
        .groupBy("src", "dst")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("rider_type") == SUBSCRIBER).alias("paid"),
        )
    )
    zero = F.lit(0).cast("long")
    non_loop_paid = F.when(is_self_loop(), zero).otherwise(F.col("paid"))
    endpoints = F.array(
        record(
            station="src", other="dst", leaving="n", arriving=zero, subscribers="paid"
        ),
        record(
            station="dst",
            other="src",
            leaving=zero,
            arriving="n",
            subscribers=non_loop_paid,
        ),
    )
    outbound = F.col("leaving")
    inbound = F.col("arriving")
    destination_sort_key = F.when(outbound > 0, F.struct(-outbound, "other"))
    return (
        routes.select(F.inline(endpoints))
        .groupBy("station", "other")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("leaving", "arriving", "subscribers")
            )
        )
        .groupBy("station")
        .agg(
            F.sum(outbound).alias("out_degree"),
            F.sum(inbound).alias("in_degree"),
            F.try_divide(F.sum(inbound), F.sum(outbound)).alias("degree_ratio"),
            F.count_if(F.col("other") != F.col("station")).alias("n_neighbours"),
            F.sum("subscribers").alias("subscriber_trips"),
            F.min_by("other", destination_sort_key).alias("top_destination"),
            F.nullif(F.max(outbound), zero).alias("top_destination_trips"),
        )
    )


@job
def busy_station_neighbours(
    spark: SparkSession, data_dir: str, *, min_trips: int = 10
) -> DataFrame:
    """Compute route count and max neighbour traffic per station in the busy-station subgraph."""
    edges = trip_edges(spark, data_dir)
    traffic = aggregate_messages(edges, F.lit(1), F.lit(1), trips=F.sum("message"))
    routes = edges.filter(~is_self_loop()).select("src", "dst").distinct()
    return rename_vertices_to_stations(
        aggregate_messages(
            triplets(routes, traffic.filter(F.col("trips") >= min_trips)),
            to_src=F.col("dst_vertex.trips"),
            to_dst=F.col("src_vertex.trips"),
            n_routes=F.count("*"),
            busiest_neighbour_trips=F.max("message"),
        )
    )


@job
def station_triangles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the distinct triangles and return the triangle count for each station."""
    edges = trip_edges(spark, data_dir)
    path = resolve_output_dir(spark, "triangles", output_dir) + "/triangles"
    triangle_vertices = write_and_reopen(triangles(edges), path).select(
        F.explode(F.array("a", "b", "c")).alias("id")
    )
    counts = triangle_vertices.groupBy("id").agg(F.count("*").alias("n_triangles"))
    return rename_vertices_to_stations(
        get_vertex_ids(edges).join(counts, "id", "left").fillna({"n_triangles": 0})
    )


@job
def station_pagerank(
    spark: SparkSession, data_dir: str, *, steps: int = 10
) -> DataFrame:
    """Rank stations with a fixed number of PageRank iterations over distinct routes."""
    return rename_vertices_to_stations(pagerank(trip_edges(spark, data_dir), steps))


@job
def station_pagerank_converged(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.001
) -> DataFrame:
    """Rank stations with trip-weighted PageRank, iterating until provably within `tolerance`."""
    return rename_vertices_to_stations(
        converged_pagerank(trip_edges(spark, data_dir), tolerance)
    )


@job
def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into weakly connected components, ignoring trip direction."""
    return rename_vertices_to_stations(
        components.connected_components(trip_edges(spark, data_dir))
    )


@job
def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into strongly connected components of the directed trip graph."""
    return rename_vertices_to_stations(
        components.strong_components(trip_edges(spark, data_dir))
    )


@job
def station_communities(
    spark: SparkSession, data_dir: str, *, steps: int = 5
) -> DataFrame:
    """Detect station communities using label propagation."""
    return rename_vertices_to_stations(
        components.label_propagation(trip_edges(spark, data_dir), steps)
    )
