"""Shortest-path and cycle detection jobs on the station graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import alias_columns, all_not_null
from flintmill.graph.motifs import find_temporal_cycles
from flintmill.graph.paths import (
    cheapest_paths,
    hops_to_landmarks,
    paths_to_nearest_goals,
    shortest_paths,
)
from flintmill.graph.structure import aggregate_messages, top_vertices_by_out_degree
from flintmill.plans import job
from flintmill.plans.bikes.inputs import (
    SUBSCRIBER,
    rename_vertices_to_stations,
    trip_edges,
)
from flintmill.workspace import materialize_with_metrics


@job
def bike_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bike's time-ordered three-trip cycles and return its fastest cycle."""
    trips = trip_edges(spark, data_dir).filter(all_not_null("bike_id", "start_time"))
    aliases = {
        "n_rounds": "n_cycles",
        "station_a": "a",
        "station_b": "b",
        "station_c": "c",
        "first_trip_id": "first_edge",
        "span_seconds": "seconds",
    }
    cycles = find_temporal_cycles(trips, ["bike_id"], "start_time", "trip_id")
    return cycles.select("bike_id", *alias_columns(aliases))


@job
def subscriber_shortest_paths(
    spark: SparkSession, data_dir: str, *, max_hops: int = 4
) -> DataFrame:
    """Find minimum-hop paths over subscriber trips from the station with the highest out-degree."""
    edges = trip_edges(spark, data_dir)
    subscriber_edges = edges.filter(F.col("rider_type") == SUBSCRIBER)
    return rename_vertices_to_stations(
        shortest_paths(subscriber_edges, top_vertices_by_out_degree(edges, 1), max_hops)
    )


@job
def nearest_busy_station_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "departures < mean_departures",
    goal: str = "departures > 2 * mean_departures",
    trips: str = "true",
    max_hops: int | None = None,
) -> DataFrame:
    """Find all minimum-hop paths from each low-traffic station to its nearest busy stations.

    `start` and `goal` are SQL predicates on a station's `id`, `departures` and `mean_departures`.
    `trips` is a SQL predicate on trip columns that filters the edges a path can use.
    """
    edges = trip_edges(spark, data_dir)
    traffic = aggregate_messages(edges, F.lit(1), F.lit(0), departures=F.sum("message"))
    stations, metrics = materialize_with_metrics(traffic, mean=F.avg("departures"))
    stations = stations.withColumn("mean_departures", F.lit(metrics["mean"]))
    predicates = map(F.expr, (start, goal, trips))
    return rename_vertices_to_stations(
        paths_to_nearest_goals(stations, edges, *predicates, max_hops)
    )


@job
def landmark_distances(
    spark: SparkSession, data_dir: str, *, n_landmarks: int = 2
) -> DataFrame:
    """Count hops from each station to every reachable landmark (top stations by out-degree)."""
    edges = trip_edges(spark, data_dir)
    return rename_vertices_to_stations(
        hops_to_landmarks(edges, top_vertices_by_out_degree(edges, n_landmarks))
    )


@job
def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's minimum ride time and predecessor from the top station by out-degree."""
    edges = trip_edges(spark, data_dir)
    routes = cheapest_paths(edges, top_vertices_by_out_degree(edges, 1), "duration_s")
    return routes.toDF("station", "total_seconds", "previous_station")
