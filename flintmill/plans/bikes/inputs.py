"""Helpers for loading bike trips as the edges of a station graph."""

from pyspark.sql import DataFrame, SparkSession

from flintmill.functions.columns import all_not_null
from flintmill.sources.tables import read_table

SUBSCRIBER = "Subscriber"


def trip_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trips as directed edges from `src` to `dst`, dropping those with a null station."""
    return (
        read_table(spark, data_dir, "bike_trips")
        .withColumnsRenamed({"start_station": "src", "end_station": "dst"})
        .filter(all_not_null("src", "dst"))
    )


def rename_vertices_to_stations(vertices: DataFrame) -> DataFrame:
    """Rename the vertex `id` column to `station`."""
    return vertices.withColumnRenamed("id", "station")
