"""Shared input helpers for the sensor jobs."""

from pyspark.sql import Column, DataFrame, SparkSession

from flintmill.functions.numbers import floor_divide
from flintmill.functions.vectors import all_finite
from flintmill.sources.tables import read_table

READINGS = "activity_readings"
AXES = ("x", "y", "z")


def event_micros() -> Column:
    """Return a reading's event time in whole microseconds since the Unix epoch."""
    return floor_divide("creation_time", 1000)


def distinct_points(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Select distinct `reading_id`, axes and `columns` from readings whose axes are all finite."""
    readings = read_table(spark, data_dir, READINGS).filter(all_finite(AXES))
    return readings.select("reading_id", *AXES, *columns).distinct()
