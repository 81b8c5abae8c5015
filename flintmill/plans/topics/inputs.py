"""Batch and streaming readers for the lines of a single topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.sources.tables import read_table
from flintmill.streaming.sources import stream_table


def topic_lines(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Return `line_id` and `raw_line` for every stored line of a topic."""
    lines = read_table(spark, data_dir, "topic_lines")
    return lines.filter(F.col("topic") == topic).select("line_id", "raw_line")


def topic_stream(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read the stored lines of a topic as a streaming DataFrame."""
    return stream_table(spark, data_dir, "topic_lines").filter(F.col("topic") == topic)


def drop_malformed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Drop malformed lines from a stream, recording their count in each batch's progress."""
    malformed_count = F.count_if(~F.col("is_valid")).alias("malformed_lines")
    return parsed_lines.observe("lines", malformed_count).filter("is_valid")
