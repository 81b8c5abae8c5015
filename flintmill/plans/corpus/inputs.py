"""Input readers for the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from flintmill.operators.skew import spread
from flintmill.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each document's `doc_id` and `text`, repartitioned to use all cores."""
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
