"""Input readers for the embedding jobs."""

from pyspark.sql import DataFrame, SparkSession

from flintmill.functions.vectors import is_complete_vector
from flintmill.sources.tables import read_table

DIMENSIONS = 64


def usable_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings that have `DIMENSIONS` elements, all non-null and finite."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return embeddings.filter(is_complete_vector("embedding", DIMENSIONS))
