"""Load ratings deduplicated by user and movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.operators.ranking import latest_per_key
from flintmill.sources.tables import read_table

PAIR = ("user_id", "movie_id")


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null `rating` for each user and movie."""
    ratings = read_table(spark, data_dir, "ratings").filter(F.isnotnull("rating"))
    return latest_per_key(ratings, PAIR, ["rated_at", "rating"]).select(*PAIR, "rating")
