"""Movie popularity, rating activity by hour, and ranking metrics for a popularity baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import all_not_null
from flintmill.functions.dates import from_epoch_seconds
from flintmill.ml import metrics
from flintmill.operators.joins import with_group_totals
from flintmill.operators.ranking import top_k
from flintmill.plans import job
from flintmill.plans.movies.inputs import current_ratings
from flintmill.sources.tables import read_table
from flintmill.workspace import materialize, materialize_with_metrics


def rank_by_ratings(ratings: DataFrame, n: int) -> DataFrame:
    """Return the top `n` movies by rating count, breaking ties by lowest `movie_id`."""
    counts = ratings.groupBy("movie_id").agg(F.count("*").alias("times_rated"))
    top_movies = top_k(counts, [F.desc("times_rated"), "movie_id"], n)
    return top_movies.select("place", "movie_id", "times_rated")


@job
def most_rated_movies(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return the `n` most frequently rated movies."""
    return rank_by_ratings(read_table(spark, data_dir, "ratings"), n)


@job
def ratings_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating by weekday and hour in UTC."""
    rated_at = from_epoch_seconds("rated_at")
    return (
        read_table(spark, data_dir, "ratings")
        .filter(all_not_null(rated_at, "rating"))
        .groupBy(F.dayname(rated_at).alias("weekday"), F.hour(rated_at).alias("hour"))
        .agg(
            F.count("*").alias("n_ratings"),
            F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        )
    )


@job
def ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    list_length: int = 15,
    liked_above: float = 2.5
) -> DataFrame:
    """Rank each user's rated movies by popularity and compute per-user ranking metrics.

    A movie is relevant if the user's rating exceeds `liked_above`.
    """
    ratings = materialize(current_ratings(spark, data_dir))
    user_metrics = metrics.ranking_metrics(
        with_group_totals(ratings, ["movie_id"], popularity=F.count("*")),
        "user_id",
        order=[F.desc("popularity"), "movie_id"],
        is_relevant=F.col("rating") > liked_above,
        list_length=list_length,
        k=5,
    ).withColumnRenamed("precision_at_k", "precision_at_5")
    result, means = materialize_with_metrics(
        user_metrics,
        mean_precision_at_5=F.avg("precision_at_5"),
        mean_average_precision=F.avg("average_precision"),
    )
    return result.withColumns(
        {name: F.lit(mean).cast("double") for name, mean in means.items()}
    )
