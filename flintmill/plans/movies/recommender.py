"""Rating predictions and recommendations using matrix factorization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.ml.best_matches import top_k_matches
from flintmill.ml.factors import FactorModel
from flintmill.ml.metrics import regression_metrics
from flintmill.ml.training import held_out
from flintmill.plans import job
from flintmill.plans.movies.inputs import PAIR, current_ratings
from flintmill.session import map_concurrently
from flintmill.sources.reports import write_report
from flintmill.workspace import resolve_output_dir, materialize


@job
def rating_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = 10,
    iterations: int = 5,
    strength: float = 0.01,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a factor model with a 20% test holdout and return every rating with its prediction."""
    ratings = materialize(
        current_ratings(spark, data_dir).withColumn("is_test", held_out(PAIR, 0.2))
    )
    model = FactorModel.fit(
        ratings.filter("NOT is_test"),
        *PAIR,
        "rating",
        rank=rank,
        maxIter=iterations,
        regParam=strength,
    )
    predictions = model.predict(ratings, *PAIR)
    test_metrics = regression_metrics(
        predictions.filter("is_test"), "rating", "prediction"
    ).first()
    base_dir = resolve_output_dir(spark, "rating-model", output_dir)
    write_report(
        spark, base_dir, test_ratings=test_metrics["n"], test_rmse=test_metrics["rmse"]
    )
    return predictions


@job
def movie_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 10,
    rank: int = 10,
    strength: float = 0.05,
) -> DataFrame:
    """Return the top `n` movies per user and top `n` users per movie, using exact search."""
    ratings = current_ratings(spark, data_dir)
    model = FactorModel.fit(
        ratings, *PAIR, "rating", rank=rank, maxIter=5, regParam=strength
    )
    factors = {"user": model.users.table, "movie": model.items.table}

    def recommend(entity_types: tuple[str, str]) -> DataFrame:
        query_type, candidate_type = entity_types
        return (
            top_k_matches(factors[query_type], factors[candidate_type], rank, n)
            .withColumnsRenamed(
                {"id": f"{query_type}_id", "match": f"{candidate_type}_id"}
            )
            .select(F.lit(query_type).alias("list_for"), *PAIR, "place", "score")
        )

    user_recs, movie_recs = map_concurrently(
        spark, recommend, [("user", "movie"), ("movie", "user")]
    )
    return user_recs.union(movie_recs)
