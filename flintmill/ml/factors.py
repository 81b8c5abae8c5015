"""User and item latent factors, learned by alternating least squares (ALS)."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flintmill.ml.training import SEED
from flintmill.operators.joins import Lookup, join_lookup
from flintmill.operators.ranking import number_rows
from flintmill.session import ROWS_PER_BLOCK, shuffle_partitions
from flintmill.workspace import materialize_with_metrics

_INT_MAX = 2**31 - 1


@dataclass(frozen=True)
class FactorModel:
    """User and item factors (`id`, `features`), materialized to survive executor loss."""

    users: Lookup
    items: Lookup
    rank: int

    @classmethod
    def fit(
        cls, ratings: DataFrame, user: str, item: str, rating: str, **params: object
    ) -> Self:
        """Fit factors from one rating per user-item pair, passing `params` to Spark's ALS.

        ALS only supports 32-bit ids, so wider ones are mapped to surrogate ids and restored
        after fitting.
        """
        fits_int = {
            c: F.bool_and(F.col(c).between(-_INT_MAX, _INT_MAX)) for c in (user, item)
        }
        train_df, metrics = materialize_with_metrics(
            ratings.select(user, item, rating), n_ratings=F.count("*"), **fits_int
        )
        if metrics["n_ratings"] == 0:
            raise ValueError("there are no ratings to fit a model on")
        id_mappings = {
            column: number_rows(train_df.select(column).distinct(), [column], "number")
            for column in (user, item)
            if not metrics[column]
        }
        for column, id_mapping in id_mappings.items():
            train_df = join_lookup(train_df, id_mapping, [column]).drop(column)
            train_df = train_df.withColumnRenamed("number", column)

        spark = ratings.sparkSession
        n_blocks = math.ceil(metrics["n_ratings"] / ROWS_PER_BLOCK.get(spark))
        estimator = ALS(
            userCol=user, itemCol=item, ratingCol=rating, seed=SEED, **params
        )
        model = estimator.setNumBlocks(min(n_blocks, shuffle_partitions(spark))).fit(
            train_df
        )

        def persist(factors: DataFrame, column: str) -> Lookup:
            if column in id_mappings:
                factors = factors.toDF("number", "features").join(
                    id_mappings[column], "number"
                )
                factors = factors.select(F.col(column).alias("id"), "features")
            return Lookup(factors.withColumn("id", F.col("id").cast("long")))

        return cls(
            persist(model.userFactors, user),
            persist(model.itemFactors, item),
            model.rank,
        )

    def predict(self, pairs: DataFrame, user: str, item: str) -> DataFrame:
        """Add a `prediction` column, which is null for users or items not seen in training."""
        joined = pairs
        for factors, join_key, alias in (
            (self.users, user, "_user"),
            (self.items, item, "_item"),
        ):
            renames = {"id": join_key, "features": alias}
            joined = factors.join(joined, [join_key], renamed=renames, keys_from=pairs)
        terms = (
            F.col("_user")[i].cast("double") * F.col("_item")[i]
            for i in range(self.rank)
        )
        return joined.select(*pairs.columns, sum(terms).alias("prediction"))
