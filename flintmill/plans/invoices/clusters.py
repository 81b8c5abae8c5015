"""K-means clustering of purchases."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.numbers import null_to_zero
from flintmill.functions.vectors import one_hot
from flintmill.ml.clustering import assign_to_clusters
from flintmill.ml.training import checkpoint_examples
from flintmill.operators.ranking import top_k
from flintmill.plans import job
from flintmill.plans.invoices.inputs import invoice_lines


@job
def purchase_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    test_from: str = "2011-07-01",
    seed: int = 1
) -> DataFrame:
    """Cluster invoice lines by price, quantity and weekday, using a time-based train/test split.

    Identical points are deduplicated and weighted by their count.
    """
    is_train = F.col("is_train")
    numeric_features = F.array(
        null_to_zero("unit_price").cast("double"),
        null_to_zero("quantity").cast("double"),
    )
    distinct_points = (
        invoice_lines(spark, data_dir)
        .filter(F.isnotnull("invoice_date"))
        .groupBy(
            (F.col("invoice_date") < F.lit(test_from).cast("timestamp_ntz")).alias(
                "is_train"
            ),
            F.weekday("invoice_date").alias("weekday"),
            "unit_price",
            "quantity",
        )
        .count()
        .select(
            is_train,
            "count",
            F.concat(numeric_features, one_hot("weekday", 7)).alias("point"),
        )
    )
    points, _ = checkpoint_examples(
        distinct_points.withColumn("features", array_to_vector("point")), is_train
    )
    model = KMeans(k=k, seed=seed, weightCol="count").fit(points.filter(is_train))

    n_lines = F.col("count")
    cost = F.col("count") * F.col("distance")
    clusters = (
        assign_to_clusters(points, [model], "point")
        .groupBy("cluster_no", "centre")
        .agg(
            null_to_zero(F.sum(F.when(is_train, n_lines))).alias("n_train"),
            null_to_zero(F.sum(F.when(~is_train, n_lines))).alias("n_test"),
            null_to_zero(F.sum(F.when(is_train, cost))).alias("train_cost"),
            null_to_zero(F.sum(F.when(~is_train, cost))).alias("test_cost"),
        )
    )
    # Renumber the clusters so their IDs stay contiguous when a cluster is empty.
    ranked = top_k(clusters, ["cluster_no"], k)
    return ranked.withColumn("cluster_no", F.col("place") - 1).drop("place")
