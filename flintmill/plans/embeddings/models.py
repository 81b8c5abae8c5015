"""Dimensionality reduction and classification jobs for embeddings."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.numbers import null_to_zero
from flintmill.ml.classification import class_index, class_name, get_classes
from flintmill.ml.metrics import accuracy
from flintmill.ml.training import held_out, save_and_reload, checkpoint_examples
from flintmill.operators.windows import OrderedGroups
from flintmill.plans import job
from flintmill.plans.embeddings.inputs import usable_embeddings
from flintmill.sources.reports import write_report
from flintmill.workspace import resolve_output_dir

_WORST_ERRORS_REPORTED = 10


def _as_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    features = array_to_vector("embedding").alias("features")
    return usable_embeddings(spark, data_dir).select("vec_id", "label", features)


@job
def principal_components(
    spark: SparkSession, data_dir: str, *, k: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload a PCA model, then project the embeddings onto its `k` components.

    Each component's sign is normalized so that its largest-magnitude loading is positive.
    """
    vectors = _as_vectors(spark, data_dir)
    pc_cols = [f"pc{n + 1}" for n in range(k)]
    if len(vectors.select("vec_id").take(2)) < 2:
        return vectors.select(
            "vec_id", *(F.lit(0.0).alias(name) for name in pc_cols)
        ).limit(0)
    fitted = PCA(k=k, inputCol="features", outputCol="projected").fit(vectors)
    model = save_and_reload(
        fitted, resolve_output_dir(spark, "projection", output_dir) + "/model"
    )
    signs = [float(np.sign(pc[np.abs(pc).argmax()])) for pc in model.pc.toArray().T]
    projected = vector_to_array("projected")
    return model.transform(vectors).select(
        "vec_id",
        *((projected[n] * signs[n]).alias(name) for n, name in enumerate(pc_cols)),
    )


@job
def embedding_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    strength: float = 0.05,
    l1_share: float = 0.3,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify embeddings with logistic regression and rank test rows by descending error."""
    labelled = _as_vectors(spark, data_dir).filter(F.isnotnull("label"))
    examples, _ = checkpoint_examples(
        labelled.withColumn("is_test", held_out(["vec_id"], 0.4)), ~F.col("is_test")
    )
    classes = get_classes(examples.filter("NOT is_test"), "label")
    examples = examples.withColumn("class", class_index(classes, "label"))
    estimator = LogisticRegression(
        labelCol="class",
        family="multinomial",
        regParam=strength,
        elasticNetParam=l1_share,
    )
    predictions = (
        estimator.fit(examples.filter("NOT is_test"))
        .transform(examples)
        .select(
            "vec_id",
            "label",
            "is_test",
            class_name(classes, "prediction").alias("predicted"),
            null_to_zero(F.get(vector_to_array("probability"), "class")).alias(
                "p_label"
            ),
        )
    )
    ordered_test = OrderedGroups.of_derived(
        predictions.filter("is_test"), [], ["p_label", "vec_id"]
    )
    ranked_test = ordered_test.number("error_rank").rows()
    worst_errors = ranked_test.orderBy("error_rank").take(_WORST_ERRORS_REPORTED)
    write_report(
        spark,
        resolve_output_dir(spark, "embedding-model", output_dir),
        test_accuracy=ranked_test.agg(accuracy("label", "predicted")).first()[0],
        worst_errors=[row.asDict() for row in worst_errors],
    )
    return ranked_test.unionByName(
        predictions.filter("NOT is_test"), allowMissingColumns=True
    )
