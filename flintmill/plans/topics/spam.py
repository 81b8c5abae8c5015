"""Spam classification for text messages."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    StopWordsRemover,
    VarianceThresholdSelector,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.text import lower_tokens
from flintmill.ml.classification import class_index, class_name, get_classes
from flintmill.ml.metrics import accuracy
from flintmill.ml.training import held_out, checkpoint_examples
from flintmill.plans import job
from flintmill.plans.topics.inputs import topic_lines
from flintmill.sources.line_formats import parse_messages
from flintmill.sources.reports import write_report
from flintmill.workspace import resolve_output_dir


@job
def spam_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    n_slots: int = 2**18,
    output_dir: str | None = None
) -> DataFrame:
    """Classify each message as ham or spam using naive Bayes on TF-IDF features and text length.

    Tokens are hashed into `n_slots` buckets, so there is no limit on vocabulary size.
    """
    is_labelled = F.col("label").isin("ham", "spam")
    messages = parse_messages(topic_lines(spark, data_dir, "messages")).select(
        "line_id",
        F.when(is_labelled, F.col("label")).alias("label"),
        F.length("text").alias("text_length"),
        (is_labelled & held_out(["line_id"], 0.3)).alias("is_test"),
        lower_tokens("text").alias("tokens"),
    )
    is_train = F.isnotnull("label") & ~F.col("is_test")
    df, _ = checkpoint_examples(messages, is_train)
    classes = get_classes(df.filter(is_train), "label")
    stages = [
        StopWordsRemover(inputCol="tokens", outputCol="words", caseSensitive=True),
        HashingTF(inputCol="words", outputCol="slots", numFeatures=n_slots),
        # Drop unused hash buckets, which would otherwise dominate through Laplace smoothing.
        VarianceThresholdSelector(featuresCol="slots", outputCol="counts"),
        IDF(inputCol="counts", outputCol="weights"),
        VectorAssembler(inputCols=["weights", "text_length"], outputCol="features"),
        NaiveBayes(labelCol="class"),
    ]
    train_df = df.filter(is_train).withColumn("class", class_index(classes, "label"))
    predictions = (
        Pipeline(stages=stages)
        .fit(train_df)
        .transform(df)
        .withColumn("predicted", class_name(classes, "prediction"))
        .select("line_id", "label", "text_length", "is_test", "predicted")
    )
    test_accuracy = (
        predictions.filter("is_test").agg(accuracy("label", "predicted")).first()[0]
    )
    write_report(
        spark,
        resolve_output_dir(spark, "spam-filter", output_dir),
        test_accuracy=test_accuracy,
    )
    return predictions
