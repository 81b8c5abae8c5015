"""Evaluation metrics for departure delay as a predictor of arrival delay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import case_when
from flintmill.ml import metrics
from flintmill.plans import job
from flintmill.plans.flights.inputs import delay_pairs

# Inclusive upper bound of each delay band, in minutes. Longer delays fall into WORST_BAND.
DELAY_BANDS = {"on_time": 0, "minor": 15, "major": 60}
WORST_BAND = "severe"


@job
def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics per carrier, using departure delay to predict arrival delay."""
    flights = delay_pairs(spark, data_dir, "carrier")
    carrier_metrics = metrics.regression_metrics(
        flights, "arr_delay", "dep_delay", by=["carrier"]
    )
    return carrier_metrics.withColumnRenamed("n", "n_flights")


@job
def binary_score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision-recall curves, using departure delay as the late-arrival score."""
    return metrics.score_curves(
        delay_pairs(spark, data_dir), "dep_delay", F.col("arr_delay") > 0
    )


@job
def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of arrival (actual) and departure (predicted) delay bands."""

    def to_band(delay_col: str) -> Column:
        rules = (
            (F.col(delay_col) <= max_delay, name)
            for name, max_delay in DELAY_BANDS.items()
        )
        return case_when(rules, WORST_BAND)

    flights = delay_pairs(spark, data_dir)
    bands = [*DELAY_BANDS, WORST_BAND]
    matrix = metrics.confusion_matrix(
        flights, to_band("arr_delay"), to_band("dep_delay"), bands
    )
    return matrix.withColumnRenamed("n", "n_flights")
