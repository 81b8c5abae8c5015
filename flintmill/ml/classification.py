"""Classification helpers for string labels."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName, as_column, record
from flintmill.session import map_concurrently


def class_name(classes: Sequence[object], index: ColumnOrName) -> Column:
    """Map a predicted class index to its label."""
    return F.get(F.lit(list(classes)), as_column(index).cast("int"))


def class_index(classes: Sequence[object], label: ColumnOrName) -> Column:
    """Return the zero-based index of a label in `classes`, or -1 if it is not found."""
    return (F.array_position(F.lit(list(classes)), as_column(label)) - 1).cast("int")


def get_classes(df: DataFrame, label_col: str) -> list:
    """Collect the sorted distinct labels, assumed few because a model stores weights for each."""
    return df.agg(F.sort_array(F.collect_set(label_col))).first()[0]


def fit_one_vs_rest(
    df: DataFrame, label_col: str, estimator: LogisticRegression
) -> dict[str, LogisticRegressionModel]:
    """Fit a binary one-vs-rest model for each class concurrently."""
    classes = get_classes(df, label_col)

    def fit(positive_class: str) -> LogisticRegressionModel:
        is_positive = (F.col(label_col) == positive_class).cast("double")
        return estimator.copy().fit(df.withColumn(estimator.getLabelCol(), is_positive))

    return dict(zip(classes, map_concurrently(df.sparkSession, fit, classes)))


def most_confident_class(
    models: Mapping[str, LogisticRegressionModel], feature_cols: Sequence[str]
) -> Column:
    """Return the class whose model has the largest margin, as a single column expression."""

    def margin(model: LogisticRegressionModel) -> Column:
        weights = map(float, model.coefficients.toArray())
        terms = (
            F.col(name) * weight
            for name, weight in zip(feature_cols, weights, strict=True)
        )
        return reduce(operator.add, terms, F.lit(model.intercept))

    scores = (
        record(margin=margin(model), name=F.lit(name)) for name, model in models.items()
    )
    return F.array_max(F.array(*scores))["name"]
