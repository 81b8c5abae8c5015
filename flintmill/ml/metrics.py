"""Exact evaluation metrics, computed as aggregates over scored rows."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName, as_column, record
from flintmill.functions.numbers import null_to_zero
from flintmill.functions.statistics import has_multiple_values
from flintmill.operators.ranking import top_k_per_group
from flintmill.operators.windows import OrderedGroups
from flintmill.workspace import materialize_with_metrics


def accuracy(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return F.avg((as_column(actual) == as_column(predicted)).cast("int"))


def regression_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `mse`, `rmse`, `mae`, `r2` and `explained_variance` for each group.

    Rows with a missing label or prediction are ignored.
    """
    error = F.col(prediction).cast("double") - F.col(label)
    mse = F.avg(error * error)
    return (
        df.dropna(subset=[label, prediction])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.when(
                has_multiple_values(label), 1 - F.try_divide(mse, F.var_pop(label))
            ).alias("r2"),
            (F.var_pop(prediction) + F.pow(F.avg(error), 2)).alias(
                "explained_variance"
            ),
        )
    )


def score_curves(df: DataFrame, score: str, is_positive: Column) -> DataFrame:
    """Compute ROC and precision-recall curves: one row per `threshold`, each with both AUCs."""
    counts_by_score = df.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(is_positive).alias("hits"), F.count_if(~is_positive).alias("misses")
    )
    tp, fp, n_pos, n_neg = (F.col(name) for name in ("tp", "fp", "hits", "misses"))
    precision = tp / (tp + fp)
    previous_precision = F.coalesce(
        F.try_divide(tp - n_pos, tp - n_pos + fp - n_neg), precision
    )
    return (
        OrderedGroups.of_derived(counts_by_score, [], [F.desc("threshold")])
        .running(tp=("sum", n_pos), fp=("sum", n_neg))
        .totals(
            positives=F.sum(n_pos),
            negatives=F.sum(n_neg),
            roc=F.sum(n_neg * (tp - n_pos / 2)),
            pr=F.sum(n_pos * (precision + previous_precision) / 2),
        )
        .rows()
        .select(
            "threshold",
            tp,
            fp,
            precision.alias("precision"),
            F.try_divide(tp, "positives").alias("recall"),
            F.try_divide(fp, "negatives").alias("fpr"),
            F.try_divide(F.try_divide("roc", "positives"), "negatives").alias(
                "auc_roc"
            ),
            F.try_divide("pr", "positives").alias("auc_pr"),
        )
    )


def confusion_matrix(
    df: DataFrame, actual: ColumnOrName, predicted: ColumnOrName, classes: Sequence[str]
) -> DataFrame:
    """Return the count `n` for every pair of `actual` and `predicted` classes.

    Each row also has the actual class's precision, recall and F1, and the overall accuracy.
    Metrics with a zero denominator are 0.
    """
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.inline(
            F.array(
                *(record(a=F.lit(a), p=F.lit(p)) for a, p in product(classes, classes))
            )
        ),
        F.lit(0),
    )
    counts = (
        df.select(actual, predicted, F.lit(1))
        .union(zero_counts)
        .toDF("actual", "predicted", "n")
        .groupBy("actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )
    correct = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")))
    cells, overall = materialize_with_metrics(
        counts, accuracy=F.try_divide(correct, F.sum("n"))
    )
    totals = cells.groupBy(F.col("predicted").alias("actual")).agg(
        F.sum("n").alias("n_called")
    )
    n_correct, n_actual = (
        total.over(Window.partitionBy("actual")) for total in (correct, F.sum("n"))
    )
    return cells.join(totals, "actual", "left").select(
        *cells.columns,
        null_to_zero(F.try_divide(n_correct, "n_called")).alias("precision"),
        null_to_zero(F.try_divide(n_correct, n_actual)).alias("recall"),
        null_to_zero(F.try_divide(2 * n_correct, F.col("n_called") + n_actual)).alias(
            "f1"
        ),
        F.lit(overall["accuracy"] or 0.0).alias("accuracy"),
    )


def ranking_metrics(
    df: DataFrame,
    user: str,
    order: Sequence[ColumnOrName],
    is_relevant: Column,
    list_length: int,
    k: int,
) -> DataFrame:
    """Compute `n_relevant`, `precision_at_k` and `average_precision` per user with a relevant item.

    A user's ranked list is their first `list_length` rows, sorted by `order`.
    """
    items = df.withColumn("relevant", is_relevant)
    cumulative_hits = F.row_number().over(Window.partitionBy(user).orderBy("place"))
    hit_stats = (
        top_k_per_group(items, [user], order, list_length)
        .filter("relevant")
        .withColumn("precision", cumulative_hits / F.col("place"))
        .groupBy(user)
        .agg(
            F.count_if(F.col("place") <= k).alias("early"),
            F.sum("precision").alias("precisions"),
        )
    )
    relevant_counts = (
        items.filter("relevant").groupBy(user).agg(F.count("*").alias("n_relevant"))
    )
    return relevant_counts.join(hit_stats, user, "left").select(
        user,
        "n_relevant",
        (null_to_zero("early") / k).alias("precision_at_k"),
        (null_to_zero("precisions") / F.col("n_relevant")).alias("average_precision"),
    )
