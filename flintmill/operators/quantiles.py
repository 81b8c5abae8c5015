"""Exact quantiles, histograms and bins.

Spark's `percentile` collects a group's distinct values in one task. Here values are counted
first, and cumulative counts are computed over sorted blocks.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from flintmill.functions.columns import (
    ColumnOrName,
    as_column,
    case_when,
    alias_columns,
)
from flintmill.functions.numbers import floor_divide, null_to_zero
from flintmill.operators.windows import OrderedGroups
from flintmill.workspace import materialize_with_metrics

# Scales a median absolute deviation so that it is comparable to a standard deviation.
MAD_TO_Z_SCORE = 0.6745


def value_counts(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each non-null value per group, as `n`."""
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("n"))
    )


def cumulative_counts(
    counts: DataFrame, value_col: str, by: Sequence[str] = ()
) -> OrderedGroups:
    """Add the inclusive running count `n_through` and group total `n_total` to `value_counts`."""
    groups = OrderedGroups.of_derived(counts, by, [value_col])
    return groups.totals(n_total=F.sum("n")).running(n_through=("sum", "n"))


def _value_at(value_col: str, index: Column) -> Column:
    """Aggregate cumulative counts to get the value at a zero-based index in sort order."""
    return F.min(F.when(F.col("n_through") > index, F.col(value_col)))


def interpolated_quantile(value_col: str, prob: float) -> Column:
    """Aggregate cumulative counts to linearly interpolate the value at index `prob * (n - 1)`."""
    position = (F.col("n_total") - 1) * F.lit(round(Decimal(str(prob)), 15))
    lower = _value_at(value_col, F.floor(position)).cast("double")
    upper = _value_at(value_col, F.ceil(position)).cast("double")
    return lower + F.max(position % 1).cast("double") * (upper - lower)


def _quantiles(
    cumulative: DataFrame,
    value_col: str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    quantiles = {
        name: interpolated_quantile(value_col, prob) for name, prob in probs.items()
    }
    return cumulative.groupBy(*by).agg(*alias_columns(quantiles))


def exact_quantiles(
    df: DataFrame, value_col: str, probs: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute quantiles per group, with one column per entry of `probs`, e.g. `{"median": 0.5}`."""
    cumulative = cumulative_counts(
        value_counts(df, value_col, by), value_col, by
    ).rows()
    return _quantiles(cumulative, value_col, probs, by)


def with_outlier_scores(df: DataFrame, value_col: str, upper_share: float) -> DataFrame:
    """Add a robust `z_score`, and flag values above the `upper_share` quantile in `above_quantile`.

    The score is the distance from the median, scaled by the median absolute deviation (MAD).
    It is null if the MAD is 0.
    """
    counts = cumulative_counts(value_counts(df, value_col), value_col).rows()
    quantiles = _quantiles(
        counts, value_col, {"median": 0.5, "upper": upper_share}
    ).first()
    deviation = F.abs(F.col(value_col) - F.lit(quantiles["median"]).cast("double"))
    deviation_counts = counts.groupBy(deviation.alias("deviation")).agg(
        F.sum("n").alias("n")
    )
    deviation_counts = cumulative_counts(deviation_counts, "deviation").rows()
    mad = _quantiles(deviation_counts, "deviation", {"median": 0.5}).first()["median"]
    return df.withColumns(
        {
            "z_score": F.try_divide(
                MAD_TO_Z_SCORE * deviation, F.lit(mad).cast("double")
            ),
            "above_quantile": F.col(value_col)
            > F.lit(quantiles["upper"]).cast("double"),
        }
    )


def with_quantile_bucket(
    counts: DataFrame, value_col: str, n_buckets: int, output_col: str
) -> DataFrame:
    """Add a zero-based, equal-frequency bucket index to the output of `value_counts`.

    Duplicate bucket boundaries are merged, so there may be fewer than `n_buckets` buckets.
    """

    def count_splits(n_rows: Column) -> Column:
        return F.least(
            floor_divide(n_rows * n_buckets, F.col("n_total")), F.lit(n_buckets - 1)
        )

    is_split = count_splits(F.col("n_through")) > count_splits(
        F.col("n_through") - F.col("n")
    )
    buckets = (
        cumulative_counts(counts, value_col)
        .running(_bucket=("sum", is_split.cast("int")))
        .rows()
    )
    return buckets.select(
        *counts.columns, F.col("_bucket").cast("int").alias(output_col)
    )


def fixed_bucket(value: ColumnOrName, splits: Sequence[float]) -> Column:
    """Return the zero-based bucket index. Buckets are [low, high), except the last is closed."""
    value = as_column(value)
    branches = [
        ((value >= low) & (value < high), i)
        for i, (low, high) in enumerate(pairwise(splits))
    ]
    return case_when([*branches, (value == splits[-1], len(splits) - 2)])


def histogram(df: DataFrame, value_col: str, n_bins: int) -> DataFrame:
    """Count rows, as `n`, in equal-width bins from the minimum to the maximum, keeping empty bins."""
    counts, bounds = materialize_with_metrics(
        value_counts(df, value_col), low=F.min(value_col), high=F.max(value_col)
    )
    low = bounds["low"] or 0
    high = bounds["high"] or 0
    n_bins = n_bins if low < high else 1
    if isinstance(df.schema[value_col].dataType, IntegralType):
        raw_bin = floor_divide(
            (F.col(value_col).cast("long") - low) * n_bins, (high - low) or 1
        )
    else:
        raw_bin = F.floor((F.col(value_col) - low) * n_bins / ((high - low) or 1))
    binned = counts.select(
        F.least(raw_bin, F.lit(n_bins - 1)).cast("int").alias("bin_no"), "n"
    )

    def bin_edge(bin_no: Column) -> Column:
        return float(low) + bin_no * float(high - low) / n_bins

    all_bins = df.sparkSession.range(
        0 if bounds["low"] is None else n_bins, numPartitions=1
    )
    return (
        all_bins.select(F.col("id").cast("int").alias("bin_no"))
        .unionByName(binned, allowMissingColumns=True)
        .groupBy("bin_no")
        .agg(
            bin_edge(F.col("bin_no")).alias("lower_edge"),
            bin_edge(F.col("bin_no") + 1).alias("upper_edge"),
            null_to_zero(F.sum("n")).alias("n"),
        )
    )
