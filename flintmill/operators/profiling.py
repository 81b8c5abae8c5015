"""Column profiling and key validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flintmill.functions.columns import ColumnOrName, as_column, all_not_null, record
from flintmill.functions.numbers import finite_or_null, null_to_zero, whole_number
from flintmill.functions.statistics import has_multiple_values
from flintmill.functions.text import sql_name
from flintmill.operators.quantiles import cumulative_counts, interpolated_quantile


def cell_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts for numeric columns by `column_name` and `value`, in one pass.

    String columns are parsed as integers. Null and invalid values are counted as `n_null` and
    `n_bad` on a row with a null `value`. Every column has such a row, even if the table is empty.
    """

    def build_value_struct(name: str) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        numeric_value = (
            whole_number(name)
            if is_string
            else finite_or_null(F.col(name).cast("double"))
        )
        return record(
            column_name=F.lit(name),
            value=numeric_value.cast("double"),
            gap=F.isnull(name),
        )

    counts_df = (
        df.select(F.inline(F.array(*map(build_value_struct, columns))))
        .groupBy("column_name", "value")
        .agg(
            F.count("value").alias("n"),
            F.count_if("gap").alias("n_null"),
            F.count_if(F.isnull("value") & ~F.col("gap")).alias("n_bad"),
        )
    )
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("n")
    )
    return counts_df.unionByName(placeholders_df, allowMissingColumns=True)


def describe_cells(counts_df: DataFrame) -> DataFrame:
    """Compute per-column summary statistics from the output of `cell_counts`.

    Includes null, invalid and distinct counts, exact quartiles and moments.
    """
    value, n = F.col("value"), F.col("n")
    cumulative_df = (
        cumulative_counts(counts_df, "value", ["column_name"])
        .totals(total=F.sum(value * n))
        .derive(mean=F.try_divide("total", "n_total"))
        .rows()
    )

    def sum_deviations(power: int) -> Column:
        return F.sum(F.pow(value - F.col("mean"), power) * n)

    def compute_standardized_moment(power: int) -> Column:
        variance = sum_deviations(2) / F.sum(n)
        moment = F.try_divide(
            sum_deviations(power) / F.sum(n), F.pow(variance, power / 2)
        )
        return F.when(has_multiple_values(value), moment)

    sum_of_squares = F.when(has_multiple_values(value), sum_deviations(2)).otherwise(
        0.0
    )
    return cumulative_df.groupBy("column_name").agg(
        null_to_zero(F.sum("n_null")).alias("n_null"),
        null_to_zero(F.sum("n_bad")).alias("n_bad"),
        F.sum(n).alias("n_values"),
        F.count(value).alias("n_distinct"),
        F.max("mean").alias("mean"),
        F.when(F.sum(n) > 1, F.sqrt(sum_of_squares / (F.sum(n) - 1))).alias("stddev"),
        F.min(value).alias("min_value"),
        interpolated_quantile("value", 0.25).alias("q1"),
        interpolated_quantile("value", 0.5).alias("median"),
        interpolated_quantile("value", 0.75).alias("q3"),
        F.max(value).alias("max_value"),
        compute_standardized_moment(3).alias("skewness"),
        (compute_standardized_moment(4) - 3).alias("kurtosis"),
    )


def describe_gaps(df: DataFrame) -> DataFrame:
    """Return `column_name`, `data_type`, `n_rows` and `n_null` for every column, in one pass."""
    column_stats = (
        record(
            column_name=F.lit(name),
            data_type=F.lit(data_type),
            n_rows=F.count("*"),
            n_null=F.count_if(F.isnull(sql_name(name))),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def heavy_hitters(
    df: DataFrame, fields: Mapping[str, ColumnOrName], k: int
) -> DataFrame:
    """Return exact counts, per `field`, for each `item` that occurs in more than 1/`k` of rows."""
    items = [
        record(field=F.lit(name), item=as_column(value).cast("string"))
        for name, value in fields.items()
    ]
    return (
        df.select(F.inline(F.array(*items)))
        .filter(F.col("item").isNotNull())
        .groupBy("field", "item")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") * k > df.agg(F.count("*")).scalar())
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys and their row counts (`n_rows`), treating nulls as equal."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("n_rows")).filter(F.col("n_rows") > 1)
    )


def orphan_keys(
    fact_df: DataFrame, dimension_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return non-null keys in `fact_df` that are missing from `dimension_df`, with `n_rows`."""
    key_counts_df = (
        fact_df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
    )
    return key_counts_df.join(dimension_df, list(keys), "left_anti")


def require_unique(df: DataFrame, keys: Sequence[str], dataset_name: str) -> None:
    """Raise `ValueError` with an example duplicate key if `keys` are not unique in `df`."""
    if duplicates := duplicate_keys(df, keys).take(1):
        raise ValueError(
            f"{dataset_name} has repeated keys, such as {duplicates[0].asDict()}"
        )
