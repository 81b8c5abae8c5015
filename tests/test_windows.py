"""Tests that window, ranking and quantile results are independent of partitioning."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from flintmill.operators.quantiles import exact_quantiles, histogram
from flintmill.operators.ranking import number_rows, zip_rows
from flintmill.operators.windows import OrderedGroups
from tests.support import assert_same_rows


def test_split_groups_match_native_window_functions(spark, as_if_large):
    df = spark.range(300, numPartitions=3).select(
        "id",
        F.when(F.col("id") % 3 > 0, F.col("id") % 2 * (F.col("id") % 9)).alias("key"),
        F.when((F.col("id") > 150) & (F.col("id") % 4 > 0), F.hash("id") % 50).alias(
            "value"
        ),
    )
    groups = OrderedGroups.of(df, ["key"], ["id"])
    block_counts = dict(
        groups.blocked.groupBy("key").agg(F.count_distinct("_block")).collect()
    )
    assert set(block_counts) == {None, 0} and min(block_counts.values()) > 1

    window_spec = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "*",
        F.row_number().over(window_spec),
        F.sum("value").over(window_spec),
        F.min("value").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
        F.lag("value", 12).over(window_spec),
    )
    result = (
        groups.number("position")
        .running(total=("sum", "value"))
        .running(inclusive=False, least=("min", "value"))
        .nearby(12, 0, lambda window: {"earlier": F.lag("value", 12).over(window)})
    )
    assert_same_rows(result.rows(), expected_df)


def test_duplicates_get_consecutive_row_numbers(spark, as_if_large):
    duplicates_df = spark.range(40, numPartitions=4).select(F.lit("same").alias("text"))
    assert_same_rows(
        number_rows(duplicates_df, ["text"]), [("same", n) for n in range(1, 41)]
    )


def test_zip_rows_pads_shorter_side_with_nulls(spark):
    zipped_df = zip_rows(
        spark.range(3),
        [F.desc("id")],
        spark.range(2).toDF("other"),
        ["other"],
        pad=True,
    )
    assert_same_rows(zipped_df, [(1, 2, 0), (2, 1, 1), (3, 0, None)])


def test_quantile_at_integer_rank_returns_exact_value(spark):
    assert exact_quantiles(spark.range(101), "id", {"p29": 0.29, "top": 1}).first() == (
        29,
        100,
    )


def test_histogram_of_constant_column_has_one_bin(spark):
    assert_same_rows(
        histogram(spark.range(3).select(F.lit(2.5).alias("x")), "x", 4),
        [(0, 2.5, 2.5, 3)],
    )
