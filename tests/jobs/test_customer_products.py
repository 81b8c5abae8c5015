"""Test top products per customer, which needs one shuffle by customer except for hot keys."""

import math
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from flintmill.operators.skew import apply_partitioned_by_key
from flintmill.plans import equivalent_sql
from flintmill.plans.orders.revenue import top_customer_products
from flintmill.sources.files import write_files
from flintmill.sources.literals import from_records
from flintmill.sources.tables import table_path
from tests.job_runs import parametrize_jobs
from tests.support import assert_same_rows, get_physical_plan

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


def test_aggregation_ranking_and_name_join_share_one_shuffle(spark, data_dirs):
    plan = get_physical_plan(top_customer_products(spark, data_dirs["typical"]))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    # One shuffle for the line items and one for the customer names.
    assert shuffle_keys == ["c_custkey", "c_custkey"]


@parametrize_jobs("top_customer_products", also_large=True)
def test_ranking_matches_sql_with_hot_keys(outcome):
    assert outcome.rows
    assert_same_rows(outcome.rows, outcome.sql(equivalent_sql(top_customer_products)))


@parametrize_jobs("top_customer_products", "empty")
def test_empty_input_returns_no_rows(outcome):
    assert outcome.rows == []


def test_handles_nulls_duplicates_and_unmatched_keys(spark, tmp_path, at_any_size):
    tables = {
        "customer": [
            "c_custkey long, c_name string",
            (1, "a"),
            (2, None),
            (2, None),
            (3, "c"),
        ],
        "part": [
            "p_partkey long, p_name string",
            *enumerate(["x", "x", "y", None, "z"], 1),
        ],
        "orders": [
            "o_orderkey long, o_custkey long, o_orderdate date",
            *((order_key, order_key, JANUARY) for order_key in (1, 2, 3, 4)),
            *[(5, 1, MARCH), (5, 1, MARCH), (6, None, MARCH), (7, 3, None)],
        ],
        "lineitem": [
            "l_orderkey long, l_partkey long, l_extendedprice double",
            *[
                (1, 1, 2),
                (1, 2, 3),
                (1, 3, 5),
                (1, 4, 5),
                (1, 5, 4),
                (1, 99, 10_000),
                (5, 5, 1),
            ],
            *[(2, 1, math.nan), (2, 1, None), (2, None, 10_000), (3, 1, 9_999.99)],
            *((order_key, 1, 10_000) for order_key in (4, 6, 7, 99, None)),
        ],
    }
    for name, (schema, *rows) in tables.items():
        write_files(from_records(spark, rows, schema), table_path(tmp_path, name))
    tied_rows = [
        (1, JANUARY, rank, "a", name, 5)
        for rank, name in enumerate(["x", "y", None], 1)
    ]
    duplicate_rows = 2 * [(2, JANUARY, 1, None, "x", 0)]
    expected = [*tied_rows, (1, MARCH, 1, "a", "z", 2), *duplicate_rows]
    assert_same_rows(top_customer_products(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("hot_key", [-1, None])
def test_only_hot_keys_span_multiple_partitions(spark, as_if_large, hot_key):
    key = F.when(F.col("id") % 5 == 0, hot_key).otherwise(F.col("id") % 101)
    df = spark.range(1_000, numPartitions=4).select(key.alias("key"))
    counts_df = df.groupBy("key").agg(F.count("*").alias("n_rows"))
    partitioned_df = apply_partitioned_by_key(
        df,
        ["key"],
        counts_df,
        lambda subset_df: subset_df.withColumn("task", F.spark_partition_id()),
    )
    actual_df = partitioned_df.groupBy("key").agg(
        F.count("*"), F.count_distinct("task")
    )
    assert_same_rows(
        actual_df,
        [(*row, 4 if row.key == hot_key else 1) for row in counts_df.collect()],
    )
