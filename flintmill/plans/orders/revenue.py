"""Revenue reports by day, product and customer."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import case_when, all_not_null
from flintmill.functions.dates import month_label, month_start
from flintmill.functions.numbers import money_sum, null_to_zero
from flintmill.operators.joins import with_group_totals
from flintmill.operators.ranking import top_k_per_group
from flintmill.operators.skew import apply_partitioned_by_key
from flintmill.plans import job
from flintmill.plans.orders.inputs import (
    finished_orders,
    is_finished,
    order_amounts,
    order_lines,
)
from flintmill.sources.catalog import Database
from flintmill.sources.files import delimited_options, write_files
from flintmill.sources.tables import read_table
from flintmill.workspace import resolve_output_dir, materialize


@job
def top_products_per_day(
    spark: SparkSession, data_dir: str, *, ranks: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Return each day's top products by revenue; tied products share a rank.

    Daily revenue for all products is saved to the `daily_product_revenue` table.
    """
    revenue = (
        order_lines(spark, data_dir)
        .join(finished_orders(spark, data_dir), "o_orderkey")
        .groupBy("order_date", F.col("l_partkey").alias("product_id"))
        .agg(money_sum("amount").alias("revenue"))
    )
    database = Database.at(
        spark, resolve_output_dir(spark, "daily-revenue", output_dir)
    )
    saved_revenue = database.save(revenue, "daily_product_revenue")
    return top_k_per_group(
        saved_revenue,
        ["order_date"],
        [F.desc("revenue")],
        ranks,
        "revenue_rank",
        keep_ties=True,
    )


@job
def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up finished order counts and revenue by day, month and year, with a grand total."""
    # Pre-aggregate by order so that a sum can replace a distinct count at all four grains.
    daily_totals = (
        order_amounts(spark, data_dir)
        .join(finished_orders(spark, data_dir), "o_orderkey")
        .groupBy("order_date")
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
        .withColumns(
            {
                "order_year": F.year("order_date"),
                "order_month": month_label("order_date"),
            }
        )
    )
    grain_cols = {"year": "order_year", "month": "order_month", "day": "order_date"}
    grain_cases = [
        (F.isnotnull(column), name) for name, column in reversed(grain_cols.items())
    ]
    return (
        daily_totals.rollup(*grain_cols.values())
        .agg(F.sum("orders").alias("order_count"), money_sum("amount").alias("revenue"))
        .filter(F.col("order_count") > 0)
        .select(case_when(grain_cases, "all").alias("grain"), "*")
    )


@job
def top_customer_products(
    spark: SparkSession, data_dir: str, *, ranks: int = 3, min_revenue: int = 10_000
) -> DataFrame:
    """Return the top product names by revenue for each customer and month.

    Only customers whose total spend is at least `min_revenue` are included.
    """
    valid_orders = read_table(spark, data_dir, "orders").filter(
        all_not_null("o_custkey", "o_orderdate")
    )
    orders = valid_orders.select(
        "o_orderkey",
        F.col("o_custkey").alias("c_custkey"),
        month_start("o_orderdate").alias("order_month"),
    )
    products = read_table(spark, data_dir, "part")
    sales = materialize(
        order_lines(spark, data_dir)
        .join(orders, "o_orderkey")
        .select("c_custkey", "order_month", "l_partkey", "amount")
    )
    # Each order's lines are still co-located, so this shuffles at most about one row per order.
    customer_totals = materialize(
        sales.groupBy("c_custkey").agg(
            F.sum("amount").alias("total"), F.count("*").alias("n_rows")
        )
    )
    eligible_customers = materialize(
        customer_totals.filter(F.col("total") >= min_revenue)
        .join(read_table(spark, data_dir, "customer"), "c_custkey")
        .select("c_custkey", "c_name")
    )

    def get_top_products(lines: DataFrame) -> DataFrame:
        group_cols = ["c_custkey", "order_month"]
        revenue = lines.groupBy(*group_cols, "p_name").agg(
            money_sum("amount").alias("revenue")
        )
        order_by = [F.desc("revenue"), F.asc_nulls_last("p_name")]
        top_products = top_k_per_group(
            revenue, group_cols, order_by, ranks, "revenue_rank"
        )
        # Each task needs only its own customers' names, and a shuffle hash join avoids a sort.
        return top_products.join(
            eligible_customers.hint("shuffle_hash"), "c_custkey"
        ).select(
            "c_custkey", "order_month", "revenue_rank", "c_name", "p_name", "revenue"
        )

    # Lines with no matching product count towards customer totals but are excluded from ranking.
    matched_sales = sales.join(products, F.col("l_partkey") == F.col("p_partkey"))
    return apply_partitioned_by_key(
        matched_sales, ["c_custkey"], customer_totals, get_top_products
    )


@job
def customer_month_activity(
    spark: SparkSession, data_dir: str, *, year: int = 1998, month: int = 1
) -> DataFrame:
    """Return each customer's order count and revenue from finished orders for one month.

    Customers with no orders that month are included and flagged as dormant.
    """
    start = datetime.date(year, month, 1)
    end = datetime.date(year + month // 12, month % 12 + 1, 1)
    orders = (
        read_table(spark, data_dir, "orders")
        .filter((F.col("o_orderdate") >= start) & (F.col("o_orderdate") < end))
        .withColumnRenamed("o_custkey", "c_custkey")
    )
    order_counts = orders.groupBy("c_custkey").agg(F.count("*").alias("n_orders"))
    revenue = (
        order_lines(spark, data_dir)
        .join(orders.filter(is_finished()), "o_orderkey")
        .groupBy("c_custkey")
        .agg(money_sum("amount").alias("revenue"))
    )
    return (
        read_table(spark, data_dir, "customer")
        .join(order_counts, "c_custkey", "left")
        .join(revenue, "c_custkey", "left")
        .select(
            "c_custkey",
            "c_name",
            null_to_zero("n_orders").alias("n_orders"),
            null_to_zero("revenue").alias("revenue"),
            F.isnull("n_orders").alias("is_dormant"),
        )
    )


@job
def product_sales_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each product's sales totals with its category's product count and revenue.

    Unsold products are included. The result is also written as delimited text sorted by product
    name.
    """
    sales = (
        order_lines(spark, data_dir)
        .groupBy(F.col("l_partkey").alias("p_partkey"))
        .agg(F.count("*").alias("n_lines"), money_sum("amount").alias("revenue"))
    )
    products = materialize(
        read_table(spark, data_dir, "part")
        .join(sales, "p_partkey", "left")
        .select(
            "p_partkey",
            "p_name",
            "p_type",
            null_to_zero("n_lines").alias("n_lines"),
            null_to_zero("revenue").alias("revenue"),
            F.isnull("n_lines").alias("is_unsold"),
        )
    )
    totals = with_group_totals(
        products,
        ["p_type"],
        category_products=F.count("*"),
        category_revenue=money_sum("revenue"),
    )
    path = resolve_output_dir(spark, "product-sales", output_dir) + "/totals"
    write_files(
        totals.orderBy("p_name", "p_partkey"), path, "csv", **delimited_options("#")
    )
    return totals
