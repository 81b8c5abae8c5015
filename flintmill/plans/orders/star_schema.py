"""Build a sales star schema and generate synthetic fact tables of any size for testing."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.dates import date_key
from flintmill.functions.numbers import money_sum
from flintmill.functions.randomness import uniform, uniform_int
from flintmill.plans import job
from flintmill.plans.orders.inputs import order_lines
from flintmill.session import map_concurrently
from flintmill.sources.files import (
    read_files,
    write_and_reopen,
    write_files,
    write_partitioned,
)
from flintmill.sources.tables import read_table
from flintmill.workspace import resolve_output_dir

_PERIOD = ("sale_year", "sale_month")
_GENERATED_ROWS_PER_TASK = 20_000_000


def date_dimension(
    spark: SparkSession, start_date: datetime.date, n_days: int
) -> DataFrame:
    """Build a date dimension of consecutive days, keyed by a numeric yyyymmdd `date_id`."""
    sale_date = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    return spark.range(n_days).select(
        date_key(sale_date).alias("date_id"),
        sale_date.alias("sale_date"),
        (F.weekday(sale_date) + 1).alias("iso_weekday"),
        F.year(sale_date).alias("sale_year"),
        F.month(sale_date).alias("sale_month"),
    )


def _stores(spark: SparkSession, data_dir: str) -> DataFrame:
    nations = read_table(spark, data_dir, "nation").join(
        read_table(spark, data_dir, "region"),
        F.col("n_regionkey") == F.col("r_regionkey"),
    )
    return (
        read_table(spark, data_dir, "supplier")
        .join(nations, F.col("s_nationkey") == F.col("n_nationkey"))
        .withColumnsRenamed({"s_suppkey": "store_id", "r_regionkey": "region_id"})
        .select("store_id", "s_name", "n_name", "region_id", "r_name")
    )


def _sales_facts(lines: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    ship_date = F.col("l_shipdate").cast("date")
    return (
        lines.filter(F.col("l_shipdate").isNotNull())
        .select(
            F.col("o_orderkey").alias("order_id"),
            F.col("l_partkey").alias("product_id"),
            F.col("l_suppkey").alias("store_id"),
            date_key(ship_date).alias("date_id"),
            "amount",
            F.year(ship_date).alias("sale_year"),
            F.month(ship_date).alias("sale_month"),
        )
        .join(products, "product_id", "left_semi")
        .join(stores.select("store_id", "region_id"), "store_id")
    )


def _build_date_dimension(facts: DataFrame) -> DataFrame:
    bounds = facts.agg(F.min("date_id"), F.max("date_id")).first()
    if bounds[0] is None:
        return date_dimension(facts.sparkSession, datetime.date.today(), n_days=0)
    start, end = (
        datetime.date(key // 10_000, key // 100 % 100, key % 100) for key in bounds
    )
    return date_dimension(facts.sparkSession, start, (end - start).days + 1)


@job
def star_warehouse_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the date, store and product dimensions and a partitioned sales fact table.

    Return line counts and revenue by year, month, weekday, region and product type.
    """
    base_dir = resolve_output_dir(spark, "star-schema", output_dir)
    catalog = read_table(spark, data_dir, "part").withColumnRenamed(
        "p_partkey", "product_id"
    )
    writers = [
        partial(write_and_reopen, _stores(spark, data_dir), f"{base_dir}/dim_store"),
        partial(write_and_reopen, catalog, f"{base_dir}/dim_product"),
    ]
    dim_store, dim_product = map_concurrently(spark, lambda write: write(), writers)
    facts = write_partitioned(
        _sales_facts(order_lines(spark, data_dir), dim_store, dim_product),
        f"{base_dir}/fact_sales",
        ["region_id", *_PERIOD],
    )
    dim_date = write_partitioned(
        _build_date_dimension(facts), f"{base_dir}/dim_date", _PERIOD
    )

    # Pre-aggregate by day so high-volume dates don't skew the join to the date dimension.
    return (
        facts.join(dim_product, "product_id")
        .join(dim_store.select("store_id", "r_name"), "store_id")
        .groupBy("date_id", "r_name", "p_type")
        .agg(F.count("*").alias("n_lines"), F.sum("amount").alias("amount"))
        .join(dim_date, "date_id")
        .groupBy(*_PERIOD, "iso_weekday", "r_name", "p_type")
        .agg(F.sum("n_lines").alias("n_lines"), money_sum("amount").alias("revenue"))
    )


@job
def star_fact_build(
    spark: SparkSession,
    data_dir: str,
    *,
    n_rows: int | None = None,
    n_products: int = 100_000,
    n_stores: int = 10_000,
    n_customers: int = 1_000_000,
    n_regions: int = 5,
    n_days: int = 1_500,
    seed: int = 42,
    output_dir: str | None = None,
) -> DataFrame:
    """Generate sales facts with round-robin keys and seeded measures to test layouts and joins.

    `n_rows` defaults to the row count of `lineitem`. Each task generates and writes its own rows,
    so no shuffle is needed.
    """
    if n_rows is None:
        n_rows = read_table(spark, data_dir, "lineitem").count()
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // _GENERATED_ROWS_PER_TASK
    )
    row_id = F.col("id")
    sale_date = F.date_add(
        F.lit(datetime.date(2019, 1, 1)), uniform_int(n_days, seed, "day", row_id)
    )
    facts = spark.range(n_rows, numPartitions=n_partitions).select(
        row_id.alias("transaction_id"),
        (row_id % n_products).alias("product_id"),
        (row_id % n_stores).alias("store_id"),
        (row_id % n_customers).alias("customer_id"),
        (row_id % n_regions).cast("int").alias("region_no"),
        date_key(sale_date).alias("date_id"),
        uniform_int(10, seed, "quantity", row_id).alias("quantity"),
        (uniform(seed, "amount", row_id) * 500).alias("sales_amount"),
    )
    path = resolve_output_dir(spark, "generated-facts", output_dir) + "/fact_sales"
    write_files(facts, path, partition_by=["region_no"])
    return read_files(spark, path, schema=facts.schema).select(facts.columns)
