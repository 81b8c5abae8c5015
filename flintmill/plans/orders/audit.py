"""Integrity checks, row numbering and sampling for orders."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.numbers import cents, money_sum, null_to_zero, ntile_bucket
from flintmill.functions.randomness import poisson
from flintmill.operators import sampling
from flintmill.operators.ranking import zip_rows
from flintmill.plans import job
from flintmill.plans.orders.inputs import order_lines
from flintmill.sources.files import with_file_path, write_and_reopen, write_files
from flintmill.sources.tables import read_table
from flintmill.workspace import resolve_output_dir

ORDER_KEY = ("o_orderkey",)
STATUS_FRACTIONS = MappingProxyType({"F": 0.1, "O": 0.2, "P": 0.5})


@job
def order_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order key and failed integrity check.

    The checks cover duplicate lines, orphaned lines, orders without lines and mismatched totals.
    """
    line_stats = (
        order_lines(spark, data_dir)
        .groupBy("o_orderkey", "l_linenumber")
        .agg(F.count("*").alias("copies"), F.sum("amount").alias("amount"))
        .groupBy("o_orderkey")
        .agg(
            F.sum("copies").alias("n_lines"),
            F.max("copies").alias("most_copies"),
            money_sum("amount").alias("line_total"),
        )
    )
    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey",
        cents("o_totalprice").alias("stated_total"),
        F.lit(True).alias("is_listed"),
    )
    totals_match = F.abs(F.col("stated_total") - F.col("line_total")) * 100 <= 1
    violations = {
        "repeated_line": F.col("most_copies") > 1,
        "orphan_lines": F.isnull("is_listed"),
        "no_lines": F.isnull("n_lines"),
        "wrong_total": F.col("is_listed")
        & F.isnotnull("n_lines")
        & ~totals_match.eqNullSafe(True),
    }
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in violations.items())
    )
    return (
        orders.join(line_stats, "o_orderkey", "full")
        .select(
            F.explode(failed_checks).alias("check_name"),
            F.col("o_orderkey").alias("order_key"),
            null_to_zero("n_lines").alias("n_lines"),
            null_to_zero("line_total").alias("line_total"),
        )
        .filter(F.col("check_name").isNotNull())
    )


@job
def orders_sorted_numbering(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Assign row numbers and quartiles to orders by descending price.

    Each order is paired with the order at the same position when sorted by date. The result is
    written as sorted files with disjoint position ranges, with a manifest in `files`.
    """
    orders = read_table(spark, data_dir, "orders")
    paired = zip_rows(
        orders.select("o_orderkey", "o_totalprice"),
        [F.desc_nulls_last("o_totalprice"), "o_orderkey"],
        orders.select(F.col("o_orderkey").alias("paired_orderkey"), "o_orderdate"),
        [F.asc_nulls_last("o_orderdate"), "paired_orderkey"],
        left_size="n_orders",
    )
    numbered = paired.select(
        "o_orderkey",
        F.col("position").alias("price_position"),
        ntile_bucket("position", "n_orders", 4).alias("quartile"),
        "paired_orderkey",
    )
    base_dir = resolve_output_dir(spark, "sorted-orders", output_dir)
    saved_orders = write_and_reopen(
        numbered.orderBy("price_position"), f"{base_dir}/orders"
    )
    manifest = (
        with_file_path(saved_orders)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("price_position").alias("first_position"),
            F.max("price_position").alias("last_position"),
        )
    )
    write_files(manifest, f"{base_dir}/files", "json")
    return saved_orders


@job
def orders_sample_and_split(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.5,
    exact_size: int = 1000,
    test_share: float = 0.25,
    seed: int = 5,
) -> DataFrame:
    """Assign orders to Bernoulli, Poisson and fixed-size samples and a train/test split.

    The four assignments are independent and deterministic for a given `seed`.
    """
    orders = read_table(spark, data_dir, "orders").select(*ORDER_KEY)
    split_weights = {"test": test_share, "train": 1 - test_share}
    flagged = sampling.mark_exact_sample(
        orders, ORDER_KEY, exact_size, seed, "in_exact_sample"
    )
    return flagged.select(
        *ORDER_KEY,
        sampling.in_sample(ORDER_KEY, fraction, seed).alias("in_sample"),
        poisson(fraction, seed, "with replacement", *ORDER_KEY).alias("draws"),
        "in_exact_sample",
        sampling.split_name(ORDER_KEY, split_weights, seed).alias("split_name"),
    )


@job
def orders_stratified_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    fractions: Mapping[str, float] = STATUS_FRACTIONS,
    seed: int = 6,
) -> DataFrame:
    """Flag each order's membership in approximate and exact samples stratified by status."""
    status_col = "o_orderstatus"
    fraction = sampling.stratum_fraction(status_col, fractions)
    orders = read_table(spark, data_dir, "orders").select(
        *ORDER_KEY,
        status_col,
        sampling.in_sample(ORDER_KEY, fraction, seed).alias("in_sample"),
    )
    return sampling.mark_exact_stratified_sample(
        orders, ORDER_KEY, status_col, fractions, seed, "in_exact_sample"
    )
