"""Bounded-memory aggregations: sketches, exact quantiles and heavy hitters."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.operators.profiling import heavy_hitters
from flintmill.operators.quantiles import exact_quantiles
from flintmill.plans import job
from flintmill.plans.invoices.inputs import invoice_lines

# Use higher accuracy than requested, since merging sketches across tasks adds error.
_MERGE_MARGIN = 10


@job
def approx_distinct_products(
    spark: SparkSession, data_dir: str, *, relative_error: float = 0.1
) -> DataFrame:
    """Count lines per country and estimate distinct products and customers with HyperLogLog."""
    return (
        invoice_lines(spark, data_dir)
        .groupBy("country")
        .agg(
            F.count("*").alias("n_lines"),
            F.approx_count_distinct("stock_code", relative_error).alias(
                "approx_products"
            ),
            F.approx_count_distinct("customer_id", relative_error).alias(
                "approx_customers"
            ),
        )
    )


@job
def approx_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (25, 50, 75),
    rank_error: float = 0.05,
) -> DataFrame:
    """Estimate price quantiles per country, with a relative rank error of at most `rank_error`."""
    probs = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx(
        "unit_price", probs, math.ceil(_MERGE_MARGIN / rank_error)
    )
    return (
        invoice_lines(spark, data_dir)
        .filter(F.col("unit_price").isNotNull())
        .groupBy("country")
        .agg(F.count("*").alias("n_prices"), quantiles.alias("prices"))
        .select("*", F.posexplode(F.lit(list(percents))).alias("slot", "percent"))
        .select(
            "country",
            "percent",
            "n_prices",
            F.get("prices", "slot").alias("approx_price"),
        )
    )


@job
def exact_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact, interpolated quartiles and 90th percentile of prices per country."""
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p90": 0.9}
    return exact_quantiles(
        invoice_lines(spark, data_dir), "unit_price", probs, by=["country"]
    )


@job
def frequent_items(
    spark: SparkSession, data_dir: str, *, one_in: int = 100
) -> DataFrame:
    """Find values and composite keys in more than `1 / one_in` of lines, to help diagnose skew."""
    fields = {
        "stock_code": "stock_code",
        "quantity": "quantity",
        "customer_id": "customer_id",
        "country_product": F.concat("country", F.lit("|"), "stock_code"),
    }
    frequent_values = heavy_hitters(invoice_lines(spark, data_dir), fields, one_in)
    return frequent_values.withColumnRenamed("n_rows", "n_lines")
