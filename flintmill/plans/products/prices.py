"""Per-brand price calculations using pandas functions."""

from collections.abc import Callable

import pandas as pd
from pandas.api.typing import DataFrameGroupBy
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.numbers import finite_or_null
from flintmill.operators.custom import aggregate_groups, map_with_group_totals
from flintmill.operators.joins import with_group_totals
from flintmill.plans import job
from flintmill.sources.tables import read_table


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_table(spark, data_dir, "part")
    return products.select(
        "p_partkey", "p_brand", finite_or_null("p_retailprice").alias("price")
    )


@job
def price_rescale_by_brand(
    spark: SparkSession,
    data_dir: str,
    *,
    function: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
    schema: str = "p_partkey bigint, p_brand string, scaled_price double",
) -> DataFrame:
    """Min-max scale product prices to the range 0 to 100 within each brand.

    Pass `function` to override the default scaling. It receives batches with `p_partkey`,
    `p_brand`, `price` and the brand's `low` and `high`, and must return rows matching `schema`.
    """
    prices = _prices(spark, data_dir)
    bounds = {"low": F.min("price"), "high": F.max("price")}
    if function is not None:
        return map_with_group_totals(prices, ["p_brand"], function, schema, **bounds)
    scaled = F.try_divide(
        100 * (F.col("price") - F.col("low")), F.col("high") - F.col("low")
    )
    prices_with_bounds = with_group_totals(prices, ["p_brand"], **bounds)
    return prices_with_bounds.select(
        "p_partkey", "p_brand", scaled.alias("scaled_price")
    )


@job
def brand_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's geometric mean of positive prices using a custom mergeable aggregate."""

    def partial_agg(grouped: DataFrameGroupBy) -> pd.DataFrame:
        return grouped.agg(
            n_products=("log_price", "size"), log_total=("log_price", "sum")
        )

    def merge_partials(grouped: DataFrameGroupBy) -> pd.DataFrame:
        return grouped[["n_products", "log_total"]].sum()

    positive_prices = _prices(spark, data_dir).where(F.col("price") > 0)
    log_prices = positive_prices.select("p_brand", F.log("price").alias("log_price"))
    partial_schema = "n_products bigint, log_total double"
    geometric_mean = F.exp(F.col("log_total") / F.col("n_products")).alias(
        "price_level"
    )
    totals = aggregate_groups(
        log_prices, ["p_brand"], partial_agg, merge_partials, partial_schema
    )
    return totals.select("p_brand", "n_products", geometric_mean)
