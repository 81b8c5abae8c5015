"""Apply a discount, a free item and two customer gifts to a purchase log."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import alias_columns, record
from flintmill.functions.numbers import finite_or_null
from flintmill.plans import job
from flintmill.plans.orders.inputs import order_lines
from flintmill.sources.files import delimited_options, write_and_reopen
from flintmill.sources.tables import read_table
from flintmill.workspace import resolve_output_dir, store_table

_PRICE_TYPE = "decimal(38,4)"


@dataclass(frozen=True)
class Campaign:
    """Product IDs and thresholds for a promotional campaign."""

    discounted_product: int = 25
    discounted_share: Decimal = Decimal("0.95")
    bulk_product: int = 81
    bulk_quantity: int = 5
    bulk_gift: int = 70
    frequent_customer_gift: int = 4
    top_spender_gift: int = 63


def apply_promotions(purchases: DataFrame, campaign: Campaign) -> DataFrame:
    """Apply the campaign discount and append rows for free items and gifts.

    `purchases` must have `order_id`, `customer_id`, `product_id`, `quantity` and `price` columns.
    `kind` is `purchase` for original rows and `free`, `frequent` or `spender` for appended rows.
    """
    product_id = F.col("product_id")
    quantity = finite_or_null("quantity")
    price_multiplier = F.when(
        (product_id == campaign.discounted_product) & (quantity > 1),
        campaign.discounted_share,
    ).otherwise(Decimal(1))
    discounted = purchases.withColumns(
        {
            "price": (F.col("price") * price_multiplier).cast(_PRICE_TYPE),
            "kind": F.lit("purchase"),
        }
    )
    free_items = purchases.filter(
        (product_id == campaign.bulk_product) & (quantity >= campaign.bulk_quantity)
    ).select("order_id", "customer_id", F.lit(campaign.bulk_gift).alias("product_id"))

    def build_gift(metric_col: str, gift_product_id: int, kind: str) -> Column:
        top_customer = F.min_by(
            "customer_id", F.struct(-F.col(metric_col), "customer_id")
        )
        return record(
            customer_id=top_customer,
            product_id=F.lit(gift_product_id),
            kind=F.lit(kind),
        )

    gift_array = F.array(
        build_gift("n_purchases", campaign.frequent_customer_gift, "frequent"),
        build_gift("spent", campaign.top_spender_gift, "spender"),
    )
    gifts = (
        discounted.groupBy("customer_id")
        .agg(F.count("*").alias("n_purchases"), F.sum("price").alias("spent"))
        .agg(gift_array.alias("gifts"))
        .select(F.inline("gifts"))
        .filter(F.col("customer_id").isNotNull())
    )
    rewards = free_items.withColumn("kind", F.lit("free")).unionByName(
        gifts, allowMissingColumns=True
    )
    return discounted.unionByName(
        rewards.withColumns(
            {"quantity": F.lit(1.0), "price": F.lit(0).cast(_PRICE_TYPE)}
        )
    )


@job
def purchase_promotions(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign: Campaign = Campaign(),
    output_dir: str | None = None,
) -> DataFrame:
    """Apply a campaign to the purchase log, write it as `#`-delimited text and read it back."""
    column_mapping = {
        "order_id": "o_orderkey",
        "customer_id": "o_custkey",
        "product_id": "l_partkey",
        "quantity": "l_quantity",
        "price": "amount",
    }
    orders = read_table(spark, data_dir, "orders").filter(
        F.col("o_custkey").isNotNull()
    )
    purchases = (
        order_lines(spark, data_dir)
        .join(orders, "o_orderkey")
        .select(*alias_columns(column_mapping))
    )
    path = resolve_output_dir(spark, "promotions", output_dir) + "/purchases"
    updated_purchases = apply_promotions(store_table(purchases), campaign)
    return write_and_reopen(updated_purchases, path, "csv", **delimited_options("#"))
