"""Customer purchase and spend analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flintmill.functions.columns import all_not_null
from flintmill.functions.dates import month_start
from flintmill.functions.numbers import cents, money_sum, null_to_zero
from flintmill.operators.joins import join_lookup
from flintmill.operators.series import fill_periods
from flintmill.plans import job
from flintmill.plans.invoices.inputs import in_years, invoice_lines, line_value
from flintmill.sources.files import delimited_options, write_files
from flintmill.workspace import resolve_output_dir, materialize


@job
def customer_purchase_stats(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate price range, quantity, spend, weighted mean price and products per customer.

    The numeric metrics are also written as `#`-delimited text.
    """
    total_spent = money_sum(line_value())
    total_quantity = F.sum("quantity")
    stats = materialize(
        invoice_lines(spark, data_dir)
        .filter(all_not_null("customer_id", "quantity", "unit_price"))
        .groupBy("customer_id")
        .agg(
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            total_quantity.alias("total_quantity"),
            total_spent.alias("total_spent"),
            F.try_divide(total_spent.cast("double"), total_quantity).alias(
                "mean_price"
            ),
            F.sort_array(F.collect_set("stock_code")).alias("products"),
        )
    )
    metrics = stats.withColumn("mean_price", cents("mean_price")).drop("products")
    path = resolve_output_dir(spark, "purchase-stats", output_dir) + "/figures"
    write_files(metrics, path, "csv", **delimited_options("#"))
    return stats


@job
def skewed_customer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join invoice lines to customer profiles on a key skewed by guests and one hot customer."""
    lines = invoice_lines(spark, data_dir)
    profiles = (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("invoice_no").alias("customer_invoices"),
            F.min("invoice_date").alias("customer_since"),
        )
    )
    columns = ["invoice_no", "stock_code", "quantity", "customer_id"]
    enriched = join_lookup(lines.select(columns), profiles, ["customer_id"])
    return enriched.select(*columns, "customer_invoices", "customer_since")


@job
def customer_year_baskets(
    spark: SparkSession, data_dir: str, *, year: int = 2010
) -> DataFrame:
    """Compare the sets of products each customer bought in `year` and the following year."""
    years = (year, year + 1)
    base_year_col, next_year_col = (f"products_{y}" for y in years)
    product_exprs = [F.when(in_years(y, y), F.col("stock_code")) for y in years]
    baskets = (
        invoice_lines(spark, data_dir)
        .filter(in_years(*years) & all_not_null("customer_id", "stock_code"))
        .groupBy("customer_id")
        .agg(*(F.sort_array(F.collect_set(product)) for product in product_exprs))
        .toDF("customer_id", base_year_col, next_year_col)
    )
    comparisons = {
        "n_either": F.array_union(base_year_col, next_year_col),
        "n_both": F.array_intersect(base_year_col, next_year_col),
        "n_dropped": F.array_except(base_year_col, next_year_col),
        "n_new": F.array_except(next_year_col, base_year_col),
    }
    return baskets.withColumns(
        {name: F.size(products).cast("long") for name, products in comparisons.items()}
    )


@job
def customer_spend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-filled spend and cumulative metrics per customer for every month with sales."""
    lines = (
        invoice_lines(spark, data_dir)
        .filter(all_not_null("customer_id", "invoice_date"))
        .withColumn("spend_month", month_start("invoice_date"))
    )
    monthly = lines.groupBy("customer_id", "spend_month").agg(
        null_to_zero(money_sum(line_value())).alias("spend")
    )
    series = fill_periods(monthly, ["customer_id"], "spend_month", periods_of=lines)

    # Each customer has one row per month, so window partitions stay small at any purchase volume.
    customer_window = Window.partitionBy("customer_id")
    running_window = customer_window.orderBy("spend_month")
    ytd_window = Window.partitionBy("customer_id", F.year("spend_month")).orderBy(
        "spend_month"
    )
    active_month = F.when(F.isnotnull("spend"), F.col("spend_month"))
    spend = null_to_zero("spend")
    running_spend = F.sum(spend).over(running_window)
    return series.select(
        "customer_id",
        "spend_month",
        spend.alias("spend"),
        F.min(active_month).over(customer_window).alias("first_seen"),
        running_spend.alias("running_spend"),
        (running_spend.cast("double") / F.row_number().over(running_window)).alias(
            "running_mean"
        ),
        F.sum(spend).over(ytd_window).alias("year_to_date"),
    )
