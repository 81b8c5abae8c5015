"""Sales totals by invoice, week, day and country."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flintmill.functions.columns import case_when
from flintmill.functions.numbers import money_sum, null_to_zero
from flintmill.operators.cleaning import snake_case
from flintmill.plans import job
from flintmill.plans.invoices.inputs import (
    in_years,
    invoice_lines,
    line_value,
    sale_date,
)
from flintmill.sources.files import write_and_reopen
from flintmill.workspace import resolve_output_dir

MAIN_COUNTRIES = ("Ostrevia", "Kelmark", "Dorvane")


def aggregate_invoices(lines: DataFrame) -> DataFrame:
    """Aggregate quantity, value and data quality metrics by country and invoice."""
    quantity = F.col("quantity")
    return lines.groupBy("country", "invoice_no").agg(
        F.count("*").alias("n_lines"),
        F.sum(quantity).alias("total_quantity"),
        money_sum(line_value()).alias("invoice_value"),
        F.count_if(quantity < 0).alias("negative_lines"),
        F.count_if(quantity == 0).alias("zero_lines"),
        F.count_if(quantity > 0).alias("positive_lines"),
        F.bool_and(null_to_zero("unit_price") > 0).alias("all_priced"),
    )


@job
def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity, value and data quality metrics for each invoice and country."""
    return aggregate_invoices(invoice_lines(spark, data_dir))


@job
def weekly_country_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2010,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate a year's sales by country and ISO week.

    Adds a rolling total over the last three weeks with sales and flags each country's best week.
    """
    weekly = (
        invoice_lines(spark, data_dir)
        .filter(in_years(year, year))
        .groupBy("country", F.weekofyear("invoice_date").alias("week_number"))
        .agg(
            F.count_distinct("invoice_no").alias("n_invoices"),
            null_to_zero(F.sum("quantity")).alias("total_quantity"),
            null_to_zero(money_sum(line_value())).alias("invoice_value"),
        )
    )
    saved = write_and_reopen(
        weekly, resolve_output_dir(spark, "weekly-sales", output_dir) + "/summary"
    )
    country_window = Window.partitionBy("country")
    rolling_window = country_window.orderBy("week_number").rowsBetween(
        -2, Window.currentRow
    )
    return saved.withColumns(
        {
            "running_total": F.sum("invoice_value").over(rolling_window),
            "is_best_week": F.col("invoice_value")
            == F.max("invoice_value").over(country_window),
        }
    )


@job
def quantity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold by day and country with all subtotals, and by customer and product."""
    lines = invoice_lines(spark, data_dir)
    measures = [
        F.count("*").alias("n_lines"),
        F.sum("quantity").alias("total_quantity"),
    ]
    grains = F.lit(["date_country", "date", "country", "all"])
    # Pre-aggregate to daily totals, since the cube expands each input row into four.
    by_date_and_country = (
        lines.groupBy(sale_date(), "country")
        .agg(*measures)
        .cube("sale_date", "country")
        .agg(
            grains[F.grouping_id()].alias("grain"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("total_quantity").alias("total_quantity"),
        )
        .filter(F.col("n_lines") > 0)
    )
    by_customer_and_product = lines.groupBy("customer_id", "stock_code").agg(
        F.lit("customer_product").alias("grain"), *measures
    )
    cube = by_date_and_country.unionByName(
        by_customer_and_product, allowMissingColumns=True
    )
    keys = ["grain", "sale_date", "country", "customer_id", "stock_code"]
    return cube.select(*keys, "n_lines", "total_quantity")


@job
def daily_country_pivot(
    spark: SparkSession, data_dir: str, *, countries: Sequence[str] = MAIN_COUNTRIES
) -> DataFrame:
    """Pivot daily quantities and line counts by country, grouping unlisted countries as `other`."""
    labels = [*map(snake_case, countries), "other"]
    pivot_col = case_when(
        zip((F.col("country") == name for name in countries), labels), "other"
    )
    pivoted = (
        invoice_lines(spark, data_dir)
        .select(sale_date(), pivot_col.alias("heading"), "quantity")
        .groupBy("sale_date")
        .pivot("heading", labels)
        .agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines"))
    )
    return pivoted.select(
        "sale_date",
        *(f"{label}_quantity" for label in labels),
        *(null_to_zero(f"{label}_lines").alias(f"{label}_lines") for label in labels),
    )
