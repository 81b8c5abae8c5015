"""Analysis of product prices, colours and descriptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import all_not_null
from flintmill.functions.numbers import zero_below
from flintmill.functions.statistics import pearson
from flintmill.functions.text import first_keyword, keyword_pattern
from flintmill.operators.quantiles import (
    fixed_bucket,
    value_counts,
    with_quantile_bucket,
)
from flintmill.plans import job
from flintmill.plans.invoices.inputs import invoice_lines, sale_date
from flintmill.workspace import materialize

COLOURS = ("BLACK", "WHITE", "RED", "GREEN", "BLUE")
PRICE_BOUNDARIES = (-1, 5, 10, 250, 600)


def aggregate_by_colour(lines: DataFrame, country: str | None = None) -> DataFrame:
    """Aggregate line count and quantity by country and the first colour in the description."""
    if country is not None:
        lines = lines.filter(F.col("country") == country)
    return (
        lines.filter(F.col("description").rlike(keyword_pattern(COLOURS)))
        .groupBy("country", first_keyword("description", COLOURS).alias("colour"))
        .agg(F.count("*").alias("n_lines"), F.sum("quantity").alias("total_quantity"))
    )


@job
def country_colour_totals(
    spark: SparkSession, data_dir: str, *, country: str | None = None
) -> DataFrame:
    """Sum units sold per country and product colour, optionally filtered to one country."""
    return aggregate_by_colour(invoice_lines(spark, data_dir), country)


@job
def product_price_summary(
    spark: SparkSession, data_dir: str, *, level: int = 80
) -> DataFrame:
    """Summarize daily high prices per product and year.

    Includes the peak, mean, percentage of days above `level` and correlation with volume.
    """
    daily = (
        invoice_lines(spark, data_dir)
        .filter(all_not_null("stock_code", "invoice_date", "quantity", "unit_price"))
        .groupBy("stock_code", sale_date())
        .agg(F.max("unit_price").alias("high"), F.sum("quantity").alias("volume"))
    )
    daily_high = F.col("high")
    return daily.groupBy("stock_code", F.year("sale_date").alias("sale_year")).agg(
        F.count("*").alias("n_days"),
        F.max(daily_high).alias("max_high"),
        F.min_by("sale_date", F.struct(-daily_high, "sale_date")).alias("peak_day"),
        (F.sum(daily_high).cast("double") / F.count("*")).alias("mean_high"),
        (F.count_if(daily_high > level) * 100 / F.count("*")).alias("pct_days_above"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
        zero_below(pearson(daily_high, "volume"), 1e-6).alias("high_volume_corr"),
    )


@job
def product_sale_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute months on sale and months since the last sale per title-cased product description."""
    # initcap is expensive, so aggregate first and apply it once per distinct description.
    title_stats = materialize(
        invoice_lines(spark, data_dir)
        .filter(all_not_null("description", "invoice_date"))
        .groupBy("description")
        .agg(F.count("*"), F.min("invoice_date"), F.max("invoice_date"))
        .toDF("description", "n", "first", "last")
        .groupBy(F.initcap("description").alias("title"))
        .agg(
            F.sum("n").alias("n_lines"),
            F.min("first").cast("date").alias("first_day"),
            F.max("last").cast("date").alias("last_day"),
        )
    )
    latest_day = title_stats.agg(F.max("last_day")).scalar()
    return title_stats.withColumns(
        {
            "months_on_sale": F.months_between("last_day", "first_day").cast(
                "decimal(9,2)"
            ),
            "months_idle": F.months_between(latest_day, "last_day").cast(
                "decimal(9,2)"
            ),
        }
    )


@job
def description_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive normalized text, colour keywords and a hash key per distinct product description."""
    text = F.col("description")
    colour_pattern = F.lit(keyword_pattern(COLOURS))
    return (
        invoice_lines(spark, data_dir)
        .select(text)
        .filter(text.isNotNull())
        .distinct()
        .select(
            text,
            F.md5(text).alias("digest"),
            F.length(text).alias("n_chars"),
            F.reverse(text).alias("reversed"),
            F.lower(F.trim(text)).alias("tidy"),
            first_keyword(text, COLOURS).alias("first_colour"),
            F.regexp_count(text, colour_pattern).alias("n_colours"),
            F.regexp_replace(text, colour_pattern, F.lit("COLOR")).alias("masked"),
            F.instr(text, "WHITE").alias("white_at"),
            (text.contains("BLACK") | text.contains("WHITE")).alias(
                "is_black_or_white"
            ),
            F.translate(text, "LET", "137").alias("translated"),
        )
    )


@job
def price_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    borders: Sequence[float] = PRICE_BOUNDARIES,
    n_quantiles: int = 5,
) -> DataFrame:
    """Bucket each distinct price by fixed boundaries and by exact quantiles."""
    counts = materialize(value_counts(invoice_lines(spark, data_dir), "unit_price"))
    return with_quantile_bucket(
        counts, "unit_price", n_quantiles, "quantile_bucket"
    ).select(
        "unit_price",
        F.col("n").alias("n_lines"),
        fixed_bucket("unit_price", borders).alias("fixed_bucket"),
        "quantile_bucket",
    )
