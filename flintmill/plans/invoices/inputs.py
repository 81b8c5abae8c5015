"""Schema, readers and shared column expressions for invoice lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.dates import within_years
from flintmill.sources.files import Paths, read_files
from flintmill.sources.tables import read_table

INVOICE_LINE_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date timestamp_ntz, unit_price decimal(10,2), customer_id bigint, country string"
)


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `invoice_lines` table."""
    return read_table(spark, data_dir, "invoice_lines")


def read_invoice_csv(
    spark: SparkSession, paths: Paths, multi_line: bool = True
) -> DataFrame:
    """Read invoice lines from CSV files with a header.

    `multi_line` allows newlines in descriptions; disabling it makes files splittable across tasks.
    """
    options = {"multiLine": multi_line, "mode": "FAILFAST"}
    return read_files(spark, paths, "csv", INVOICE_LINE_SCHEMA, **options)


def line_value() -> Column:
    """Return the exact product of quantity and unit price, or null if either is null."""
    return F.col("quantity") * F.col("unit_price")


def sale_date() -> Column:
    """Return the invoice timestamp cast to a date."""
    return F.col("invoice_date").cast("date").alias("sale_date")


def in_years(start_year: int, end_year: int) -> Column:
    """Return a predicate for invoices dated from `start_year` to `end_year`, inclusive."""
    return within_years("invoice_date", start_year, end_year)
