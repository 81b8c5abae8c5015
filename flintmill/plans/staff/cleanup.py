"""Parse free-text employee fields into typed values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.dates import assemble_date, parse_mixed_dates
from flintmill.functions.numbers import parse_money
from flintmill.functions.text import TextCategorizer, last_four_digits
from flintmill.plans import job
from flintmill.sources.tables import read_table

# Patterns for gender responses, tried in order. With (?d), a dot matches anything but a line feed.
GENDER_CLASSES = TextCategorizer(
    {"Female": r"(?d)\Af\z|f.m|w.m", "Male": r"(?d)\Am\z|ma|m.l"}
)
# Supported input formats for hire dates.
HIRING_DATE_FORMATS = (
    "yyyy-M-d",
    "M-d-yyyy",
    "M/d/yy",
    "MMMM d, yyyy",
    "MMM d yyyy",
    "d MMM, yyyy",
)


@job
def employee_gender_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map free-text gender responses to three categories, registering `gender_class` for SQL."""
    GENDER_CLASSES.register(spark, "gender_class")
    return read_table(spark, data_dir, "employees").selectExpr(
        "employee_id", "gender", "gender_class(gender) AS gender_class"
    )


@job
def birth_date_repair(
    spark: SparkSession, data_dir: str, *, pivot: int = 20
) -> DataFrame:
    """Build birth dates from text fields, expanding two-digit years, and deduplicate by person."""
    birth_date = assemble_date("birth_day", "birth_month", "birth_year", pivot).alias(
        "dob"
    )
    people = (
        read_table(spark, data_dir, "employees")
        .groupBy("first_name", "second_name", birth_date)
        .agg(F.min("employee_id").alias("employee_id"), F.count("*").alias("n_records"))
    )
    # A person's lowest employee ID is unique and, unlike a generated ID, stable across runs.
    row_id = F.col("employee_id").alias("row_id")
    return people.select(
        "employee_id", "first_name", "second_name", "dob", "n_records", row_id
    )


@job
def employee_money_and_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse salaries as decimals and mask personal identifiers to their last four digits."""
    error_label = F.when(F.isnull("unique_id"), "Not Specified").otherwise(
        "Invalid Unique Id"
    )
    return read_table(spark, data_dir, "employees").select(
        "employee_id",
        parse_money("salary_text").alias("salary"),
        F.coalesce(last_four_digits("unique_id"), error_label).alias("id_last4"),
    )


@job
def mixed_date_parse(
    spark: SparkSession, data_dir: str, *, formats: Sequence[str] = HIRING_DATE_FORMATS
) -> DataFrame:
    """Parse mixed-format hire dates as timestamps, returning null when no format matches."""
    return read_table(spark, data_dir, "employees").select(
        "employee_id", parse_mixed_dates("hired_text", formats).alias("hired_at")
    )
