"""Employee reports that read and write CSV and fixed-width files."""

import json
import logging
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.text import blank_to_null
from flintmill.operators.records import FixedField, from_fixed_width, to_fixed_width
from flintmill.plans import job
from flintmill.sources.files import (
    Paths,
    read_files,
    read_inferred,
    stage_files,
    write_and_reopen,
)
from flintmill.sources.tables import read_table, table_path
from flintmill.workspace import resolve_output_dir

log = logging.getLogger(__name__)

STAFF_RECORD = (
    FixedField("employee_id", 20, "0", pad_left=True),
    FixedField("first_name", 10, "-"),
    FixedField("second_name", 10, "-"),
    FixedField("salary_text", 10, "0", pad_left=True),
    FixedField("country", 15, "-"),
    FixedField("home_phone", 17, "-"),
    FixedField("unique_id", 11, "-"),
)


def write_desk_report(
    spark: SparkSession,
    employees_path: str,
    job_dir: str,
    config_path: str | None = None,
) -> DataFrame:
    """Read employees, derive their full names and steps to desk, and write a CSV report.

    The report overwrites `desks` under `job_dir`. `config_path` is a JSON file that sets
    `steps_per_floor`; it defaults to the bundled `desk_report.json`.
    """
    default_config = resources.files(__package__) / "desk_report.json"
    config = json.loads(
        (Path(config_path) if config_path else default_config).read_text("utf-8")
    )
    log.info("desk report started: %s with %s", employees_path, config)
    report = read_files(spark, employees_path).select(
        "employee_id",
        F.concat_ws(" ", "first_name", "second_name").alias("name"),
        (F.col("floor_no").cast("long") * int(config["steps_per_floor"])).alias(
            "steps_to_desk"
        ),
    )
    saved_report = write_and_reopen(report, f"{job_dir}/desks", "csv", multiLine=True)
    log.info("desk report finished: %s", job_dir)
    return saved_report


@job
def employee_etl_job(
    spark: SparkSession,
    data_dir: str,
    *,
    config_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a CSV report of each employee's name and steps to desk, then read it back."""
    job_dir = resolve_output_dir(spark, "desk-report", output_dir)
    return write_desk_report(
        spark, table_path(data_dir, "employees"), job_dir, config_path
    )


def count_young_respondents(
    spark: SparkSession, paths: Paths, age_limit: int = 40, multi_line: bool = True
) -> DataFrame:
    """Count respondents under `age_limit` per country from CSV files, inferring the schema.

    Records may span lines by default. Disabling `multi_line` lets Spark split a file across tasks.
    """
    return (
        read_inferred(spark, paths, keep_as_text=["country"], multiLine=multi_line)
        .filter(F.col("age").try_cast("double") < age_limit)
        .groupBy(blank_to_null("country").alias("country"))
        .agg(F.count("*").alias("respondents"))
    )


@job
def respondent_country_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    age_limit: int = 40,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage responses as schemaless CSV and count respondents under `age_limit` per country."""
    path = resolve_output_dir(spark, "answers", output_dir) + "/delivery"
    employees = read_table(spark, data_dir, "employees")
    stage_files(
        employees.select("employee_id", "age", "gender", "country"), path, "csv"
    )
    return count_young_respondents(spark, path, age_limit)


@job
def employee_fixed_width(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write employees as fixed-width text records, then read the fields back by position."""
    employees = read_table(spark, data_dir, "employees")
    records = to_fixed_width(
        employees.withColumn("home_phone", F.try_element_at("phones", F.lit("home"))),
        STAFF_RECORD,
    )
    path = resolve_output_dir(spark, "fixed-width", output_dir) + "/records"
    return from_fixed_width(
        write_and_reopen(records, path, "text"), STAFF_RECORD
    ).select(
        F.coalesce(blank_to_null("employee_id"), F.lit("0"))
        .cast("long")
        .alias("employee_id"),
        F.col("value").alias("record"),
        F.col("first_name").alias("first_name_read"),
        F.col("country").alias("country_read"),
    )
