"""Transform the array, map and struct columns in employee records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import record
from flintmill.functions.numbers import parse_money
from flintmill.functions.text import phone_parts
from flintmill.operators.cleaning import flatten_structs
from flintmill.operators.joins import join_array
from flintmill.plans import job
from flintmill.sources.tables import read_table


@job
def employee_mentor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join employees to their listed mentors, returning both names as structs."""
    employees = read_table(spark, data_dir, "employees")
    name_struct = F.struct("first_name", "second_name")
    mentees = employees.select("employee_id", name_struct.alias("employee"), "mentors")
    mentors = employees.select(
        F.col("employee_id").alias("mentor_id"), name_struct.alias("mentor"), "login"
    )
    pairs = join_array(mentees, mentors, array="mentors", key="login")
    return pairs.select("employee_id", "mentor_id", "employee", "mentor")


@job
def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a directory entry per employee with name, salary, email domains and phone types."""
    domains = F.transform(
        "emails", lambda email: F.lower(F.regexp_extract(email, "@([^@]+)", 1))
    )
    phones = F.map_filter("phones", lambda _, number: number.isNotNull())
    return read_table(spark, data_dir, "employees").select(
        "employee_id",
        F.concat_ws(", ", F.upper("second_name"), F.trim("first_name")).alias(
            "listed_as"
        ),
        F.format_number(F.round(parse_money("salary_text")), 0).alias("salary"),
        F.array_sort(F.array_except(F.array_compact(domains), F.lit([""]))).alias(
            "email_domains"
        ),
        F.array_sort(F.map_keys(phones)).alias("phone_kinds"),
        F.nvl2("address", F.lit("known"), F.lit("missing")).alias("address_status"),
    )


@job
def employee_contacts_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten contacts to one row per email or phone, splitting phone numbers into components."""
    emails = F.transform(
        "emails",
        lambda email, i: record(
            channel=F.lit("email"), slot=i.cast("string"), contact=email
        ),
    )
    phones = F.transform(
        F.map_entries("phones"),
        lambda phone: record(
            channel=F.lit("phone"), slot=phone["key"], contact=phone["value"]
        ),
    )
    contacts = F.flatten(F.array_compact(F.array(emails, phones)))
    parts = phone_parts(F.when(F.col("channel") == "phone", F.col("contact")))
    return flatten_structs(
        read_table(spark, data_dir, "employees")
        .select("employee_id", "address", F.inline_outer(contacts))
        .fillna({"channel": "none", "slot": ""})
        .select(
            "employee_id",
            "channel",
            "slot",
            "contact",
            *(
                parts[name].alias(name)
                for name in ("country_code", "area_code", "line_number")
            ),
            "address",
        )
    )
