"""Jobs over pushes and commits in an archive of repository events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.json_text import parse_json_object
from flintmill.operators.json_schemas import describe_fields, infer_json_schema
from flintmill.plans import job
from flintmill.plans.topics.inputs import topic_lines
from flintmill.sources.files import write_and_reopen
from flintmill.sources.line_formats import parse_repo_events
from flintmill.sources.tables import read_table
from flintmill.workspace import resolve_output_dir


def _pushes(lines: DataFrame) -> DataFrame:
    return parse_repo_events(lines).filter(F.col("event_type") == "PushEvent")


def count_staff_pushes(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Count pushes per employee `login` from JSON events in `raw_line`, highest count first."""
    return (
        _pushes(lines)
        .groupBy("login")
        .agg(F.count("*").alias("pushes"))
        .join(
            employees.select(F.trim("login").alias("login")).distinct(),
            "login",
            "left_semi",
        )
        .orderBy(F.desc("pushes"), "login")
    )


@job
def employee_push_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    file_format: str = "json",
    output_dir: str | None = None
) -> DataFrame:
    """Write push counts per employee in `file_format`, then read them back."""
    counts = count_staff_pushes(
        topic_lines(spark, data_dir, "repo_events"),
        read_table(spark, data_dir, "employees"),
    )
    return write_and_reopen(
        counts, resolve_output_dir(spark, "pushes", output_dir) + "/counts", file_format
    )


@job
def repo_commits_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode push events into one row per commit."""
    event_fields = ["login", "repo_name", "created_at"]
    return (
        _pushes(topic_lines(spark, data_dir, "repo_events"))
        .select(
            "line_id",
            *event_fields,
            F.posexplode("commits").alias("commit_no", "commit"),
        )
        .select(
            "line_id",
            "commit_no",
            *event_fields,
            "commit.message",
            F.col("commit.distinct").alias("is_distinct"),
            F.to_json("commit", {"ignoreNullFields": "false"}).alias("commit_json"),
        )
    )


@job
def repo_event_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a schema from all events and report each field's type and occurrence count."""
    lines = topic_lines(spark, data_dir, "repo_events")
    event = parse_json_object("raw_line", infer_json_schema(lines, "raw_line"))
    field_stats = describe_fields(lines.select(event.alias("event")), "event")
    return field_stats.withColumnRenamed("n_rows", "n_lines")
