"""Commands for running jobs on a data directory and copying data between stores."""

import inspect
import json
from argparse import ArgumentTypeError, Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flintmill.cli.commands import CommandGroup, argument, path
from flintmill.plans import Job, all_jobs
from flintmill.plans.staff.cleanup import GENDER_CLASSES
from flintmill.sources.stores import store_from_config
from flintmill.sources.tables import register_tables

commands = CommandGroup()

_DATA_DIR = argument("data_dir", "a folder with one NAME.parquet per table", type=path)


def describe_jobs() -> str:
    """Return a listing of each job's name, parameters and summary."""

    def format_job(name: str, job: Job) -> str:
        parameters = ", ".join(
            f"{key}={value!r}" for key, value in (job.__kwdefaults__ or {}).items()
        )
        return f"{name}({parameters})\n    {inspect.getdoc(job).splitlines()[0]}"

    return "\n".join(format_job(name, job) for name, job in all_jobs().items())


def _get_job(name: str) -> Job:
    if name not in all_jobs():
        raise ArgumentTypeError(
            f"there is no job {name!r}; `flintmill list` names them"
        )
    return all_jobs()[name]


def _parse_parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


@commands.command(
    argument("job", "the job's name", type=_get_job),
    _DATA_DIR,
    argument(
        "parameters",
        "NAME=VALUE, the value as JSON or plain text",
        type=_parse_parameter,
        nargs="*",
    ),
)
def run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the named job on a data directory."""
    return options.job(spark, options.data_dir, **dict(options.parameters))


@commands.command(
    _DATA_DIR, argument("query", "Spark SQL, which may call gender_class(text)")
)
def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run an ad hoc SQL query against the tables in a data directory."""
    register_tables(spark, options.data_dir)
    GENDER_CLASSES.register(spark, "gender_class")
    return spark.sql(options.query)


@commands.command(
    argument("config", "JSON with `schema`, `from`, `to` and maybe `mode`", type=Path)
)
def transfer(spark: SparkSession, options: Namespace) -> None:
    """Copy records between data stores (directory, bucket, collection, keyspace or index)."""
    config = json.loads(options.config.read_text("utf-8"))
    records = store_from_config(config["from"]).read(
        spark, StructType.fromDDL(config["schema"])
    )
    store_from_config(config["to"]).write(records, config.get("mode", "append"))
