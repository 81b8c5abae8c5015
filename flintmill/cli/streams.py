"""Commands that run streaming jobs on live sources. Jobs resume from checkpoints on restart."""

from argparse import ArgumentTypeError, Namespace

from pyspark.sql import DataFrame, SparkSession

from flintmill.cli.commands import CommandGroup, argument, at_least_one, path
from flintmill.plans.sensors.live_totals import READING_SCHEMA, watch_activity_counts
from flintmill.plans.sensors.recognition import score_readings
from flintmill.plans.topics import messages
from flintmill.plans.topics.trades import watch_trades
from flintmill.plans.topics.web_traffic import watch_active_sessions, watch_web_metrics
from flintmill.streaming.runs import StreamRun
from flintmill.streaming.sources import Endpoint, stream_files


def _require_separate_paths(options: Namespace) -> None:
    """Require distinct paths so a stream doesn't ingest its own output or checkpoint files."""
    args = (
        getattr(options, name, None) for name in ("source", "inbox", "target", "folder")
    )
    locations = [
        arg.options.get("path") if isinstance(arg, Endpoint) else arg for arg in args
    ]
    paths = [
        location.rstrip("/")
        for location in (*locations, options.checkpoint)
        if location
    ]
    if len(set(paths)) < len(paths):
        raise ArgumentTypeError(
            "the source, the output and the checkpoint must be different paths"
        )


commands = CommandGroup(check=_require_separate_paths)


def _parse_endpoint(address: str) -> Endpoint:
    try:
        return Endpoint.parse(address)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


_SOURCE = argument(
    "source",
    "a folder, kafka://HOST:PORT/TOPIC, socket://HOST:PORT or rate://N",
    type=_parse_endpoint,
)
_INPUT_DIR = argument(
    "inbox", "a folder in which readings arrive as JSON files", type=path
)
_OUTPUT_DIR = argument("folder", "where the job keeps its results", type=path)
_LATENESS = argument(
    "--lateness", "bound the state by dropping lines later than, say, '1 hour'"
)
_RUN_ARGUMENTS = (
    argument("checkpoint", "where the job keeps its offsets and state", type=path),
    argument(
        "--interval", "keep running, with a batch this often, such as '10 seconds'"
    ),
)


def _run(options: Namespace) -> StreamRun:
    return StreamRun(options.checkpoint, options.interval)


@commands.command(
    _SOURCE,
    _OUTPUT_DIR,
    *_RUN_ARGUMENTS,
    argument(
        "--publish-to",
        "a folder or kafka://HOST:PORT/TOPIC for the messages",
        type=_parse_endpoint,
    ),
    _LATENESS,
)
def web_metrics(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute and publish per-second counts of requests, errors and ad clicks."""
    lines = options.source.read_lines(spark)
    return watch_web_metrics(
        lines, options.folder, _run(options), options.publish_to, options.lateness
    )


@commands.command(
    _SOURCE,
    _OUTPUT_DIR,
    *_RUN_ARGUMENTS,
    argument(
        "--timeout", "minutes until a session expires", type=at_least_one, default=2
    ),
    _LATENESS,
)
def active_sessions(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count active web sessions for each second."""
    lines = options.source.read_lines(spark)
    return watch_active_sessions(
        lines, options.folder, _run(options), options.timeout, options.lateness
    )


@commands.command(_SOURCE, _OUTPUT_DIR, *_RUN_ARGUMENTS)
def trade_dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update a dashboard from a stream of stock orders."""
    return watch_trades(options.source.read_lines(spark), options.folder, _run(options))


@commands.command(
    _INPUT_DIR,
    _OUTPUT_DIR,
    *_RUN_ARGUMENTS,
    argument("--files-per-batch", "by default one per core", type=at_least_one),
)
def activity_counts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count sensor readings per activity."""
    return watch_activity_counts(
        spark, options.inbox, options.folder, _run(options), options.files_per_batch
    )


@commands.command(
    argument("model", "a saved activity model", type=path),
    _INPUT_DIR,
    _OUTPUT_DIR,
    *_RUN_ARGUMENTS,
)
def score_activities(spark: SparkSession, options: Namespace) -> DataFrame:
    """Predict the activity for each sensor reading."""
    readings = stream_files(spark, options.inbox, "json", READING_SCHEMA)
    return score_readings(readings, options.model, options.folder, _run(options))


@commands.command(
    _SOURCE,
    argument("target", "a folder or kafka://HOST:PORT/TOPIC", type=_parse_endpoint),
    *_RUN_ARGUMENTS,
)
def relay(spark: SparkSession, options: Namespace) -> None:
    """Forward records to the target with an ingestion timestamp."""
    messages.relay(options.source.read_lines(spark), options.target, _run(options))
