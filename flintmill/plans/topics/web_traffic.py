"""Streaming metrics and sessionization for an application's request log.

By default, late records are never dropped. Long-running streams should set `lateness` (the
watermark delay) to bound their state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.dates import from_epoch_seconds
from flintmill.functions.text import blank_to_null
from flintmill.plans import job
from flintmill.plans.topics.inputs import topic_stream, drop_malformed_lines
from flintmill.sources.line_formats import parse_web_requests
from flintmill.streaming import sessions
from flintmill.streaming.runs import StreamRun
from flintmill.streaming.sinks import LiveTable, materialize_totals, publisher
from flintmill.streaming.sources import Endpoint
from flintmill.workspace import resolve_output_dir

# The greedy prefix makes the group capture the last ad click in the URL.
_AD_CLICK = r"(?s)\A.*/ads/([0-9]+)/[0-9]+/clickfw"


def _count_metrics(requests: DataFrame, lateness: str | None) -> DataFrame:
    metrics = F.array(
        F.lit("REQ"),
        F.when(F.col("status").between(400, 599), "ERR"),
        F.concat(F.lit("AD#"), blank_to_null(F.regexp_extract("url", _AD_CLICK, 1))),
    )
    events = requests.select(
        "request_time", F.explode(metrics).alias("metric")
    ).dropna()
    counts = sessions.aggregate_by_tile(
        events, "metric", "request_time", 1, lateness, n=F.count("*")
    )
    return counts.withColumnRenamed("tile", "second")


def _as_messages(counts: DataFrame) -> DataFrame:
    """Format one message per second, keyed by epoch milliseconds: `MILLIS:(METRIC->N,...)`."""
    millis = (F.col("second") * 1000).cast("string")
    entries = F.array_join(
        F.sort_array(F.collect_list(F.concat_ws("->", "metric", "n"))), ","
    )
    return counts.groupBy(millis.alias("key")).agg(
        F.format_string("%s:(%s)", millis, entries).alias("value")
    )


def watch_web_metrics(
    lines: DataFrame,
    output_path: str,
    run: StreamRun,
    publish_to: Endpoint | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Count requests, errors and ad clicks per second in a `raw_line` stream.

    After each micro-batch, all metrics for every updated second are published, by default to
    `messages` under `output_path`.
    """
    spark = lines.sparkSession
    counts = _count_metrics(drop_malformed_lines(parse_web_requests(lines)), lateness)
    table = LiveTable(
        spark, f"{output_path}/metrics", counts.schema, ["second", "metric"]
    )
    publish = publisher(publish_to or Endpoint.parse(f"{output_path}/messages"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.update(batch_df, batch_id)
        affected_metrics = table.touched_by(table.changes.read([batch_id]), batch_id)
        publish(_as_messages(affected_metrics), batch_id)

    run.each_batch_reported(counts, "update", process_batch, output_path)
    return table.current().select(
        from_epoch_seconds("second").alias("event_second"), "metric", "n"
    )


@job
def stream_web_metrics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count requests, errors and ad clicks by type for each second of the request log."""
    output_path = resolve_output_dir(spark, "web-metrics", output_dir)
    lines = topic_stream(spark, data_dir, "weblogs")
    return watch_web_metrics(lines, output_path, StreamRun(f"{output_path}/checkpoint"))


def watch_active_sessions(
    lines: DataFrame,
    output_path: str,
    run: StreamRun,
    timeout_minutes: int = 2,
    lateness: str | None = None,
) -> DataFrame:
    """Count the sessions active at each second of a `raw_line` stream.

    While the stream runs, the counts can be queried through the `active_sessions` view.
    """
    if timeout_minutes < 1:
        raise ValueError(
            f"the session timeout must be at least 1 minute, not {timeout_minutes}"
        )
    timeout_seconds = timeout_minutes * 60
    requests = drop_malformed_lines(parse_web_requests(lines))

    def build_report(tiles: DataFrame) -> DataFrame:
        counts = sessions.active_counts_from_tiles(tiles, "session", timeout_seconds)
        return counts.withColumnRenamed("active", "active_sessions")

    tiles = sessions.presence_tiles(
        requests, "session", "request_time", timeout_seconds, lateness
    )
    return materialize_totals(
        tiles,
        ["session", "tile"],
        f"{output_path}/tiles",
        run,
        "active_sessions",
        build_report,
    )


@job
def stream_active_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    timeout_minutes: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Count active web sessions per second, expiring each after an inactivity timeout."""
    output_path = resolve_output_dir(spark, "active-sessions", output_dir)
    lines = topic_stream(spark, data_dir, "weblogs")
    return watch_active_sessions(
        lines, output_path, StreamRun(f"{output_path}/checkpoint"), timeout_minutes
    )


@job
def stream_ip_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Sessionize web requests by IP address, using an inactivity gap of `gap_minutes`."""
    output_path = resolve_output_dir(spark, "ip-sessions", output_dir)
    gap_seconds = gap_minutes * 60
    requests = drop_malformed_lines(
        parse_web_requests(topic_stream(spark, data_dir, "weblogs"))
    )
    return materialize_totals(
        sessions.activity_tiles(requests, "ip", "request_time", gap_seconds),
        ["ip", "tile"],
        f"{output_path}/tiles",
        StreamRun(f"{output_path}/checkpoint"),
        report=lambda tiles: sessions.sessions_from_tiles(tiles, "ip", gap_seconds),
    )
