"""Event-time windows and per-user state over the sensor stream, replayed in its original order.

Which late readings a watermark drops depends on micro-batch boundaries, so jobs that take
`lateness` run one batch per `batch_minutes` of arrival time. The other jobs run at least
`n_batches`, or more if cluster capacity requires it. Each job needs a fresh output directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import all_not_null
from flintmill.functions.dates import MICROS_PER_SECOND, from_epoch_micros, to_utc_ntz
from flintmill.functions.numbers import is_finite, zero_below
from flintmill.plans import job
from flintmill.plans.sensors.inputs import READINGS, event_micros
from flintmill.sources.tables import read_table
from flintmill.streaming import folds
from flintmill.streaming.deduplication import distinct_events
from flintmill.streaming.replay import (
    split_points_by_size,
    split_points_by_span,
    replay_in_order,
)
from flintmill.streaming.runs import StreamRun
from flintmill.streaming.sinks import materialize_totals
from flintmill.workspace import resolve_output_dir

_MILLIS_PER_MINUTE = 60_000
_NEGLIGIBLE_MEAN = 1e-9


def _timed_readings(spark: SparkSession, data_dir: str, order_col: str) -> DataFrame:
    """Load readings with an event time, adding `time`, `instant` and replay ordering columns."""
    readings = read_table(spark, data_dir, READINGS).filter(
        F.isnotnull("creation_time")
    )
    return readings.withColumns(
        {
            "time": event_micros(),
            "instant": F.timestamp_micros(event_micros()),
            "clock": F.col(order_col),
            "order": F.struct(order_col, "reading_id"),
        }
    )


@job
def stream_sliding_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    lateness: str = "30 minutes",
    batch_minutes: int = 240,
    output_dir: str | None = None,
) -> DataFrame:
    """Count readings per sliding event-time window, evicting state older than `lateness`."""
    job_dir = resolve_output_dir(spark, "sliding-counts", output_dir)

    def count_by_window(stream: DataFrame, run: StreamRun) -> DataFrame:
        window_counts = (
            stream.withWatermark("instant", lateness)
            .groupBy(F.window("instant", length, slide))
            .agg(F.count("*").alias("n_readings"))
            .select(
                to_utc_ntz("window.start").alias("window_start"),
                to_utc_ntz("window.end").alias("window_end"),
                "n_readings",
            )
        )
        return materialize_totals(
            window_counts, ["window_start"], f"{job_dir}/windows", run
        )

    readings = _timed_readings(spark, data_dir, "arrival_time").select(
        "clock", "instant"
    )
    split_points = split_points_by_span(
        readings, "clock", batch_minutes * _MILLIS_PER_MINUTE
    )
    return replay_in_order(readings, "clock", count_by_window, job_dir, split_points)


@job
def stream_deduplicate(
    spark: SparkSession,
    data_dir: str,
    *,
    lateness: str = "5 seconds",
    batch_minutes: int = 240,
    output_dir: str | None = None,
) -> DataFrame:
    """Count distinct events per user, evicting deduplication state older than `lateness`."""
    job_dir = resolve_output_dir(spark, "distinct-events", output_dir)

    def count_distinct_events(stream: DataFrame, run: StreamRun) -> DataFrame:
        events = distinct_events(stream, ["user_name"], "instant", lateness)
        counts = events.groupBy("user_name").agg(F.count("*").alias("n_events"))
        return materialize_totals(counts, ["user_name"], f"{job_dir}/counts", run)

    readings = _timed_readings(spark, data_dir, "arrival_time").select(
        "clock", "user_name", "instant"
    )
    split_points = split_points_by_span(
        readings, "clock", batch_minutes * _MILLIS_PER_MINUTE
    )
    return replay_in_order(
        readings, "clock", count_distinct_events, job_dir, split_points
    )


@job
def stream_activity_state(
    spark: SparkSession,
    data_dir: str,
    *,
    n_batches: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Track each user's current activity and its time range in an out-of-order stream."""
    job_dir = resolve_output_dir(spark, "activity-state", output_dir)
    readings = (
        _timed_readings(spark, data_dir, "arrival_time")
        .filter(all_not_null("user_name", "activity"))
        .select("clock", "order", "user_name", "time", F.col("activity").alias("label"))
    )
    track_activity = partial(
        folds.track_current_label, key="user_name", path=f"{job_dir}/users"
    )
    split_points = split_points_by_size(readings, "clock", n_batches)
    return (
        replay_in_order(readings, "clock", track_activity, job_dir, split_points)
        .current()
        .select(
            "user_name",
            F.col("label").alias("activity"),
            from_epoch_micros("started").alias("started_at"),
            from_epoch_micros("ended").alias("ended_at"),
        )
    )


@job
def stream_count_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 500,
    n_batches: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute mean `x` for each complete window of `size` consecutive readings per device."""
    job_dir = resolve_output_dir(spark, "count-windows", output_dir)
    readings = (
        _timed_readings(spark, data_dir, "creation_time")
        .filter(F.isnotnull("device") & is_finite("x"))
        .withColumnsRenamed({"x": "value", "reading_id": "row_id"})
        .select("clock", "order", "device", "value", "row_id")
    )
    aggregate = partial(
        folds.sum_count_windows, key="device", size=size, path=f"{job_dir}/blocks"
    )
    split_points = split_points_by_size(readings, "clock", n_batches)
    return replay_in_order(readings, "clock", aggregate, job_dir, split_points).select(
        "device",
        "block_no",
        F.col("last_id").alias("last_reading_id"),
        zero_below(F.col("total") / size, _NEGLIGIBLE_MEAN).alias("mean_x"),
    )


@job
def stream_capped_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = 5,
    max_readings: int = 1001,
    n_batches: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Return open and closed user sessions, split on an inactivity gap or at `max_readings`."""
    job_dir = resolve_output_dir(spark, "capped-sessions", output_dir)
    readings = (
        _timed_readings(spark, data_dir, "creation_time")
        .filter(F.isnotnull("user_name") & is_finite("x"))
        .withColumnsRenamed({"x": "value", "activity": "label"})
        .select("clock", "order", "user_name", "time", "value", "label")
    )
    sessionize = partial(
        folds.cut_capped_sessions,
        key="user_name",
        gap=gap_seconds * MICROS_PER_SECOND,
        max_rows=max_readings,
        path=f"{job_dir}/sessions",
    )
    split_points = split_points_by_size(readings, "clock", n_batches)
    sessions = replay_in_order(readings, "clock", sessionize, job_dir, split_points)
    closed_sessions = sessions.changes.read().filter("is_closed").drop("batch")
    return closed_sessions.union(sessions.current().filter(~F.col("is_closed"))).select(
        "user_name",
        "session_no",
        from_epoch_micros("started").alias("started_at"),
        from_epoch_micros("ended").alias("ended_at"),
        F.col("n").alias("n_readings"),
        zero_below(F.col("total") / F.col("n"), _NEGLIGIBLE_MEAN).alias("mean_x"),
        F.col("labels").alias("activities"),
    )
