"""Order-independent filters and running aggregations over the sensor stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.vectors import all_finite
from flintmill.plans import job
from flintmill.plans.sensors.inputs import AXES, READINGS
from flintmill.sources.tables import read_table
from flintmill.streaming.replay import stage_once
from flintmill.streaming.runs import StreamRun
from flintmill.streaming.sinks import LiveTable, materialize_totals
from flintmill.streaming.sources import stream_files, stream_table
from flintmill.workspace import resolve_output_dir, materialize

READING_SCHEMA = (
    "reading_id bigint, arrival_time bigint, creation_time bigint, user_name string, "
    "device string, device_model string, x double, y double, z double, activity string"
)


def watch_activity_counts(
    spark: SparkSession,
    input_path: str,
    job_dir: str,
    run: StreamRun,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count readings per activity in JSON files streamed from `input_path`, reporting each batch.

    By default, each micro-batch reads one file per core.
    """
    files_per_batch = files_per_batch or spark.sparkContext.defaultParallelism
    counts = (
        stream_files(spark, input_path, "json", READING_SCHEMA, files_per_batch)
        .groupBy("activity")
        .agg(F.count("*").alias("n_readings"))
    )
    table = LiveTable(spark, f"{job_dir}/counts", counts.schema, ["activity"])
    run.each_batch_reported(counts, "update", table.update, job_dir)
    return table.current()


@job
def stream_activity_counts_restart(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count readings per activity, restarting from the checkpoint halfway through the input.

    Rerunning the job with the same output directory is idempotent.
    """
    job_dir = resolve_output_dir(spark, "activity-counts", output_dir)
    readings = read_table(spark, data_dir, READINGS)
    mean_arrival_time = readings.agg(F.avg("arrival_time")).first()[0]
    is_early = F.col("arrival_time") <= mean_arrival_time

    input_dir = f"{job_dir}/inbox"
    run = StreamRun(f"{job_dir}/checkpoint")
    for name, predicate in (("early", is_early), ("late", ~is_early)):
        stage_once(readings.filter(predicate), input_dir, name, "json", at_least=2)
        counts = watch_activity_counts(spark, f"{input_dir}/*", job_dir, run)
    return counts


@job
def stream_stairs_filter(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Filter the stream to stair-climbing readings and append each to the output exactly once."""
    job_dir = resolve_output_dir(spark, "stairs", output_dir)
    stair_readings = (
        stream_table(spark, data_dir, READINGS)
        .filter(F.col("activity").contains("stairs"))
        .select(
            "reading_id", "activity", "device_model", "arrival_time", "creation_time"
        )
    )
    return StreamRun(f"{job_dir}/checkpoint").append_to(
        stair_readings, f"{job_dir}/readings"
    )


@job
def stream_cube_with_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cube running axis means by activity and device model, and join historical means."""
    job_dir = resolve_output_dir(spark, "sensor-cube", output_dir)
    keys = ["activity", "device_model"]
    # Each micro-batch rereads the static side of a join, so materialize it to aggregate only once.
    historical_means = materialize(
        read_table(spark, data_dir, READINGS)
        .filter(all_finite(AXES))
        .groupBy(*keys)
        .agg(F.avg("x").alias("history_mean_x"))
    )
    mean_exprs = [F.avg(axis).alias(f"mean_{axis}") for axis in AXES]
    grain = F.lit(["both", "activity", "model", "all"])[F.grouping_id()].alias("grain")
    cube = (
        stream_table(spark, data_dir, READINGS)
        .filter(all_finite(AXES))
        .cube(*keys)
        .agg(grain, F.count("*").alias("n_readings"), *mean_exprs)
        .join(historical_means, keys, "left")
        .select(
            "grain", *keys, "n_readings", "mean_x", "mean_y", "mean_z", "history_mean_x"
        )
    )
    return materialize_totals(
        cube, ["grain", *keys], f"{job_dir}/cube", StreamRun(f"{job_dir}/checkpoint")
    )
