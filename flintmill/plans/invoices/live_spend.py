"""Streaming spend aggregations over invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.numbers import money_sum
from flintmill.plans import job
from flintmill.plans.invoices.inputs import invoice_lines, line_value
from flintmill.streaming.replay import stage_once
from flintmill.streaming.runs import StreamRun
from flintmill.streaming.sinks import BatchFolders, LiveTable, materialize_totals
from flintmill.streaming.sources import stream_files, stream_table
from flintmill.workspace import resolve_output_dir


@job
def stream_customer_daily_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate daily spend per customer from a CSV stream into the `customer_daily_spend` view.

    Increase `files_per_batch` to catch up on a large backlog. Restarting in the same directory
    resumes from the checkpoint, and fails if the source table has changed since it was staged.
    """
    base_dir = resolve_output_dir(spark, "daily-spend", output_dir)
    lines = invoice_lines(spark, data_dir).select(
        "customer_id", "invoice_date", "quantity", "unit_price"
    )
    stage_once(lines, f"{base_dir}/inbox", "lines", "csv", at_least=3)
    totals = (
        stream_files(spark, f"{base_dir}/inbox/*", "csv", lines.schema, files_per_batch)
        .filter(F.isnotnull("invoice_date"))
        .withColumn("window_start", F.window("invoice_date", "1 day")["start"])
        .groupBy("customer_id", "window_start")
        .agg(F.count("*").alias("n_lines"), money_sum(line_value()).alias("total_cost"))
    )
    keys = ["customer_id", "window_start"]
    run = StreamRun(f"{base_dir}/checkpoint")
    return materialize_totals(
        totals, keys, f"{base_dir}/totals", run, "customer_daily_spend"
    )


def watch_mean_spend(
    lines: DataFrame, threshold: int, base_dir: str, run: StreamRun
) -> DataFrame:
    """Track mean spend per country, writing means >= `threshold` to `alerts` after each batch."""
    spark = lines.sparkSession
    n_lines = F.count("*")
    total_spent = F.sum(line_value())
    means = (
        lines.filter(line_value().isNotNull())
        .groupBy("country")
        .agg(
            n_lines.alias("n_lines"),
            (total_spent.cast("double") / n_lines).alias("mean_spend"),
            (total_spent >= n_lines * threshold).alias("is_alert"),
        )
    )
    means_table = LiveTable(spark, f"{base_dir}/means", means.schema, ["country"])
    alert_sink = BatchFolders(spark, f"{base_dir}/alerts", means.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        means_table.update(batch_df, batch_id)
        alert_sink.write(means_table.current(batch_id).filter("is_alert"), batch_id)

    run.each_batch(means, "update", process_batch)
    return means_table.current()


@job
def stream_spend_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = 100,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each country's running mean spend per line and flag those at or above `threshold`."""
    base_dir = resolve_output_dir(spark, "spend-alerts", output_dir)
    lines = stream_table(spark, data_dir, "invoice_lines")
    return watch_mean_spend(
        lines, threshold, base_dir, StreamRun(f"{base_dir}/checkpoint")
    )
