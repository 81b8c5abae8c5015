"""Run checkpointed streaming queries with an available-now or processing-time trigger."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from flintmill.session import is_single_process, overridden, get_unset_defaults
from flintmill.sources.files import write_files
from flintmill.sources.literals import from_records
from flintmill.sources.reports import write_report
from flintmill.storage import path_exists

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

_POLL_SECONDS = 5
_STREAMING = "org.apache.spark.sql.execution.streaming"
# On a cluster, use RocksDB to keep state off the JVM heap.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider"
}
# On a local disk, the default checkpoint file manager spawns several processes per file.
_SINGLE_PROCESS_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": False,
}


def _state_settings(spark: SparkSession) -> dict[str, object]:
    """Return defaults for the state store settings that the session hasn't set.

    Uses one state partition per core, because each partition commits a file per batch and they
    can't be coalesced later.
    """
    defaults = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        **(_SINGLE_PROCESS_SETTINGS if is_single_process(spark) else _CLUSTER_SETTINGS),
    }
    return get_unset_defaults(spark, defaults)


def _summarize_progress(progress: StreamingQueryProgress) -> dict[str, object]:
    summary = {
        "batch": progress.batchId,
        "input_rows": progress.numInputRows,
        "state_rows": sum(
            operator.numRowsTotal for operator in progress.stateOperators
        ),
        "milliseconds": progress.batchDuration,
    }
    for metrics in progress.observedMetrics.values():
        summary |= metrics.asDict()
    return summary


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming query, which resumes from `checkpoint` on restart.

    Without a trigger `interval`, such as "10 seconds", it processes the available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query in the background."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with overridden(spark, _state_settings(spark)):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def each_batch(
        self, stream: DataFrame, output_mode: str, handler: BatchHandler
    ) -> list[dict]:
        """Pass each batch to `handler`, which must be idempotent, and return per-batch progress."""
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler)
        return follow(self.start(stream.sparkSession, writer))

    def each_batch_reported(
        self,
        stream: DataFrame,
        output_mode: str,
        handler: BatchHandler,
        output_dir: str,
    ) -> None:
        """Run like `each_batch`, then write a report to `output_dir` that includes previous runs.

        While the stream runs, one record per batch is appended under `output_dir`/progress.
        """
        spark = stream.sparkSession
        path = f"{output_dir}/progress"

        def save_progress(summaries: list[dict]) -> None:
            progress_df = from_records(
                spark, [(json.dumps(s),) for s in summaries], "value string"
            )
            write_files(progress_df, path, "text", mode="append")

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler)
        follow(self.start(spark, writer), save_progress)
        rows = spark.read.text(path).collect() if path_exists(spark, path) else []
        summaries_by_id = {
            s["batch"]: s for s in (json.loads(row.value) for row in rows)
        }
        write_report(
            spark,
            output_dir,
            batches=[summaries_by_id[batch_id] for batch_id in sorted(summaries_by_id)],
        )

    def append_to(self, stream: DataFrame, path: str) -> DataFrame:
        """Append the stream to Parquet files with exactly-once semantics, and read them back."""
        spark = stream.sparkSession
        follow(
            self.start(spark, stream.writeStream.format("parquet").option("path", path))
        )
        return spark.read.schema(stream.schema).parquet(path)


def follow(
    query: StreamingQuery, on_progress: Callable[[list[dict]], None] | None = None
) -> list[dict]:
    """Log progress and pass it to `on_progress` until the query ends, then return all summaries."""
    summaries = []

    def poll_progress() -> None:
        last_batch_id = summaries[-1]["batch"] if summaries else -1
        recent = (
            _summarize_progress(p)
            for p in query.recentProgress
            if "addBatch" in p.durationMs
        )
        if new_summaries := [
            summary for summary in recent if summary["batch"] > last_batch_id
        ]:
            log.info("stream progress: %s", new_summaries)
            summaries.extend(new_summaries)
            if on_progress is not None:
                on_progress(new_summaries)

    try:
        while not query.awaitTermination(_POLL_SECONDS):
            poll_progress()
    finally:
        query.stop()
        poll_progress()
    return summaries
