"""Streaming sinks. Each micro-batch writes to its own directory, so retries are idempotent."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from flintmill.functions.columns import record
from flintmill.operators.ranking import latest_per_key
from flintmill.sources.files import read_files, write_files
from flintmill.sources.literals import from_records
from flintmill.storage import matching_names
from flintmill.streaming.runs import BatchHandler, StreamRun
from flintmill.streaming.sources import Endpoint

MAX_COMPLETE_MODE_ROWS = 100_000
_MAX_LISTED_KEYS = 256


@dataclass(frozen=True)
class BatchFolders:
    """Micro-batch output, stored as `batch=N` Parquet partitions under `path`."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one batch to its partition."""
        write_files(batch_df.select(self.schema.names), f"{self.path}/batch={batch_id}")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all by default, including the `batch` partition column."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not selected_ids:
            return from_records(self.spark, [], schema)
        paths = [f"{self.path}/batch={batch_id}" for batch_id in selected_ids]
        return read_files(self.spark, paths, schema=schema, basePath=self.path)

    def before(self, batch_id: int) -> DataFrame:
        """Read the batch preceding `batch_id`. The result is empty for the first batch."""
        return self.read([batch_id - 1] if batch_id else []).drop("batch")

    def batch_ids(self) -> list[int]:
        """Return the IDs of the batches written so far."""
        names = matching_names(self.spark, f"{self.path}/batch=*")
        return [int(name.removeprefix("batch=")) for name in names]


@dataclass(frozen=True)
class LiveTable:
    """A keyed merge-on-read table that a stream updates by writing only the changed rows.

    Periodic full snapshots limit the number of batches a read must merge. If a batch can contain
    several rows per key, the row with the highest `sequence` is the current one.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    sequence: Sequence[str] = ()
    batches_per_snapshot: int = 32

    @property
    def changes(self) -> BatchFolders:
        """The changelog of all rows ever written."""
        return BatchFolders(self.spark, f"{self.path}/changes", self.schema)

    @property
    def _snapshots(self) -> BatchFolders:
        return BatchFolders(self.spark, f"{self.path}/snapshots", self.schema)

    def update(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows changed by a batch, and write a snapshot if one is due."""
        if batch_id == 0 and any(self.changes.batch_ids()):
            raise ValueError(
                f"{self.path} holds the batches of a run with another checkpoint"
            )
        self.changes.write(changes_df.sortWithinPartitions(*self.keys), batch_id)
        if batch_id > 0 and batch_id % self.batches_per_snapshot == 0:
            self._snapshots.write(self.current(batch_id).orderBy(*self.keys), batch_id)

    def current(self, batch_id: int | None = None) -> DataFrame:
        """Return the table as of `batch_id`, which defaults to the latest batch."""
        if batch_id is None:
            batch_id = max(self.changes.batch_ids(), default=-1)
        return self._newest(self._history(batch_id), batch_id)

    def touched_by(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows of `current` whose first key column matches a non-null key in `df`.

        Files are sorted by key, so an IN filter for a few keys, or a range filter for many, lets
        the scan skip the rest of the table.
        """
        key = self.keys[0]
        keys_df = df.select(key).dropna().distinct()
        key_values = [value for (value,) in keys_df.take(_MAX_LISTED_KEYS + 1)]
        if len(key_values) <= _MAX_LISTED_KEYS:
            return self._newest(
                self._history(batch_id).filter(F.col(key).isin(key_values)), batch_id
            )
        in_range = F.col(key).between(*df.agg(F.min(key), F.max(key)).first())
        matched_df = (
            self._history(batch_id).filter(in_range).join(keys_df, key, "left_semi")
        )
        return self._newest(matched_df, batch_id)

    def _history(self, batch_id: int) -> DataFrame:
        snapshot_id = (
            (batch_id - 1) // self.batches_per_snapshot * self.batches_per_snapshot
        )
        if snapshot_id <= 0:
            return self.changes.read(range(batch_id + 1))
        return self._snapshots.read([snapshot_id]).union(
            self.changes.read(range(snapshot_id + 1, batch_id + 1))
        )

    def _newest(self, history_df: DataFrame, batch_id: int) -> DataFrame:
        if batch_id > 0 or self.sequence:
            history_df = latest_per_key(
                history_df, self.keys, ["batch", *self.sequence]
            )
        return history_df.select(self.schema.names)


def start_complete_mode_query(
    agg_df: DataFrame, run: StreamRun, table_name: str | None = None
) -> StreamingQuery:
    """Start a complete-mode query that writes to the in-memory table `table_name` or the console.

    Each batch collects the full result on the driver, so it must not have more than
    `MAX_COMPLETE_MODE_ROWS` rows.
    """
    writer = agg_df.writeStream.outputMode("complete")
    if table_name is None:
        writer = writer.format("console").options(
            numRows=MAX_COMPLETE_MODE_ROWS, truncate=False
        )
    else:
        writer = writer.format("memory").queryName(table_name)
    return run.start(agg_df.sparkSession, writer)


def materialize_totals(
    agg_df: DataFrame,
    keys: Sequence[str],
    path: str,
    run: StreamRun,
    view_name: str | None = None,
    report: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert a streaming aggregate into a `LiveTable`; return `report` applied to its final state.

    If `view_name` is given, that temporary view is refreshed with the report after each batch.
    """
    table = LiveTable(agg_df.sparkSession, path, agg_df.schema, keys)

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        table.update(changes_df, batch_id)
        if view_name is not None:
            report(table.current(batch_id)).createOrReplaceTempView(view_name)

    run.each_batch(agg_df, "update", process_batch)
    return report(table.current())


def as_kafka_records(df: DataFrame) -> DataFrame:
    """Convert rows to Kafka records of `key` and `value`, with other columns as string headers."""
    headers = (
        record(key=F.lit(name), value=F.col(name).cast("string").cast("binary"))
        for name in df.columns
        if name not in ("key", "value")
    )
    headers_array = F.array(*headers).cast("array<struct<key: string, value: binary>>")
    return df.select("key", "value", headers_array.alias("headers"))


def publisher(target: Endpoint) -> BatchHandler:
    """Return a handler that publishes `key`/`value` rows to a Kafka topic or batch directories.

    File output is exactly-once. Kafka is at-least-once: a batch may be resent after a failure.
    """
    options = dict(target.options)
    if target.source == "text":
        return lambda df, batch_id: write_files(
            df, f"{options['path']}/batch={batch_id}"
        )
    topic = options.pop("subscribe", "")
    if target.source != "kafka" or not topic or "," in topic:
        raise ValueError("messages can be published to a folder or to one Kafka topic")
    return lambda df, _: as_kafka_records(df).write.save(
        format="kafka", topic=topic, **options
    )
