"""Custom row writers for sinks that have no Spark connector.

Spark retries failed tasks, so writers must be idempotent.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from flintmill.sources.file_trees import resolve_filesystem

_BUFFER_BYTES = 1024 * 1024


class PartitionWriter(Protocol):
    """Interface for writing the rows of a single partition."""

    def write(self, row: dict) -> None:
        """Write one row, given as a dict keyed by column name."""

    def close(self, error: BaseException | None) -> str | None:
        """Commit the write, or abort it if `error` is set. Return an optional commit message."""


def write_partitions(
    df: DataFrame, open_writer: Callable[[int], PartitionWriter]
) -> list[str]:
    """Write each partition with `open_writer(partition_id)`, closing the writer even on failure.

    Returns the commit messages of the successful writers, at most one per partition.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = open_writer(TaskContext.get().partitionId())
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    writer.write(row)
        except BaseException as error:
            writer.close(error)
            raise
        yield pa.record_batch({"receipt": pa.array([writer.close(None)], pa.string())})

    return [
        row["receipt"]
        for row in df.mapInArrow(write_partition, "receipt string").dropna().collect()
    ]


def for_each_row(df: DataFrame, callback: Callable[[dict], object]) -> None:
    """Call `callback` for every row, on the executors."""

    class CallbackWriter:
        def write(self, row: dict) -> None:
            callback(row)

        def close(self, error: BaseException | None) -> None:
            return None

    write_partitions(df, lambda _: CallbackWriter())


class JsonLinesWriter:
    """Writes a partition to a JSON Lines file in `folder`, which must be a `qualified_path`.

    Rows go to a temporary file that is renamed on commit, so a retry replaces the earlier attempt.
    The commit message is the path of the final file.
    """

    def __init__(self, folder: str, partition_id: int):
        self._storage, dir_path = resolve_filesystem(folder)
        file_name = f"part-{partition_id:05}.json"
        self._receipt = f"{folder}/{file_name}"
        self._final = f"{dir_path}/{file_name}"
        self._draft = f"{dir_path}/.{uuid.uuid4().hex}"
        self._storage.create_dir(dir_path)
        self._output = self._storage.open_output_stream(
            self._draft, None, _BUFFER_BYTES
        )
        self._encode = json.JSONEncoder(default=str).encode

    def write(self, row: dict) -> None:
        self._output.write(f"{self._encode(row)}\n".encode())

    def close(self, error: BaseException | None) -> str | None:
        self._output.close()
        if error is not None:
            self._storage.delete_file(self._draft)
            return None
        self._storage.move(self._draft, self._final)
        return self._receipt
