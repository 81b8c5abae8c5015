"""Helpers for iterative training: tasks compute partial sums and only the total is collected."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_for_cores(df: DataFrame) -> DataFrame:
    """Repartition evenly to a multiple of the core count, so no core is idle during a pass."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(df.rdd.getNumPartitions() // n_cores, 1) * n_cores)


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply `batch_fn` to each Arrow batch and sum its length-`size` results element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(size))
        yield pa.record_batch({"cell": np.arange(size), "value": partial_sum})

    sums = (
        df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    total = np.zeros(size)
    total[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def tiles(n_rows: int, rows_per_tile: int) -> Iterator[slice]:
    """Split a batch into contiguous row slices, e.g. so that each fits in the CPU cache."""
    return (
        slice(start, start + rows_per_tile) for start in range(0, n_rows, rows_per_tile)
    )
