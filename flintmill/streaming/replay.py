"""Stage a stored table in a streaming input directory and replay its rows in arrival order."""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flintmill.functions.numbers import floor_divide
from flintmill.session import ROWS_PER_BATCH_TASK
from flintmill.sources.files import stage_files, write_and_reopen, write_files
from flintmill.storage import matching_names, path_exists
from flintmill.streaming.runs import StreamRun
from flintmill.streaming.sources import stream_files

# Beyond this many slices, sorting once is cheaper than a full table scan per slice.
_MAX_UNSORTED_SLICES = 4


def stage_once(
    df: DataFrame, input_dir: str, name: str, file_format: str, at_least: int
) -> None:
    """Stage `df` in a subdirectory of `input_dir`, unless a previous run has already done so.

    The subdirectory name includes a checksum of the rows. A stream can't retract consumed input,
    so different data already staged under `name` raises an error rather than being left stale.
    """
    spark = df.sparkSession
    checksum = df.agg(F.sum(F.xxhash64(F.struct("*")).cast("decimal(28)"))).first()[0]
    subdir = f"{name}-{int(checksum or 0) % 2**64:016x}"
    if set(matching_names(spark, f"{input_dir}/{name}-*")) - {subdir}:
        raise ValueError(
            f"{input_dir} was filled from other input; choose a new output folder"
        )
    if not path_exists(spark, f"{input_dir}/{subdir}/_SUCCESS"):
        stage_files(df, f"{input_dir}/{subdir}", file_format, at_least)


def split_points_by_size(
    df: DataFrame, order_col: str, min_slices: int = 2
) -> list[int]:
    """Return split points sized for the cluster. Use when batching doesn't affect the result."""
    spark = df.sparkSession
    rows_per_batch = (
        ROWS_PER_BATCH_TASK.get(spark) * spark.sparkContext.defaultParallelism
    )
    n_slices = max(min_slices, math.ceil(df.count() / rows_per_batch))
    quantiles = [i / n_slices for i in range(1, n_slices)]
    split_points = (
        df.agg(F.percentile_approx(order_col, quantiles)).first()[0]
        if quantiles
        else None
    )
    return sorted(set(split_points or []))


def split_points_by_span(df: DataFrame, order_col: str, span: int) -> list[int]:
    """Return split points aligned to `span`, so a watermark drops the same rows on any cluster."""
    buckets = df.select(floor_divide(order_col, span)).distinct().collect()
    return [(bucket + 1) * span - 1 for (bucket,) in sorted(buckets)[:-1]]


def replay_in_order[Result](
    df: DataFrame,
    order_col: str,
    consume: Callable[[DataFrame, StreamRun], Result],
    work_dir: str,
    split_points: Sequence[int],
) -> Result:
    """Replay `df` as a file stream under `work_dir`, sliced by the non-null `order_col`.

    `split_points` are inclusive upper bounds. After each slice is written, `consume(stream, run)`
    resumes from its checkpoint and processes the new files; its last result is returned. Each
    slice is thus exactly one micro-batch regardless of its file count, and rows with equal
    `order_col` values share a batch. File modification times alone can't guarantee that.
    """
    if len(split_points) >= _MAX_UNSORTED_SLICES:
        df = write_and_reopen(df.orderBy(order_col), f"{work_dir}/sorted")

    input_dir = f"{work_dir}/inbox"
    run = StreamRun(f"{work_dir}/checkpoint")
    for lower, upper in pairwise([None, *split_points, None]):
        slice_df = df if lower is None else df.filter(F.col(order_col) > lower)
        slice_df = (
            slice_df if upper is None else slice_df.filter(F.col(order_col) <= upper)
        )
        write_files(
            slice_df, input_dir, mode="errorifexists" if lower is None else "append"
        )
        result = consume(
            stream_files(df.sparkSession, input_dir, "parquet", df.schema), run
        )
    return result
