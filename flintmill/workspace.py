"""Manage the shared directory for job checkpoints, staged files and default outputs."""

import os
import tempfile
import uuid
from urllib.parse import urlsplit
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.session import is_single_process, overridden, shuffle_partitions
from flintmill.storage import hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

_STORED_AT: WeakKeyDictionary = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a single-process session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="flintmill-")
    if is_single_process(spark) and not urlsplit(shared_dir).scheme:
        shared_dir = os.path.abspath(shared_dir)
    if urlsplit(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, name: str, chosen: str | None = None
) -> str:
    """Return a job's output directory: `chosen`, or a unique path under the shared directory."""
    if chosen is not None:
        return str(chosen).rstrip("/")
    return f"{shared_folder(spark)}/flintmill/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so the result survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_min_tasks(df: DataFrame, min_tasks: int) -> DataFrame:
    """Materialize `df` with at least `min_tasks` partitions in each shuffle that Spark plans."""
    spark = df.sparkSession
    shuffle_conf = {
        "spark.sql.shuffle.partitions": max(min_tasks, shuffle_partitions(spark)),
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with overridden(spark, shuffle_conf):
        return materialize(df)


def store_table(df: DataFrame, superseding: DataFrame | None = None) -> DataFrame:
    """Materialize `df` as Parquet, which is compact and gives the planner accurate size statistics.

    A checkpoint inherits Spark's size estimate. Iterative self-joins repeatedly square that
    estimate until planning stalls on arithmetic with millions of digits. In such loops, pass the
    previous iteration's table as `superseding` to delete it once the new one is written.
    """
    path = resolve_output_dir(df.sparkSession, "table")
    df.write.parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _STORED_AT[stored_df] = path
    if superseding is not None:
        delete_stored_table(superseding)
    return stored_df


def delete_stored_table(stored_df: DataFrame) -> None:
    """Delete the files of a `store_table` result from this run. It must no longer be in use."""
    path, fs = hadoop_path(stored_df.sparkSession, _STORED_AT.pop(stored_df))
    fs.delete(path, True)


def materialize_with_metrics(
    df: DataFrame, keep: Column | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and compute numeric or boolean aggregate `metrics` in the same pass.

    Metrics cover all input rows, even when the `keep` predicate filters the materialized output.
    """
    # Use named metrics because, in Spark 4.1, using an `Observation` object leaves the whole
    # session unable to apply binary classification models.
    observed_df = df.observe(
        "measures", *(expr.alias(name) for name, expr in metrics.items())
    )
    filtered_df = observed_df if keep is None else observed_df.filter(keep)
    materialized_df = materialize(filtered_df)
    metrics_row = filtered_df._jdf.queryExecution().observedMetrics().apply("measures")
    return materialized_df, {name: metrics_row.get(i) for i, name in enumerate(metrics)}


def materialize_counted(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows, or only those matching `condition` if given."""
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialized_df, metrics = materialize_with_metrics(df, n=count_expr)
    return materialized_df, metrics["n"]
