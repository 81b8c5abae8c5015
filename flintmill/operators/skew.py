"""Hot key detection, salting and repartitioning to mitigate data skew."""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from flintmill.functions.text import sql_name
from flintmill.session import (
    HOT_KEY_MIN_ROWS,
    KEYS_PER_TASK,
    ROWS_PER_BLOCK,
    shuffle_partitions,
)
from flintmill.workspace import materialize_with_metrics

# A task that fuses several stages uses more memory per row, so it gets half as many rows.
_TASKS_PER_PARTITION = 2
# Colocate a key's rows only if they are at most this fraction of the average rows per task.
_MAX_COLOCATED_FRACTION = 0.25


def hot_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame | None:
    """Return the keys with more rows than an average shuffle partition, or None if there are none.

    A hot key must also exceed `HOT_KEY_MIN_ROWS`. `_shares` is the number of average partitions it
    fills. There are always fewer hot keys than shuffle partitions, so the result is safe to
    broadcast. For pre-aggregated input, `weight` names the row count column.
    """
    spark, n_rows = df.sparkSession, F.col("_rows")
    min_rows = HOT_KEY_MIN_ROWS.get(spark)
    counts = df.groupBy(*keys).agg(
        (F.sum(weight) if weight else F.count("*")).alias("_rows")
    )
    candidates, metrics = materialize_with_metrics(
        counts, keep=n_rows > min_rows, total=F.sum(n_rows), largest=F.max(n_rows)
    )
    avg_partition_rows = (metrics["total"] or 0) / shuffle_partitions(spark)
    if (metrics["largest"] or 0) <= max(min_rows, avg_partition_rows):
        return None
    partitions_needed = F.ceil(n_rows / avg_partition_rows).cast("int").alias("_shares")
    return candidates.filter(n_rows > avg_partition_rows).select(
        *keys, partitions_needed
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in on}
    conditions = (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def apply_partitioned_by_key(
    df: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `func` after one shuffle by `keys`, which all of its aggregations and joins reuse.

    `func` must process each key independently. `key_counts` holds the `n_rows` of each key. Hot
    keys skip the repartition and go through `func` with its usual shuffles. There are never more
    than a few of them per task, so they are safe to broadcast.
    """
    spark = df.sparkSession
    total_rows, max_rows = (
        n or 0 for n in key_counts.agg(F.sum("n_rows"), F.max("n_rows")).first()
    )
    n_blocks = total_rows // ROWS_PER_BLOCK.get(spark) + 1
    n_tasks = min(n_blocks, _TASKS_PER_PARTITION * shuffle_partitions(spark))
    threshold = max(
        HOT_KEY_MIN_ROWS.get(spark), _MAX_COLOCATED_FRACTION * total_rows / n_tasks
    )
    if max_rows <= threshold:
        return func(df.repartition(n_tasks, *keys))
    skewed_keys = F.broadcast(
        key_counts.filter(F.col("n_rows") > threshold).select(*keys)
    )
    non_skewed = join_null_safe(df, skewed_keys, keys, "left_anti").repartition(
        n_tasks, *keys
    )
    return func(non_skewed).unionByName(
        func(join_null_safe(df, skewed_keys, keys, "left_semi"))
    )


def row_salt(df: DataFrame) -> Column:
    """Return a hash-based salt that also separates duplicate rows from different input partitions.

    The salt doesn't depend on row order, so partition assignment is stable across task retries.
    """
    hashable_cols = [
        sql_name(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)


def spread(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work.

    Scanning a few small files yields only a few tasks. Input that already has enough parallelism
    is returned unchanged, so this never shuffles large tables.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    if (
        0 < len(scan.inputFiles()) < parallelism
        and scan.rdd.getNumPartitions() <= parallelism
    ):
        return scan.repartition(parallelism, *keys)
    return scan


def repartition_for_key_count(df: DataFrame, n_keys: Column) -> tuple[DataFrame, int]:
    """Repartition rows that each yield `n_keys` keys, so that each task can aggregate in memory.

    Spark sizes scan partitions by bytes on disk, regardless of how the rows expand. This counts
    keys per partition in an extra pass, and shuffles only if one exceeds `KEYS_PER_TASK`.
    Returns the DataFrame and the number of partitions of that size needed to hold all keys.
    """
    limit = KEYS_PER_TASK.get(df.sparkSession)
    loads = df.groupBy(F.spark_partition_id().alias("task")).agg(
        F.sum(n_keys).alias("load")
    )
    n_tasks, total_keys, max_keys = loads.agg(
        F.count("*"), F.sum("load"), F.max("load")
    ).first()
    partitions_needed = math.ceil((total_keys or 0) / limit)
    if (max_keys or 0) > limit:
        df = df.repartition(max(n_tasks, partitions_needed), row_salt(df))
    return df, partitions_needed


def partition_profile(df: DataFrame, key: str) -> DataFrame:
    """Return the row count and key range of each non-empty partition, to help diagnose skew."""
    return df.groupBy(F.spark_partition_id().alias("partition_no")).agg(
        F.count("*").alias("n_rows"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
    )
