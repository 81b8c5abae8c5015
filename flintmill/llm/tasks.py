"""Memory-bounded Python execution in Spark tasks: sliced Arrow UDFs and sharded index probes."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from flintmill.llm.arrays import find_run_bounds
from flintmill.operators.joins import Lookup
from flintmill.operators.skew import row_salt
from flintmill.session import ROWS_PER_BLOCK, shuffle_partitions
from flintmill.workspace import store_table

SLICE_BYTES = 2**20
# A probe is only a few numbers, so this many fit in the memory budget of one regular row.
_PROBES_PER_ROW = 50


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about `slice_bytes` each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    for first, last in zip(*find_run_bounds(end_offsets // slice_bytes)):
        # Workers are reused, and Arrow's pool would retain memory freed by earlier slices and jobs.
        pa.default_memory_pool().release_unused()
        yield slice(first, last + 1)


def sliced_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create a UDF that calls `func` with Arrow arrays, one slice of the batch at a time.

    The first argument must contain non-null texts; their sizes determine the slice boundaries.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns)).cast(arrow_type)
            for row_slice in iter_slices(columns[0], slice_bytes)
        )
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    # Marked nondeterministic so Catalyst never duplicates the call into a filter on its result.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()


def per_text_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Like `sliced_arrow_udf`, but call `func` per row with the text and other Python values."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_slice(*columns: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in columns)
        return pa.array(list(map(func, *values)), arrow_type)

    return sliced_arrow_udf(process_slice, return_type)


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def repartition_round_robin(df: DataFrame, group_id_col: str) -> DataFrame:
    """Partition consecutively numbered groups round-robin, avoiding skew from hash collisions."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), F.col(group_id_col))


def probe_shards(
    shards: DataFrame,
    probes: DataFrame,
    probe_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    n_probes: Column,
) -> DataFrame:
    """Call `probe_func` with the single row of each index `shard` and the probes routed to it.

    `n_probes` is the number of probes a row represents. A hot shard is replicated across salt
    buckets (`lane`) that split its probes, so the input to each call stays bounded.
    """
    probes = store_table(probes)
    probes_per_lane = ROWS_PER_BLOCK.get(probes.sparkSession) * _PROBES_PER_ROW
    n_lanes = F.ceil(F.sum(n_probes) / probes_per_lane).cast("int")
    lane_counts = Lookup(probes.groupBy("shard").agg(n_lanes.alias("n_lanes")))

    def group_by_lane(df: DataFrame, lane: Column) -> GroupedData:
        salted = (
            lane_counts.join(df, ["shard"], "inner")
            .withColumn("lane", lane)
            .drop("n_lanes")
        )
        # Offset by shard id so the shards don't all start at the same partition.
        salted = salted.withColumn("lane", F.col("lane") + F.col("shard"))
        return repartition_round_robin(salted.toDF(*salted.columns), "lane").groupBy(
            "lane", "shard"
        )

    def probe_if_nonempty(shard: pa.Table, shard_probes: pa.Table) -> pa.Table:
        if shard.num_rows and shard_probes.num_rows:
            return probe_func(shard, shard_probes.combine_chunks())
        return pa.table({})

    shard_replicas = group_by_lane(
        shards, F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    )
    salted_probes = group_by_lane(
        probes, F.pmod(row_salt(probes), "n_lanes").cast("int")
    )
    return shard_replicas.cogroup(salted_probes).applyInArrow(probe_if_nonempty, schema)
