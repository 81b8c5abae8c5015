"""Arrow-based helpers for applying user-defined functions to values, rows, batches and groups."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pandas.api.typing import DataFrameGroupBy
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from flintmill.functions.columns import ColumnOrName
from flintmill.operators.joins import with_group_totals
from flintmill.session import shuffle_partitions

FrameFunction = Callable[[pd.DataFrame], pd.DataFrame]
GroupFunction = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]
Summarizer = Callable[[DataFrameGroupBy], pd.DataFrame]

_PARTIALS_PER_MERGE = 64


def register_scalar_function(
    spark: SparkSession,
    name: str,
    function: Callable[..., object],
    return_type: DataType | str,
) -> Callable[..., Column]:
    """Register a scalar UDF for use in SQL and return it as a column function."""
    return spark.udf.register(name, F.udf(function, return_type, useArrow=True))


def register_table_function(
    spark: SparkSession,
    name: str,
    function: Callable[..., Iterable[tuple]],
    schema: str,
) -> Callable[..., DataFrame]:
    """Register a row-generating function as a UDTF, callable from SQL as `LATERAL name(...)`.

    Returns a function that takes `(df, *columns)` and lateral-joins each row of `df` to the UDTF's
    output for those columns.
    """

    class FunctionUDTF:
        def eval(self, *values: object) -> Iterator[tuple]:
            yield from function(*values)

    table_function = F.udtf(
        FunctionUDTF, returnType=schema, useArrow=True
    ).asDeterministic()
    spark.udtf.register(name, table_function)

    def apply_udtf(df: DataFrame, *columns: str) -> DataFrame:
        return df.lateralJoin(
            table_function(*(F.col(column).outer() for column in columns))
        )

    return apply_udtf


def map_batches(
    df: DataFrame, function: FrameFunction, schema: StructType | str
) -> DataFrame:
    """Call `function` on each batch of rows. It may return any number of rows."""
    return df.mapInPandas(lambda batches: map(function, batches), schema)


def map_with_group_totals(
    df: DataFrame,
    by: Sequence[str],
    function: FrameFunction,
    schema: StructType | str,
    **totals: Column,
) -> DataFrame:
    """Join the group aggregates in `totals` to each row, then call `function` on each batch.

    Supports groups of any size because no task has to hold an entire group.
    """
    return map_batches(with_group_totals(df, by, **totals), function, schema)


def map_groups(
    df: DataFrame,
    by: Sequence[str],
    function: FrameFunction,
    schema: StructType | str,
    max_group_rows: int = 1_000_000,
) -> DataFrame:
    """Call `function` on each whole group. Raise `ValueError` if any exceeds `max_group_rows`."""
    group_sizes_df = df.groupBy(*by).agg(F.count("*").alias("n_rows"))
    if oversized_groups := group_sizes_df.where(F.col("n_rows") > max_group_rows).take(
        1
    ):
        raise ValueError(
            f"group {oversized_groups[0].asDict()} is too large for one call; "
            "use map_with_group_totals or aggregate_groups"
        )
    return df.groupBy(*by).applyInPandas(lambda pdf: function(pdf), schema)


def map_sorted_groups(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    function: GroupFunction,
    schema: StructType | str,
) -> DataFrame:
    """Call `function` once per group, passing its sorted rows as an iterator of pandas DataFrames.

    It may yield any number of rows. Each group runs in a single task but need not fit in memory.
    """

    def apply_to_group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from function(batches)

    partitioned_df = df.repartition(shuffle_partitions(df.sparkSession), *by)
    return (
        partitioned_df.sortWithinPartitions(*by, *order_by)
        .groupBy(*by)
        .applyInPandas(apply_to_group, schema)
    )


def _summarize_groups(
    table: pa.Table, by: Sequence[str], function: Summarizer, agg_schema: pa.Schema
) -> pa.Table:
    """Aggregate to one row per group, in order of first appearance.

    Group keys stay in Arrow because converting them to pandas could lose precision.
    """
    indexed_keys = table.select(by).append_column(
        "_row", pa.array(np.arange(len(table)))
    )
    groups = indexed_keys.group_by(by).aggregate([("_row", "list"), ("_row", "min")])
    groups = groups.sort_by("_row_min")
    row_indices = groups["_row_list"].combine_chunks()
    group_ids = np.empty(len(table), np.int64)
    group_ids[row_indices.flatten()] = pc.list_parent_indices(row_indices)
    agg_pdf = function(table.to_pandas().groupby(group_ids))
    agg_table = pa.Table.from_pandas(agg_pdf, agg_schema, preserve_index=False)
    return pa.table(
        [*groups.select(by).columns, *agg_table.columns], [*by, *agg_schema.names]
    )


def aggregate_groups(
    df: DataFrame,
    by: Sequence[str],
    summarize: Summarizer,
    merge: Summarizer,
    summary_schema: str,
) -> DataFrame:
    """Run a custom aggregation over any number of groups of any size.

    Both functions take a pandas `DataFrameGroupBy` over a whole batch and return one row per
    group, like `agg`. `summarize` computes partial aggregates from input rows before the shuffle.
    `merge` combines partial aggregates and must also accept its own output.
    """
    agg_schema = StructType.fromDDL(summary_schema)
    schema = StructType([*(df.schema[key] for key in by), *agg_schema]).toNullable()
    arrow_agg_schema = to_arrow_schema(agg_schema)

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _summarize_groups(
                pa.table(batch), by, summarize, arrow_agg_schema
            ).to_batches()

    def merge_sorted_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            partials = pa.concat_tables([*pending, pa.table(batch)])
            merged = _summarize_groups(partials, by, merge, arrow_agg_schema)
            pending = [merged[-1:]]
            yield from merged[:-1].to_batches()
        for last_group in pending:
            yield from last_group.to_batches()

    agg_df = df.mapInArrow(summarize_batches, schema)
    n_salts = shuffle_partitions(df.sparkSession) // _PARTIALS_PER_MERGE
    # With many partitions, add a salted stage so one task doesn't merge all of a hot key's partials.
    salted_stages = [[*by, F.spark_partition_id() % n_salts]] if n_salts > 1 else []
    for partition_keys in (*salted_stages, by):
        sorted_df = agg_df.repartition(*partition_keys).sortWithinPartitions(*by)
        agg_df = sorted_df.mapInArrow(merge_sorted_batches, schema)
    return agg_df
