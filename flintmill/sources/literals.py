"""Conversions between local Python data and small Spark DataFrames."""

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from flintmill.sources.files import Schema


def from_records(
    spark: SparkSession, records: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small, possibly empty, single-partition DataFrame with values cast to `schema`.

    Rows are embedded in the plan as literals, so unlike `createDataFrame` no Python worker starts.
    """
    row_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    rows = [F.struct(*map(F.lit, values)).cast(row_type) for values in records]
    df = spark.range(1, numPartitions=1).select(
        F.inline(F.array(*rows).cast(ArrayType(row_type)))
    )
    return df if rows else df.limit(0)


def to_pandas(df: DataFrame, max_rows: int = 100_000) -> pd.DataFrame:
    """Collect `df` to pandas, raising an error rather than truncating if it exceeds `max_rows`."""
    pandas_df = df.limit(max_rows + 1).toPandas()
    if len(pandas_df) > max_rows:
        raise ValueError(
            f"the result has more than {max_rows} rows; write it to files instead"
        )
    return pandas_df
