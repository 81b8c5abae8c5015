"""File readers, writers and layout helpers, configured for lossless round trips.

Writers overwrite existing output unless given another `mode`, so jobs are safe to rerun.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flintmill.operators.joins import join_lookup
from flintmill.operators.skew import row_salt
from flintmill.session import overridden, shuffle_partitions
from flintmill.storage import qualified_path

Paths = str | Sequence[str]
Schema = StructType | str

_MIN_ROWS_TO_SPLIT = 200_000
_MIN_BYTES_PER_TASK = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Spark's defaults trim CSV text, escape quotes with a backslash and drop microseconds.
WRITE_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **_MICROSECOND_TIMESTAMP_OPTIONS,
    },
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
}
# A null sentinel absent from the data makes unquoted empty fields null and quoted ones empty.
READ_OPTIONS = {
    "csv": {"header": True, "escape": '"', "nullValue": "\uffff no value \uffff"}
}


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    **options: object,
) -> None:
    """Write CSV, JSON, Parquet, ORC, text or any installed format, passing `options` to Spark."""
    writer = df.write.format(file_format).mode(mode).partitionBy(list(partition_by))
    writer.options(**{**WRITE_OPTIONS.get(file_format, {}), **options}).save(path)


def read_files(
    spark: SparkSession,
    paths: Paths,
    file_format: str = "parquet",
    schema: Schema | None = None,
    **options: object,
) -> DataFrame:
    """Read files, directories or glob patterns.

    CSV with embedded line breaks needs `multiLine=True`, which limits reads to one task per file.
    `mode="FAILFAST"` fails on a malformed record and `mode="DROPMALFORMED"` skips it.
    """
    reader = spark.read.format(file_format)
    reader = reader.options(**{**READ_OPTIONS.get(file_format, {}), **options})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(paths if isinstance(paths, str) else list(paths))


def write_and_reopen(
    df: DataFrame, path: str, file_format: str = "parquet", **options: object
) -> DataFrame:
    """Write `df` and read it back with the same schema."""
    write_files(df, path, file_format, **options)
    return read_files(df.sparkSession, path, file_format, df.schema, **options)


def read_inferred(
    spark: SparkSession,
    paths: Paths,
    file_format: str = "csv",
    keep_as_text: Sequence[str] = (),
    infer_from: Paths | None = None,
    sampling_ratio: float = 1.0,
    **options: object,
) -> DataFrame:
    """Read files using schema inference.

    Inference takes an extra pass over the data. To reduce its cost, set `infer_from` (for example,
    to one representative file) or lower `sampling_ratio`. Columns in `keep_as_text` are read as
    strings even if their values look numeric.
    """
    inference_options = {
        "inferSchema": True,
        "samplingRatio": sampling_ratio,
        **options,
    }
    schema = read_files(
        spark, infer_from or paths, file_format, **inference_options
    ).schema
    text_cols = {name.lower() for name in keep_as_text}
    fields = [
        StructField(f.name, StringType()) if f.name.lower() in text_cols else f
        for f in schema
    ]
    return read_files(spark, paths, file_format, StructType(fields), **options)


def has_format(spark: SparkSession, file_format: str) -> bool:
    """Return whether the module for an optional built-in format, such as Avro, is installed."""
    try:
        spark.read.format(file_format).schema("probe int").load([])
    except AnalysisException as error:
        if "Failed to find" not in str(error):
            raise
        return False
    return True


def stage_files(
    df: DataFrame, path: str, file_format: str, at_least: int = 4, **options: object
) -> None:
    """Stage `df` as multiple files, shuffling only if it has few input files and partitions."""
    if len(df.inputFiles()) < at_least and df.rdd.getNumPartitions() <= at_least * 2:
        df = df.repartition(at_least)
    write_files(df, path, file_format, **options)


def rebalance_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance by `columns` to reduce small output files. Spark splits oversized partitions."""
    return df.hint("rebalance", *columns)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    max_rows_per_file: int = 0,
    **options: object,
) -> DataFrame:
    """Write `df` partitioned by the `partition_by` columns and read it back.

    Null and empty-string partition values share a directory and are both read back as null.
    """
    options["maxRecordsPerFile"] = max_rows_per_file
    rebalanced_df = rebalance_by(df, partition_by)
    # File-open overhead dominates small writes, so even small datasets benefit from many tasks.
    with overridden(df.sparkSession, {_MIN_BYTES_PER_TASK: 1024}):
        write_files(
            rebalanced_df, path, file_format, partition_by=partition_by, **options
        )
    return read_files(df.sparkSession, path, file_format, df.schema, **options)


def compact(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    row_counts: DataFrame,
    max_rows_per_file: int = 5_000_000,
    compression: str = "zstd",
) -> DataFrame:
    """Compact `df` into a few compressed Parquet files per partition and read it back.

    `row_counts` holds the `partition_by` columns followed by each partition's approximate row
    count. Each partition uses one task per output file, so a small partition yields a single file.
    """
    n_rows = F.col(row_counts.columns[-1])
    n_tasks = shuffle_partitions(df.sparkSession)
    avg_rows_per_task = (row_counts.agg(F.sum(n_rows)).first()[0] or 0) / n_tasks
    rows_per_file = min(max(avg_rows_per_task, _MIN_ROWS_TO_SPLIT), max_rows_per_file)
    n_files = F.greatest(F.ceil(n_rows / rows_per_file), F.lit(1)).alias("_files")
    joined_df = join_lookup(
        df, row_counts.select(*partition_by, n_files), partition_by, null_safe=True
    )
    # Assign a partition's files to consecutive task IDs so that they don't share a task.
    task_id = F.hash(*partition_by).cast("long") + F.pmod(row_salt(df), "_files")
    joined_df = joined_df.withColumn(
        "_task", F.pmod(task_id, F.lit(n_tasks)).cast("int")
    )
    output_df = joined_df.repartitionById(n_tasks, "_task")
    write_files(
        output_df.select(df.columns),
        path,
        partition_by=partition_by,
        compression=compression,
    )
    return read_files(df.sparkSession, path, schema=df.schema)


def with_file_path(df: DataFrame, output_col: str = "file_path") -> DataFrame:
    """Add each row's source file path to a file-backed DataFrame."""
    return df.withColumn(output_col, df.metadataColumn("_metadata")["file_path"])


def row_id_columns(spark: SparkSession, root: str) -> list[Column]:
    """Return the relative file path and row index that identify each Parquet row under `root`.

    The pair is unique and remains stable if the table is moved.
    """
    depth = len(re.split("/+", qualified_path(spark, root)))
    relative_path = F.get(F.split("_metadata.file_path", "/+", depth + 1), depth)
    return [relative_path, F.col("_metadata.row_index")]


def delimited_options(separator: str) -> Mapping[str, object]:
    """Return CSV options for delimited text with no header and minimal quoting."""
    return {"sep": separator, "header": False}
