"""Text file I/O for whole documents, numbered lines and labelled sparse vectors (LIBSVM)."""

import csv

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flintmill.operators.cleaning import snake_case
from flintmill.operators.joins import join_lookup
from flintmill.sources.files import Paths, read_files, write_files
from flintmill.workspace import materialize


def decode_percent(text: Column) -> Column:
    """Decode percent-encoded text. Unlike in form decoding, plus signs are preserved."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def source_file_name() -> Column:
    """Return the name of each row's source file."""
    return decode_percent(F.col("_metadata.file_name"))


def read_documents(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each file as one row with its `file_name` and full `text`."""
    df = read_files(spark, paths, "text", wholetext=True)
    return df.select(
        source_file_name().alias("file_name"), F.col("value").alias("text")
    )


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read plain or compressed files as one row per line, with `file_name` and `raw_line`."""
    df = read_files(spark, paths, "text")
    return df.select(
        source_file_name().alias("file_name"), F.col("value").alias("raw_line")
    )


def read_csv_column(spark: SparkSession, paths: Paths, col_name: str) -> DataFrame:
    """Read one column as strings from CSV files with a common header and no multiline records.

    `col_name` is the header name in snake case. Lines without quotes are simply split on commas,
    which takes a third less time than full CSV parsing.
    """
    lines_df = read_files(spark, paths, "text").filter("value != ''")
    line = F.col("value")
    [header] = lines_df.first() or [col_name]
    col_names = [snake_case(name) for name in next(csv.reader([header]))]
    col_index = col_names.index(col_name)
    line_prefix = F.substring_index(
        F.concat(line, F.lit("," * col_index)), ",", col_index + 1
    )
    split_value = F.nullif(F.substring_index(line_prefix, ",", -1), F.lit(""))
    schema_ddl = ", ".join(f"field_{i} string" for i in range(len(col_names)))
    parsed_value = F.from_csv(line, schema_ddl, {"escape": '"'})[f"field_{col_index}"]
    value = F.when(line.contains('"'), parsed_value).otherwise(split_value)
    return lines_df.filter(line != header).select(value.alias(col_name))


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines like `read_lines`, adding a 1-based `line_no` within each file.

    Large files are still read in parallel. Each task numbers the lines of its own input split,
    and those numbers are offset by the line counts of the preceding splits.
    """
    split_keys = ["file_path", "file_block_start"]
    lines_df = materialize(
        read_files(spark, paths, "text").select(
            *(F.col("_metadata")[name].alias(name) for name in split_keys),
            source_file_name().alias("file_name"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("raw_line"),
        )
    )
    running_count = F.sum("n").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("n"), F.max("row").alias("last_row"))
        .select(*split_keys, (running_count - F.col("last_row")).alias("shift"))
    )
    return join_lookup(lines_df, offsets_df, split_keys, "inner").select(
        "file_name", (F.col("row") + F.col("shift")).alias("line_no"), "raw_line"
    )


def write_sparse_vectors(
    df: DataFrame, path: str, label_col: str, vector_col: str
) -> None:
    """Write LIBSVM lines (`label index:value ...`), omitting zeros and keeping full precision."""

    def format_entry(value: Column, index: Column) -> Column:
        return F.when(value != 0, F.concat_ws(":", index + 1, value.cast("double")))

    write_files(
        df.select(F.concat_ws(" ", label_col, F.transform(vector_col, format_entry))),
        path,
        "text",
    )


def read_sparse_vectors(spark: SparkSession, paths: Paths, size: int) -> DataFrame:
    """Read LIBSVM lines (`label index:value ...`) as `label` and a dense `vector` array.

    Specifying the vector `size` avoids an extra pass over the files.
    """
    df = read_files(spark, paths, "libsvm", numFeatures=size)
    return df.select("label", vector_to_array("features").alias("vector"))
