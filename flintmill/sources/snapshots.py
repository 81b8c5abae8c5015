"""Versioned table snapshots, each stored in its own Parquet directory.

An update writes the next version and leaves earlier ones readable. This is not a transaction
log: it assumes a single writer at a time.
"""

from pyspark.sql import DataFrame, SparkSession

from flintmill.sources.files import read_files, write_and_reopen


def save_version(df: DataFrame, root: str, version: int) -> DataFrame:
    """Write `df` as the given version and return a DataFrame backed by the written files."""
    return write_and_reopen(df, f"{root}/version={version}")


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """Read the table snapshot with the given version number."""
    return read_files(spark, f"{root}/version={version}")
