"""Job input tables, each stored in the data directory as a `NAME.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from flintmill.functions.text import sql_name
from flintmill.storage import matching_names


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register each table in `data_dir` as a temporary view of the same name, for use in SQL."""
    for file_name in matching_names(spark, table_path(data_dir, "*")):
        table_name = file_name.removesuffix(".parquet")
        read_table(spark, data_dir, table_name).createOrReplaceTempView(
            sql_name(table_name)
        )
