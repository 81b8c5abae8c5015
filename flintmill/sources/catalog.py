"""Manage databases, tables and views in the session catalog."""

import hashlib
import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from flintmill.functions.text import sql_name, sql_string
from flintmill.session import overridden, shuffle_partitions
from flintmill.sources.files import READ_OPTIONS, rebalance_by
from flintmill.storage import path_exists

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@dataclass(frozen=True)
class Database:
    """A database in the catalog. Methods take unqualified table names."""

    spark: SparkSession
    name: str
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, location: str, name: str | None = None) -> Self:
        """Create the database if it doesn't exist, storing its managed tables under `location`.

        The default `name` is derived from the location, so runs in different locations don't collide.
        """
        name = name or "flintmill_" + hashlib.sha256(location.encode()).hexdigest()[:12]
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(name)} LOCATION {sql_string(location)}"
        )
        return cls(spark, name, location)

    def qualified(self, table: str) -> str:
        """Return the database-qualified table name, quoted for SQL."""
        return sql_name(self.name, table)

    def tables(self) -> list[str]:
        """Return the sorted names of all non-temporary tables and views."""
        rows = self.spark.sql(f"SHOW TABLES IN {sql_name(self.name)}").collect()
        return sorted(row["tableName"] for row in rows if not row["isTemporary"])

    def kind(self, table: str) -> str | None:
        """Return the table type (MANAGED, EXTERNAL or VIEW), or None if it doesn't exist."""
        catalog = self.spark.catalog
        name = self.qualified(table)
        return catalog.getTable(name).tableType if catalog.tableExists(name) else None

    def read(self, table: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.qualified(table))

    def save(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Save `df` as a managed Parquet table, overwriting any existing one, and read it back."""
        output_df = rebalance_by(df, partition_by) if partition_by else df
        writer = (
            output_df.write.format("parquet")
            .mode("overwrite")
            .partitionBy(list(partition_by))
        )
        return self._save(writer, table)

    def save_bucketed(
        self, df: DataFrame, table: str, n_buckets: int, keys: Sequence[str]
    ) -> DataFrame:
        """Save `df` bucketed by `keys`. Identically bucketed tables join on them without a shuffle."""
        # With a multiple of the bucket count, each task holds one bucket and writes one file.
        n_tasks = n_buckets * math.ceil(shuffle_partitions(self.spark) / n_buckets)
        writer = (
            df.repartition(n_tasks, *keys).write.format("parquet").mode("overwrite")
        )
        return self._save(writer.bucketBy(n_buckets, *keys).sortBy(*keys), table)

    def create_managed(
        self,
        table: str,
        schema: StructType,
        comment: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create a Parquet table if it doesn't exist."""
        unmanaged_path = self._left_behind(table)
        location = f"LOCATION {sql_string(unmanaged_path)}" if unmanaged_path else ""
        partition_clause = f"PARTITIONED BY ({', '.join(map(sql_name, partition_by))})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({schema.toDDL()}) USING parquet "
            f"{partition_clause if partition_by else ''} {location} COMMENT {sql_string(comment)}"
        )

    def create_external(
        self,
        table: str,
        path: str,
        file_format: str = "parquet",
        schema: StructType | None = None,
        **options: object,
    ) -> DataFrame:
        """Create or replace an external table over the files at `path`."""
        merged_options = {**READ_OPTIONS.get(file_format, {}), **options}
        self.drop_external(table)
        return self.spark.catalog.createTable(
            self.qualified(table),
            path,
            file_format,
            schema,
            **{key: str(value) for key, value in merged_options.items()},
        )

    def drop_external(self, table: str) -> None:
        """Drop an external table if it exists, preserving its data files."""
        if self.kind(table) not in ("EXTERNAL", None):
            raise ValueError(f"{self.qualified(table)} is not an external table")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    def create_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a view and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")
        return self.read(view)

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to a table. Columns are matched by name, not by position."""
        self._aligned(df, table).write.insertInto(self.qualified(table))

    def replace_contents(self, df: DataFrame, table: str) -> None:
        """Overwrite all rows of a table."""
        self._overwrite(df, table, "static")

    def replace_partitions(self, df: DataFrame, table: str) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._overwrite(df, table, "dynamic")

    def add_partition(
        self, table: str, values: Mapping[str, object], path: str
    ) -> None:
        """Register `path` as a table partition, unless that partition already exists."""
        spec = ", ".join(
            f"{sql_name(key)} = {sql_string(str(v))}" for key, v in values.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} "
            f"ADD IF NOT EXISTS PARTITION ({spec}) LOCATION {sql_string(path)}"
        )
        self.spark.catalog.refreshTable(self.qualified(table))

    def discover_partitions(self, table: str) -> list[str]:
        """Register partition directories missing from the catalog and return all partitions."""
        self.spark.catalog.recoverPartitions(self.qualified(table))
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}")
        return [row["partition"] for row in partitions_df.collect()]

    def _left_behind(self, table: str) -> str | None:
        """Return the table's directory if it exists but isn't managed by the catalog.

        An in-memory catalog loses its metadata when the process exits, and Spark can't create a
        managed table over the orphaned files. Such tables are registered with an explicit location.
        """
        path = f"{self.folder}/{table.lower()}"
        return (
            path
            if path_exists(self.spark, path) and self.kind(table) != "MANAGED"
            else None
        )

    def _save(self, writer: DataFrameWriter, table: str) -> DataFrame:
        if unmanaged_path := self._left_behind(table):
            writer = writer.option("path", unmanaged_path)
        writer.saveAsTable(self.qualified(table))
        return self.read(table)

    def _aligned(self, df: DataFrame, table: str) -> DataFrame:
        columns = self.spark.catalog.listColumns(self.qualified(table))
        aligned_df = df.select(*(sql_name(column.name) for column in columns))
        partition_by = [column.name for column in columns if column.isPartition]
        return rebalance_by(aligned_df, partition_by) if partition_by else aligned_df

    def _overwrite(self, df: DataFrame, table: str, mode: str) -> None:
        with overridden(self.spark, {_OVERWRITE_MODE: mode}):
            self._aligned(df, table).write.insertInto(
                self.qualified(table), overwrite=True
            )


class ScratchDatabase(Database):
    """A database created by the current run. Only these allow truncating or dropping data."""

    @classmethod
    def at(cls, spark: SparkSession, location: str, name: str | None = None) -> Self:
        """Create the database in a new subdirectory of `location`. Its name must not be in use."""
        unique_name = f"flintmill_{uuid.uuid4().hex}"
        db = cls(spark, name or unique_name, f"{location}/{unique_name}")
        spark.sql(
            f"CREATE DATABASE {sql_name(db.name)} LOCATION {sql_string(db.folder)}"
        )
        return db

    def truncate(self, table: str) -> None:
        """Truncate a managed table. Raise ValueError if the table isn't managed."""
        if self.kind(table) != "MANAGED":
            raise ValueError(f"{self.qualified(table)} is not a managed table")
        self.spark.sql(f"TRUNCATE TABLE {self.qualified(table)}")

    def drop_table(self, table: str) -> None:
        """Drop a table, also deleting its data if it is managed."""
        self.spark.sql(f"DROP TABLE {self.qualified(table)}")

    def drop(self) -> None:
        """Drop the database and all its tables, preserving the files of external tables."""
        self.spark.sql(f"DROP DATABASE {sql_name(self.name)} CASCADE")


def publish_global_view(spark: SparkSession, view: str, query: str) -> str:
    """Create a global temporary view, shared across sessions, and return its qualified name."""
    spark.sql(f"CREATE GLOBAL TEMPORARY VIEW {sql_name(view)} AS {query}")
    return sql_name(spark.conf.get("spark.sql.globalTempDatabase"), view)
