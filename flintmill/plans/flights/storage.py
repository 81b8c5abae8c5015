"""Ingestion, export, compaction, bucketing and partition overwrites for flight data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.dates import month_label
from flintmill.operators.cleaning import count_missing
from flintmill.operators.skew import join_null_safe
from flintmill.plans import job
from flintmill.plans.flights.inputs import was_flown
from flintmill.session import map_concurrently, shuffle_partitions
from flintmill.sources import files
from flintmill.sources.catalog import Database
from flintmill.sources.tables import read_table
from flintmill.workspace import resolve_output_dir, materialize

_DATE_FORMAT = {"dateFormat": "M/d/y"}
_DELIVERY_FORMATS = {
    "csv": {**_DATE_FORMAT, "multiLine": True},
    "json": _DATE_FORMAT,
    "parquet": {},
    "orc": {},
}


def _with_month(flights: DataFrame) -> DataFrame:
    return flights.withColumn("flightmonth", month_label("fl_date"))


@job
def flight_schema_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Round-trip flights through CSV, JSON, Parquet and ORC; return daily totals to reconcile."""
    base_dir = resolve_output_dir(spark, "flight-ingest", output_dir)
    flights = read_table(spark, data_dir, "flights")

    def write_and_read(file_format: str) -> DataFrame:
        options = _DELIVERY_FORMATS[file_format]
        path = f"{base_dir}/{file_format}"
        files.write_files(flights, path, file_format, **options)
        ingested = files.read_files(
            spark,
            f"{path}/*.{file_format}",
            file_format,
            flights.schema,
            mode="FAILFAST",
            **options,
        )
        return ingested.select(
            F.lit(file_format).alias("file_format"),
            "fl_date",
            "flight_id",
            "distance",
            count_missing(flights.columns).alias("null_cells"),
        )

    ingested_dfs = map_concurrently(spark, write_and_read, _DELIVERY_FORMATS)
    return (
        reduce(DataFrame.unionByName, ingested_dfs)
        .groupBy("file_format", "fl_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("flight_id").alias("n_flights"),
            F.sum("distance").alias("total_distance"),
            F.sum("null_cells").alias("null_cells"),
        )
    )


@job
def flight_partitioned_export(
    spark: SparkSession,
    data_dir: str,
    *,
    max_rows_per_file: int = 10_000,
    output_dir: str | None = None,
) -> DataFrame:
    """Export flights as JSON partitioned by carrier and origin, and return partition statistics.

    If Spark's Avro module is installed, an unpartitioned Avro copy is also written.
    """
    base_dir = resolve_output_dir(spark, "flight-export", output_dir)
    flights = read_table(spark, data_dir, "flights")
    if files.has_format(spark, "avro"):
        files.write_files(flights, f"{base_dir}/avro", "avro")
    keys = ["carrier", "origin"]
    exported = files.write_partitioned(
        flights, f"{base_dir}/json", keys, "json", max_rows_per_file
    )
    return (
        files.with_file_path(exported)
        .groupBy(*keys, "file_path")
        .agg(F.count("*").alias("n_rows"), F.sum("distance").alias("distance"))
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("distance").alias("total_distance"),
            F.count("*").alias("n_files"),
            F.max("n_rows").alias("max_file_rows"),
        )
    )


@job
def flight_monthly_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    n_raw_files: int = 16,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate and compact small CSV files into compressed files partitioned by month.

    The result compares monthly row counts before and after compaction.
    """
    base_dir = resolve_output_dir(spark, "flight-compaction", output_dir)
    flights = read_table(spark, data_dir, "flights")
    files.stage_files(flights, f"{base_dir}/raw", "csv", n_raw_files)
    raw = _with_month(
        files.read_files(
            spark, f"{base_dir}/raw", "csv", flights.schema, multiLine=True
        )
    )

    aggs = [
        F.count("*").alias("rows_in"),
        F.approx_count_distinct("flight_id").alias("expected"),
    ]
    input_stats = materialize(raw.groupBy("flightmonth").agg(*aggs))
    compacted = files.compact(
        raw.distinct(),
        f"{base_dir}/monthly",
        ["flightmonth"],
        input_stats.drop("rows_in"),
    )
    output_stats = (
        files.with_file_path(compacted)
        .groupBy("flightmonth")
        .agg(
            F.count("*").alias("rows_out"),
            F.sum("distance").alias("total_distance"),
            F.count_distinct("file_path").alias("n_files"),
        )
    )
    return join_null_safe(
        input_stats.drop("expected"), output_stats, ["flightmonth"], "left"
    )


@job
def flight_bucketed_join(
    spark: SparkSession,
    data_dir: str,
    *,
    n_buckets: int = 3,
    database_name: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Save flight plans and outcomes as tables bucketed by `flight_id`, then join them.

    Bucketing avoids a shuffle but limits the join to one task per bucket. With fewer buckets than
    cores, the tables are therefore repartitioned anyway; increase `n_buckets` as the data grows.
    """
    database = Database.at(
        spark, resolve_output_dir(spark, "flight-buckets", output_dir), database_name
    )
    flights = read_table(spark, data_dir, "flights")
    columns_by_table = {
        "flight_plans": ["fl_date", "carrier", "origin", "dest"],
        "flight_outcomes": ["dep_delay", "arr_delay", "cancelled", "distance"],
    }

    def save_bucketed_table(table_name: str) -> DataFrame:
        df = flights.select("flight_id", *columns_by_table[table_name]).distinct()
        return database.save_bucketed(df, table_name, n_buckets, ["flight_id"])

    plans, outcomes = map_concurrently(spark, save_bucketed_table, columns_by_table)
    if n_buckets < (n_cores := spark.sparkContext.defaultParallelism):
        n_partitions = max(n_cores, shuffle_partitions(spark))
        plans, outcomes = (
            df.repartition(n_partitions, "flight_id") for df in (plans, outcomes)
        )
    return plans.hint("merge").join(outcomes, "flight_id")


@job
def flight_partition_overwrite(
    spark: SparkSession,
    data_dir: str,
    *,
    database_name: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite only the latest month's partition, removing duplicates and cancelled flights.

    The result contains the table's monthly counts after the overwrite.
    """
    database = Database.at(
        spark, resolve_output_dir(spark, "flight-months", output_dir), database_name
    )
    flights = _with_month(read_table(spark, data_dir, "flights"))
    database.save(flights, "flights", partition_by=["flightmonth"])

    latest_month = flights.agg(F.trunc(F.max("fl_date"), "month")).first()[0]
    cleaned = flights.filter(
        (F.col("fl_date") >= latest_month) & was_flown()
    ).distinct()
    database.replace_partitions(cleaned, "flights")
    return (
        database.read("flights")
        .groupBy("flightmonth")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("flight_id").alias("n_flights"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled_rows"),
        )
    )
