"""Streaming arrival counts, rewritten after every micro-batch in complete output mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.plans import job
from flintmill.sources.files import stage_files
from flintmill.sources.tables import read_table
from flintmill.streaming.runs import StreamRun, follow
from flintmill.streaming.sinks import MAX_COMPLETE_MODE_ROWS, start_complete_mode_query
from flintmill.streaming.sources import stream_files
from flintmill.workspace import resolve_output_dir

_MIN_BATCHES = 3


def count_arrivals(flights: DataFrame) -> DataFrame:
    """Count total flights and flights that return to their origin, per `dest`."""
    return flights.groupBy("dest").agg(
        F.count("*").alias("n_flights"),
        F.count_if(F.col("origin") == F.col("dest")).alias("n_returning"),
    )


@job
def stream_arrivals_board(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "arrivals_board",
    also_print: bool = False,
    interval: str | None = None,
) -> DataFrame:
    """Stream flight counts per destination to a memory sink, queryable as `table` while running.

    `also_print` adds a console sink. If `interval` is set, the stream uses a processing-time
    trigger until stopped. The memory sink is not durable, so every run starts from the first file.
    """
    base_dir = resolve_output_dir(spark, "arrivals-board")
    flights = read_table(spark, data_dir, "flights").select("origin", "dest")
    if flights.select("dest").distinct().count() > MAX_COMPLETE_MODE_ROWS:
        raise ValueError(f"a board holds at most {MAX_COMPLETE_MODE_ROWS} destinations")
    input_dir = f"{base_dir}/inbox"
    n_cores = spark.sparkContext.defaultParallelism
    stage_files(flights, input_dir, "parquet", at_least=_MIN_BATCHES * n_cores)
    counts = count_arrivals(
        stream_files(spark, input_dir, "parquet", flights.schema, n_cores)
    )

    queries = [
        start_complete_mode_query(
            counts, StreamRun(f"{base_dir}/checkpoint", interval), table
        )
    ]
    if also_print:
        queries.append(
            start_complete_mode_query(
                counts, StreamRun(f"{base_dir}/console-checkpoint", interval)
            )
        )
    try:
        for query in queries:
            follow(query)
    finally:
        for query in queries:
            query.stop()
    return spark.table(table)
