"""Ratings export with a pluggable partition writer."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flintmill.plans import job
from flintmill.sources.files import read_files
from flintmill.sources.row_writers import (
    JsonLinesWriter,
    PartitionWriter,
    write_partitions,
)
from flintmill.sources.tables import read_table
from flintmill.sources.text_files import source_file_name
from flintmill.storage import qualified_path
from flintmill.workspace import resolve_output_dir


@job
def ratings_writer_export(
    spark: SparkSession,
    data_dir: str,
    *,
    open_writer: Callable[[str, int], PartitionWriter] | None = None,
    n_partitions: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export ratings as JSON Lines using one writer per partition, then read them back.

    Pass `open_writer` to replace `JsonLinesWriter`. It receives the output directory and partition
    ID, and its writer must return the path of the JSON Lines file it wrote. Rows are repartitioned
    only if `n_partitions` is set. Only files reported by this run's writers are read back.
    """
    export_dir = qualified_path(
        spark, resolve_output_dir(spark, "rating-export", output_dir) + "/ratings"
    )
    ratings = read_table(spark, data_dir, "ratings")
    ratings = ratings.select("user_id", "movie_id", "rating", "rated_at")
    partitioned = ratings if n_partitions is None else ratings.repartition(n_partitions)
    paths = write_partitions(
        partitioned, partial(open_writer or JsonLinesWriter, export_dir)
    )
    exported = read_files(spark, paths, "json", ratings.schema, mode="FAILFAST")
    return exported.withColumn("file_name", source_file_name())
