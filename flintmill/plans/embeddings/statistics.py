"""Summary statistics, scaling and sparse text ingestion jobs for embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.operators.matrices import (
    column_pair_statistics,
    matrix_cells,
    scale_columns,
)
from flintmill.plans import job
from flintmill.plans.embeddings.inputs import DIMENSIONS, usable_embeddings
from flintmill.sources.text_files import read_sparse_vectors, write_sparse_vectors
from flintmill.workspace import resolve_output_dir


@job
def vector_column_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise covariance, correlation and cosine similarity of embedding dimensions."""
    return column_pair_statistics(usable_embeddings(spark, data_dir), "embedding")


@job
def vector_scaling(
    spark: SparkSession, data_dir: str, *, low: float = 5.0, high: float = 10.0
) -> DataFrame:
    """Apply standard, min-max and max-abs scaling to each embedding dimension."""
    return scale_columns(
        usable_embeddings(spark, data_dir), "vec_id", "embedding", low, high
    )


@job
def sparse_text_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Round-trip vectors through `label index:value` text and aggregate by label and dimension."""
    path = resolve_output_dir(spark, "sparse-vectors", output_dir) + "/delivery"
    labelled = usable_embeddings(spark, data_dir).filter(F.isnotnull("label"))
    write_sparse_vectors(labelled, path, "label", "embedding")
    return (
        matrix_cells(read_sparse_vectors(spark, path, DIMENSIONS), "vector", "label")
        .groupBy(F.col("label").cast("int").alias("label"), "dim")
        .agg(
            F.count("*").alias("n_vectors"),
            F.count_if(F.col("value") != 0).alias("n_nonzero"),
            F.avg("value").alias("mean_value"),
        )
    )
