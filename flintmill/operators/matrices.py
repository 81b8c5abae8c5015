"""Column statistics for a tall matrix whose rows are stored as fixed-length arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flintmill.functions.statistics import normalized_product, has_multiple_values
from flintmill.workspace import materialize


def as_matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a float64 matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, size)


def matrix_cells(df: DataFrame, vector: str, *id_columns: str) -> DataFrame:
    """Explode the matrix to long format: `id_columns`, a zero-based `dim` and `value`."""
    return df.select(
        *id_columns,
        F.posexplode(F.col(vector).cast("array<double>")).alias("dim", "value"),
    )


def column_summary(df: DataFrame, vector: str) -> DataFrame:
    """Compute `mean`, `low`, `high` and sample `stddev` (exactly 0 if constant) for each `dim`."""
    return (
        matrix_cells(df, vector)
        .groupBy("dim")
        .agg(
            F.avg("value").alias("mean"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.when(has_multiple_values("value"), F.stddev_samp("value"))
            .otherwise(0.0)
            .alias("stddev"),
        )
    )


def _product_sums(df: DataFrame, vector: str, means: np.ndarray) -> DataFrame:
    """Sum centred and raw products for column pairs i <= j, using per-partition Gram matrices."""
    size = len(means)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n = 0
        centred_gram = np.zeros((size, size))
        raw_gram = np.zeros((size, size))
        for batch in batches:
            rows = as_matrix(batch.column(0), size)
            deviations = rows - means
            n += len(rows)
            centred_gram += deviations.T @ deviations
            raw_gram += rows.T @ rows
        i, j = np.triu_indices(size)
        sums = {"i": i, "j": j, "n": np.full(len(i), n)}
        for name, matrix in (("centred", centred_gram), ("raw", raw_gram)):
            sums |= {
                name: matrix[i, j],
                f"{name}_i": matrix[i, i],
                f"{name}_j": matrix[j, j],
            }
        yield pa.record_batch(sums)

    product_columns = ["centred", "centred_i", "centred_j", "raw", "raw_i", "raw_j"]
    schema = "i long, j long, n long, " + ", ".join(
        f"{name} double" for name in product_columns
    )
    return (
        df.select(vector)
        .mapInArrow(compute_partial_sums, schema)
        .groupBy(F.col("i").cast("int").alias("i"), F.col("j").cast("int").alias("j"))
        .agg(*(F.sum(name).alias(name) for name in ["n", *product_columns]))
    )


def column_pair_statistics(df: DataFrame, vector: str) -> DataFrame:
    """Compute sample covariance, correlation and cosine similarity for each column pair i <= j.

    Each row also includes the mean, min and max of column i.
    """
    summary_df = materialize(column_summary(df, vector))
    means = np.array([row["mean"] for row in sorted(summary_df.collect())])

    def broadcast_summary(index: str) -> DataFrame:
        """Rename and broadcast the summary, which has only one row per matrix column."""
        names = [index, f"mean_{index}", f"min_{index}", f"max_{index}"]
        return F.broadcast(summary_df.select("dim", "mean", "low", "high").toDF(*names))

    both_non_constant = (F.col("min_i") < F.col("max_i")) & (
        F.col("min_j") < F.col("max_j")
    )
    correlation = normalized_product(
        F.col("centred"), F.col("centred_i"), F.col("centred_j")
    )
    return (
        _product_sums(df, vector, means)
        .join(broadcast_summary("i"), "i")
        .join(broadcast_summary("j"), "j")
        .select(
            "i",
            "j",
            "mean_i",
            "min_i",
            "max_i",
            F.try_divide("centred", F.col("n") - 1).alias("covariance"),
            F.when(both_non_constant, correlation).alias("correlation"),
            normalized_product(F.col("raw"), F.col("raw_i"), F.col("raw_j")).alias(
                "cosine"
            ),
        )
    )


def scale_columns(
    df: DataFrame, key: str, vector: str, low: float = 0.0, high: float = 1.0
) -> DataFrame:
    """Apply standard, min-max and max-abs scaling, returning one row per input row and `dim`.

    `standard` divides by the column's standard deviation, `min_max` rescales the column to
    [`low`, `high`], and `max_abs` divides by its maximum absolute value. If the divisor is 0, they
    return 0, the range midpoint and 0, respectively.
    """
    value = F.col("value")
    normalized_value = F.try_divide(value - F.col("low"), F.col("high") - F.col("low"))
    max_abs = F.greatest(F.abs("low"), F.abs("high"))
    cells_df = matrix_cells(df, vector, key).join(
        F.broadcast(column_summary(df, vector)), "dim"
    )
    return cells_df.select(
        key,
        "dim",
        F.coalesce(F.try_divide(value, "stddev"), F.lit(0.0)).alias("standard"),
        (low + (high - low) * F.coalesce(normalized_value, F.lit(0.5))).alias(
            "min_max"
        ),
        F.coalesce(F.try_divide(value, max_abs), F.lit(0.0)).alias("max_abs"),
    )
