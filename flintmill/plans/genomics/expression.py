"""Correlation and rank product analysis of gene expression data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.numbers import zero_below
from flintmill.operators.correlation import pairwise_correlation, rank_product
from flintmill.plans import job
from flintmill.sources.files import (
    Paths,
    delimited_options,
    read_files,
    with_file_path,
    write_and_reopen,
)
from flintmill.sources.tables import read_table
from flintmill.workspace import resolve_output_dir


@job
def gene_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations and p-values per gene pair over shared patients."""
    gene_values = read_table(spark, data_dir, "gene_values")
    stat_cols = ("pearson", "pearson_p", "spearman", "spearman_p")
    return pairwise_correlation(
        gene_values, "gene_id", "patient_id", "biomarker_value"
    ).select(
        F.col("a").alias("gene_a"),
        F.col("b").alias("gene_b"),
        F.col("n").alias("n_patients"),
        *(zero_below(name, 1e-6).alias(name) for name in stat_cols),
    )


def read_study_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read expression values from `gene,value` text files, one file per study."""
    schema = "gene_id string, biomarker_value decimal(18,6)"
    return with_file_path(
        read_files(spark, paths, "csv", schema, **delimited_options(",")), "study"
    )


def write_rank_products(gene_values: DataFrame, base_dir: str) -> DataFrame:
    """Write each gene's rank product as CSV to `<base_dir>/genes` and read it back."""
    products = rank_product(gene_values, "study", "gene_id", "biomarker_value")
    return write_and_reopen(
        products, f"{base_dir}/genes", "csv", multiLine=True, **delimited_options(",")
    )


@job
def gene_rank_product(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute each gene's rank product, the geometric mean of its ranks across studies."""
    base_dir = resolve_output_dir(spark, "rank-products", output_dir)
    return write_rank_products(read_table(spark, data_dir, "gene_values"), base_dir)
