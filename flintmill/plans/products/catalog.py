"""Maintain a product table and its history from a change feed of full product records."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.operators import history
from flintmill.operators.range_joins import join_valid_at
from flintmill.operators.ranking import latest_per_key
from flintmill.plans import job
from flintmill.sources.files import write_partitioned
from flintmill.sources.reports import write_report
from flintmill.sources.snapshots import save_version
from flintmill.sources.tables import read_table
from flintmill.workspace import resolve_output_dir, materialize

PRODUCT = ("stock_code",)
ATTRIBUTES = ("description", "brand", "category", "list_price")
EFFECTIVE_ORDER = ("changed_at", "change_id")
LOAD_ORDER = ("load_no", *EFFECTIVE_ORDER)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_changes")


def _current_products(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes, PRODUCT, LOAD_ORDER).select(*PRODUCT, *ATTRIBUTES)


@job
def product_history_build(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 product dimension, with validity intervals and a current flag."""
    versions = history.daily_versions(
        _changes(spark, data_dir), PRODUCT, *EFFECTIVE_ORDER
    )
    scd_cols = ["valid_from", "valid_to", "version_no", "is_current"]
    # Partition paths don't distinguish empty brands from null, so the output isn't read back.
    dim_product = materialize(
        versions.select(*PRODUCT, *scd_cols, "change_id", *ATTRIBUTES)
    )
    path = resolve_output_dir(spark, "product-history", output_dir) + "/dim_product"
    write_partitioned(dim_product, path, ["brand", "category", "is_current"])
    return dim_product


@job
def invoice_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoice line to the product version that was valid on the invoice date."""
    line_cols = ["invoice_no", "stock_code", "invoice_date", "quantity", "unit_price"]
    version_cols = ["valid_from", "change_id", "category", "list_price"]
    lines = read_table(spark, data_dir, "invoice_lines").select(line_cols)
    versions = history.daily_versions(
        _changes(spark, data_dir), PRODUCT, *EFFECTIVE_ORDER
    )
    # The current version is open-ended, so extend it to include the sentinel end date.
    valid_to = F.date_add("valid_to", F.col("is_current").cast("int")).alias("valid_to")
    versions = versions.select(*PRODUCT, *version_cols, valid_to)
    joined = join_valid_at(lines, versions, PRODUCT, F.col("invoice_date").cast("date"))
    return joined.select(*line_cols, *version_cols)


@job
def product_merge_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert later loads into the initial load, updating descriptions and inserting new products.

    The initial load is saved as version 0 of `products` and the merged table as version 1.
    """
    base_dir = resolve_output_dir(spark, "product-merge", output_dir)
    changes = _changes(spark, data_dir)
    in_first_load = F.col("load_no") == changes.agg(F.min("load_no")).first()[0]
    target = save_version(
        _current_products(changes.filter(in_first_load)), f"{base_dir}/products", 0
    )
    merged = history.merge_upsert(
        target,
        materialize(_current_products(changes.filter(~in_first_load))),
        PRODUCT,
        update_columns=["description"],
        update_when=lambda old, new: old["description"] != new["description"],
    )
    snapshot = save_version(merged, f"{base_dir}/products", 1)
    counts = [
        F.count_if(F.col("merge_action") == action).alias(action)
        for action in ("updated", "inserted", "kept")
    ]
    write_report(
        spark,
        base_dir,
        operation="merge",
        version=1,
        **snapshot.agg(*counts).first().asDict(),
    )
    return snapshot


@job
def product_conditional_update(
    spark: SparkSession,
    data_dir: str,
    *,
    description_start: str = "RED",
    percent: int = 95,
    output_dir: str | None = None,
) -> DataFrame:
    """Reprice products whose description has the given prefix and save a new table version."""
    table_path = resolve_output_dir(spark, "product-update", output_dir) + "/products"
    current = save_version(_current_products(_changes(spark, data_dir)), table_path, 0)
    updated = history.update_where(
        current,
        F.col("description").startswith(description_start),
        {"list_price": F.col("list_price") * (Decimal(percent) / 100)},
    )
    return save_version(updated, table_path, 1).drop("brand")


@job
def product_snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    version: int = 12,
    instant: str = "2011-01-01 00:00:00",
) -> DataFrame:
    """Return product snapshots as of load number `version` and as of timestamp `instant`."""
    changes = _changes(spark, data_dir)
    as_of_timestamp = F.lit(instant).cast("timestamp_ntz")
    by_version = history.snapshot_as_of(changes, PRODUCT, LOAD_ORDER, version)
    by_time = history.snapshot_as_of(changes, PRODUCT, EFFECTIVE_ORDER, as_of_timestamp)
    return (
        by_version.withColumn("as_of", F.lit("version"))
        .unionByName(by_time.withColumn("as_of", F.lit("time")))
        .select("as_of", *PRODUCT, "change_id", "description", "category", "list_price")
    )


@job
def product_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of what each load inserted, updated and left unchanged."""
    changes = _changes(spark, data_dir)
    return history.change_history(
        changes, PRODUCT, "load_no", *EFFECTIVE_ORDER, ATTRIBUTES
    )
