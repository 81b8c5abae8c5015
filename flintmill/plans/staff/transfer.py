"""Copy employee records to and from external data stores."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.plans import job
from flintmill.session import map_concurrently
from flintmill.sources.stores import Store, folder_store
from flintmill.sources.tables import read_table
from flintmill.workspace import resolve_output_dir


@job
def external_store_transfer(
    spark: SparkSession,
    data_dir: str,
    *,
    stores: Mapping[str, Store] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write employees to each named store, read them back and union the results.

    `stores` defaults to three file-backed stores: Parquet objects, nested JSON documents, and
    flat CSV records with nested fields serialised as JSON. See `flintmill.sources.stores`.
    """
    # Overwrite only the default stores; append to caller-supplied stores to preserve their data.
    mode = "overwrite" if stores is None else "append"
    if stores is None:
        job_dir = resolve_output_dir(spark, "stores", output_dir)
        formats = {"objects": "parquet", "documents": "json", "flat_records": "csv"}
        stores = {
            name: folder_store(f"{job_dir}/{name}", fmt)
            for name, fmt in formats.items()
        }
    employees = read_table(spark, data_dir, "employees")

    def round_trip(name: str) -> DataFrame:
        stores[name].write(employees, mode)
        return (
            stores[name]
            .read(spark, employees.schema)
            .select(F.lit(name).alias("store"), "*")
        )

    return reduce(DataFrame.unionByName, map_concurrently(spark, round_trip, stores))
