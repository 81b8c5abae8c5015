"""Lifecycle audit of catalog tables and views, from creation to drop."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.numbers import null_to_zero
from flintmill.plans import job
from flintmill.session import map_concurrently
from flintmill.sources.catalog import ScratchDatabase, publish_global_view
from flintmill.sources.files import read_files, write_files
from flintmill.sources.literals import from_records
from flintmill.sources.tables import read_table
from flintmill.workspace import resolve_output_dir

log = logging.getLogger(__name__)

_AUDIT_SCHEMA = (
    "stage string, object_name string, is_listed boolean, "
    "n_rows bigint, n_flights bigint, total_distance bigint"
)


def _compute_audit_metrics(flights: DataFrame | None) -> tuple:
    if flights is None:
        return None, None, None
    agg_exprs = (
        F.count("*"),
        F.count_distinct("flight_id"),
        null_to_zero(F.sum("distance")),
    )
    return tuple(flights.agg(*agg_exprs).first())


@job
def flight_table_lifecycle(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Audit a managed table, an external table and a global temp view from initial load to drop.

    The managed table is appended to, truncated and reloaded. The view, read from a second session,
    reflects each change. Each run creates its own database and drops only the objects it created.
    """
    base_dir = resolve_output_dir(spark, "flight-lifecycle", output_dir)
    flights = read_table(spark, data_dir, "flights")
    staging_dir = f"{base_dir}/staged"
    write_files(flights, staging_dir)
    database = ScratchDatabase.at(spark, base_dir)
    database.save(flights, "managed")
    database.create_external("external", staging_dir, schema=flights.schema)
    view_sql = f"SELECT * FROM {database.qualified('managed')} WHERE cancelled = 0"
    view_name = f"{database.name}_flown"
    catalog_objects = {
        "managed": (spark, database.qualified("managed")),
        "external": (spark, database.qualified("external")),
        "view": (spark.newSession(), publish_global_view(spark, view_name, view_sql)),
    }

    def audit(stage: str, **fallback_dfs: DataFrame) -> list[tuple]:
        def audit_object(name: str) -> tuple:
            session, qualified_name = catalog_objects[name]
            if not session.catalog.tableExists(qualified_name):
                return (
                    stage,
                    name,
                    False,
                    *_compute_audit_metrics(fallback_dfs.get(name)),
                )
            # File listings are cached per session, so refresh to see other sessions' changes.
            session.catalog.refreshTable(database.qualified("managed"))
            return (
                stage,
                name,
                True,
                *_compute_audit_metrics(session.table(qualified_name)),
            )

        return map_concurrently(spark, audit_object, catalog_objects)

    audit_rows = audit("loaded")
    database.append(flights, "managed")
    audit_rows += audit("appended")
    for table in database.tables():
        try:
            database.truncate(table)
        except ValueError as exc:
            log.info("not truncated: %s", exc)
    audit_rows += audit("truncated")
    database.append(flights, "managed")
    audit_rows += audit("reloaded")
    spark.catalog.dropGlobalTempView(view_name)
    database.drop_table("managed")
    database.drop()
    audit_rows += audit(
        "dropped", external=read_files(spark, staging_dir, schema=flights.schema)
    )
    return from_records(spark, audit_rows, _AUDIT_SCHEMA)
