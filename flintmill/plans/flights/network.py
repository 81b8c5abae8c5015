"""Flight traffic by airport, state and route."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flintmill.functions.columns import case_when, all_not_null
from flintmill.functions.numbers import null_to_zero
from flintmill.operators.joins import join_any
from flintmill.operators.ranking import top_k_per_group
from flintmill.operators.sampling import estimate_counts
from flintmill.operators.skew import join_null_safe
from flintmill.plans import job
from flintmill.plans.flights.inputs import distinct_flights, route_counts
from flintmill.sources.files import row_id_columns
from flintmill.sources.tables import read_table, table_path
from flintmill.workspace import materialize

# `dest NOT IN (SELECT iata ...)` is rewritten with CASE/EXISTS to avoid a nested loop join.
_ROUTE_ANALYSIS_SQL = """
    WITH top_destinations AS (
        SELECT dest FROM {routes} GROUP BY dest ORDER BY sum(n_flights) DESC, dest LIMIT {n_top}
    )
    SELECT origin, dest, n_flights,
           EXISTS (SELECT 1 FROM {routes} back
                   WHERE back.origin = route.dest AND back.dest = route.origin) AS has_return,
           EXISTS (SELECT 1 FROM top_destinations top
                   WHERE top.dest = route.dest) AS to_top_destination,
           (SELECT max(n_flights) FROM {routes}) AS busiest_route_flights,
           CASE WHEN EXISTS (SELECT 1 FROM {airports} WHERE iata = route.dest) THEN false
                WHEN (SELECT count_if(iata IS NULL) FROM {airports}) = 0 THEN true
           END AS dest_unlisted
    FROM {routes} route
"""


@job
def airport_departures(
    spark: SparkSession, data_dir: str, *, country: str = "USA"
) -> DataFrame:
    """Count departures per domestic airport and state, including dormant and unlisted airports."""
    is_domestic = F.col("country").eqNullSafe(country)
    dedup_order = [
        is_domestic.desc(),
        F.asc_nulls_last("state_name"),
        F.asc_nulls_last("city"),
    ]
    raw_airports = read_table(spark, data_dir, "airports").withColumnRenamed(
        "iata", "code"
    )
    airports = top_k_per_group(
        raw_airports.filter(F.isnotnull("code")), ["code"], dedup_order, 1, "entry"
    )
    origin = F.col("origin").alias("code")
    flights = distinct_flights(spark, data_dir, origin, where=all_not_null("origin"))

    is_unlisted = F.isnull("entry")
    departures = null_to_zero("count")
    status = case_when(
        [(is_unlisted, "unlisted"), (departures == 0, "dormant")], "active"
    )
    state_departures = F.sum(departures).over(Window.partitionBy("state_name"))
    return (
        airports.join(flights.groupBy("code").count(), "code", "full")
        .filter(is_domestic | is_unlisted)
        .select(
            "code",
            F.coalesce("city", "code").alias("place_name"),
            "state_name",
            status.alias("status"),
            departures.alias("departures"),
            F.when(F.isnotnull("state_name"), state_departures).alias(
                "state_departures"
            ),
        )
    )


@job
def sampled_count_estimates(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Estimate the row count per origin from a sample, with a 95% confidence interval."""
    # Key rows by their position in the table so that duplicates are sampled independently.
    row_key = row_id_columns(spark, table_path(data_dir, "flights"))
    flights = read_table(spark, data_dir, "flights")
    estimates = estimate_counts(flights, ["origin"], row_key, fraction, seed)
    return estimates.withColumn("estimate", F.round("estimate").cast("long"))


@job
def route_subqueries(
    spark: SparkSession, data_dir: str, *, n_top: int = 5
) -> DataFrame:
    """Use subqueries to add return and destination flags and the max flight count to each route."""
    return spark.sql(
        _ROUTE_ANALYSIS_SQL,
        routes=materialize(
            route_counts(spark, data_dir).filter(all_not_null("origin", "dest"))
        ),
        airports=read_table(spark, data_dir, "airports"),
        n_top=n_top,
    )


@job
def state_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights departing from or arriving in each state, and how many are intrastate."""
    state_keys = ["country", "state_name"]
    airports = (
        read_table(spark, data_dir, "airports").select(*state_keys, "iata").distinct()
    )
    is_origin, is_dest = (
        F.col(endpoint) == F.col("iata") for endpoint in ("origin", "dest")
    )
    state_counts = (
        join_any(
            materialize(route_counts(spark, data_dir)), airports, [is_origin, is_dest]
        )
        .groupBy(*state_keys, "origin", "dest", F.col("n_flights").alias("flights"))
        .agg((F.bool_or(is_origin) & F.bool_or(is_dest)).alias("is_internal"))
        .groupBy(*state_keys)
        .agg(
            F.sum("flights").alias("n_flights"),
            F.sum(F.when(F.col("is_internal"), F.col("flights"))).alias("n_internal"),
        )
    )
    all_states = join_null_safe(
        airports.select(state_keys).distinct(), state_counts, state_keys, "left"
    )
    return all_states.fillna(0, ["n_flights", "n_internal"])
