"""Input readers that deduplicate flights and parse delays as integers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName, all_not_null
from flintmill.functions.numbers import whole_number
from flintmill.sources.tables import read_table

DELAYS = ("dep_delay", "arr_delay")
DELAY_FEATURES = ("dep_delay", "carrier", "taxi_out", "distance")


def was_flown() -> Column:
    """Return a predicate for non-cancelled flights. A null `cancelled` does not match."""
    return F.col("cancelled") == 0


def _with_numeric_delays(flights: DataFrame) -> DataFrame:
    return flights.withColumns({name: whole_number(name) for name in DELAYS})


def distinct_flights(
    spark: SparkSession,
    data_dir: str,
    *columns: ColumnOrName,
    where: Column | None = None
) -> DataFrame:
    """Read `flight_id` and `columns`, deduplicated. Delays are integers, or null if unparseable.

    Rows with the same ID are exact duplicates, so comparing only the selected columns is enough.
    """
    flights = _with_numeric_delays(read_table(spark, data_dir, "flights"))
    if where is not None:
        flights = flights.filter(where)
    return flights.select("flight_id", *columns).distinct()


def predictable_flights(flights: DataFrame) -> DataFrame:
    """Return distinct flown flights with non-null `DELAY_FEATURES` and a nullable `arr_delay`."""
    flown = (
        _with_numeric_delays(flights)
        .filter(was_flown())
        .filter(all_not_null(*DELAY_FEATURES))
    )
    return flown.select("flight_id", *DELAY_FEATURES, "arr_delay").distinct()


def delay_pairs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read distinct flights with non-null departure and arrival delays."""
    return distinct_flights(spark, data_dir, *columns, *DELAYS).filter(
        all_not_null(*DELAYS)
    )


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct flights per `origin` and `dest` as `n_flights`."""
    flights = distinct_flights(spark, data_dir, "origin", "dest")
    return flights.groupBy("origin", "dest").agg(F.count("*").alias("n_flights"))
