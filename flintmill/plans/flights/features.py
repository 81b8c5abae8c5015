"""Feature engineering and feature selection for flight models."""

from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import all_not_null
from flintmill.functions.numbers import floor_divide, zero_below
from flintmill.functions.vectors import one_hot
from flintmill.ml.categories import category_index, chi_square_tests
from flintmill.ml.training import checkpoint_examples
from flintmill.operators.joins import Lookup
from flintmill.operators.ranking import top_k
from flintmill.plans import job
from flintmill.plans.flights.inputs import distinct_flights, predictable_flights
from flintmill.sources.files import write_and_reopen
from flintmill.sources.tables import read_table
from flintmill.workspace import resolve_output_dir


def encode_flights(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add `carrier_index`, `decoded_carrier` and `features` using a saved carrier encoding.

    Flights whose carrier is missing from the encoding are dropped.
    """
    carrier_lookup = Lookup(carriers.withColumn("decoded_carrier", F.col("carrier")))
    features = F.concat(
        one_hot("carrier_index", max(carrier_lookup.n_rows - 1, 0)),
        F.array("taxi_out", "distance").cast("array<double>"),
        one_hot("carrier_index", carrier_lookup.n_rows, F.col("distance")),
    )
    return carrier_lookup.join(flights, ["carrier"], "inner").withColumn(
        "features", features
    )


@job
def flight_feature_vectors(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build labelled vectors: one-hot carrier, taxi-out, distance and carrier-distance interaction.

    The carrier encoding is saved under `carriers` so `encode_flights` can apply it to new rows.
    """
    label = (F.col("is_arr_delayed") == "YES").cast("int").alias("label")
    columns = ["carrier", "taxi_out", "distance", label]
    flights = distinct_flights(spark, data_dir, *columns, where=all_not_null(*columns))
    path = resolve_output_dir(spark, "flight-features", output_dir) + "/carriers"
    carriers = write_and_reopen(
        category_index(flights, "carrier", "carrier_index"), path
    )
    encoded = encode_flights(flights, carriers)
    return encoded.select(
        "flight_id", "label", "carrier_index", "decoded_carrier", "features"
    )


@job
def flight_formula_features(
    spark: SparkSession,
    data_dir: str,
    *,
    formula: str = "arr_delay ~ dep_delay + distance + taxi_out:distance",
) -> DataFrame:
    """Build the label and features from an R-style formula for flights with complete inputs."""
    flights = predictable_flights(read_table(spark, data_dir, "flights"))
    flights, _ = checkpoint_examples(flights.filter(all_not_null("arr_delay")))
    encoded = RFormula(formula=formula).fit(flights).transform(flights)
    return encoded.select(
        "flight_id", "label", vector_to_array("features").alias("features")
    )


@job
def chi_square_selection(
    spark: SparkSession, data_dir: str, *, n_selected: int = 2
) -> DataFrame:
    """Chi-square test categorical features against departure delay; flag the top `n_selected`."""
    features = {
        "carrier": "carrier",
        "origin": "origin",
        "dest": "dest",
        "weekday": F.weekday("fl_date"),
        "dep_hour": floor_divide("crs_dep_time", 100),
    }
    columns = ["is_dep_delayed", "carrier", "origin", "dest", "fl_date", "crs_dep_time"]
    flights = distinct_flights(spark, data_dir, *columns, where=all_not_null(*columns))
    results = chi_square_tests(flights, "is_dep_delayed", features)
    results = results.withColumn("p_value", zero_below("p_value", 1e-9))
    ranked = top_k(
        results, ["p_value", F.round("chi_square", 9).desc(), "feature"], len(features)
    )
    return ranked.withColumn("is_selected", F.col("place") <= n_selected).drop("place")
