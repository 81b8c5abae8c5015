"""Data profiling and missing-value imputation for flight records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.operators.cleaning import count_missing, impute_means
from flintmill.operators.profiling import cell_counts, describe_cells
from flintmill.operators.quantiles import histogram, with_outlier_scores
from flintmill.plans import job
from flintmill.plans.flights.inputs import DELAYS, distinct_flights
from flintmill.sources.tables import read_table


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile flight and sensor columns: missing and distinct counts, exact quartiles, moments."""
    measure_cols = [*DELAYS, "taxi_out", "air_time", "distance"]
    flight_counts = cell_counts(read_table(spark, data_dir, "flights"), measure_cols)
    sensor_counts = cell_counts(
        read_table(spark, data_dir, "activity_readings"), ["x", "y", "z"]
    )
    return describe_cells(flight_counts.unionByName(sensor_counts))


@job
def flight_missing_values(
    spark: SparkSession, data_dir: str, *, min_present: int = 2
) -> DataFrame:
    """Drop flights with too many missing values and impute the rest with constants or means."""
    measure_cols = [*DELAYS, "taxi_out", "distance"]
    cleaned = (
        distinct_flights(spark, data_dir, "carrier", *measure_cols)
        .dropna(thresh=min_present, subset=measure_cols)
        .withColumn("n_missing", count_missing(measure_cols))
        .replace("", None, subset="carrier")
        .fillna({"carrier": "UNKNOWN", "distance": 0})
    )
    return impute_means(
        cleaned, ["carrier"], from_group=DELAYS, from_table=["taxi_out"]
    )


@job
def delay_outliers(
    spark: SparkSession, data_dir: str, *, max_z_score: float = 2.0
) -> DataFrame:
    """Find arrival delays that are far from the median or above the exact 90th percentile."""
    flights = distinct_flights(
        spark, data_dir, F.col("arr_delay").alias("delay")
    ).dropna()
    return (
        with_outlier_scores(flights, "delay", upper_share=0.9)
        .select(
            "flight_id",
            "delay",
            "z_score",
            (F.col("z_score") > max_z_score).eqNullSafe(True).alias("is_outlier"),
            F.col("above_quantile").alias("above_p90"),
        )
        .filter(F.col("is_outlier") | F.col("above_p90"))
    )


@job
def distance_histogram(
    spark: SparkSession, data_dir: str, *, n_bins: int = 11
) -> DataFrame:
    """Compute an equal-width histogram of flight distances, including empty bins."""
    bins = histogram(distinct_flights(spark, data_dir, "distance"), "distance", n_bins)
    return bins.withColumnRenamed("n", "n_flights")
