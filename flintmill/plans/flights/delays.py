"""Flight delay analysis by day, airport and carrier."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from flintmill.functions.columns import all_not_null
from flintmill.functions.numbers import ntile_bucket
from flintmill.functions.statistics import pearson
from flintmill.operators.custom import GroupFunction, map_sorted_groups
from flintmill.operators.joins import lookup_replace
from flintmill.operators.windows import OrderedGroups
from flintmill.plans import job
from flintmill.plans.flights.inputs import (
    DELAYS,
    delay_pairs,
    distinct_flights,
    was_flown,
)
from flintmill.sources.tables import read_table

AIRPORT_DAY = ("fl_date", "origin")
_SCHEDULE = ("crs_dep_time", "flight_id")
_HHMM_HOUR = 100


@job
def daily_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flown and delayed flights per day, alongside delayed departures a week earlier."""
    delay_flags = [
        (F.col(f"is_{phase}_delayed") == "YES").alias(phase) for phase in ("dep", "arr")
    ]
    is_valid = was_flown() & F.isnotnull("fl_date")
    daily_counts = (
        distinct_flights(spark, data_dir, "fl_date", *delay_flags, where=is_valid)
        .groupBy("fl_date")
        .agg(
            F.count("*").alias("flight_count"),
            F.count_if("dep").alias("dep_delayed_count"),
            F.count_if("arr").alias("arr_delayed_count"),
        )
    )
    weekday_window = Window.partitionBy(F.weekday("fl_date")).orderBy(
        F.unix_date("fl_date")
    )
    prior_week_count = F.max("dep_delayed_count").over(
        weekday_window.rangeBetween(-7, -7)
    )
    return daily_counts.withColumn("dep_delayed_week_before", prior_week_count)


@job
def weekend_airborne_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    origins_like: str = "%",
    minutes: tuple[int, int] = (15, 60),
) -> DataFrame:
    """Return weekend flights that arrived late without departing late, with their origin city."""
    is_weekend_airborne_delay = (
        F.dayname("fl_date").isin("Sat", "Sun")
        & F.col("origin").like(origins_like)
        & ~F.col("is_dep_delayed").eqNullSafe("YES")
        & F.col("arr_delay").between(*minutes)
    )
    columns = ["fl_date", F.col("origin").alias("place"), "arr_delay"]
    flights = distinct_flights(
        spark, data_dir, *columns, where=is_weekend_airborne_delay
    )
    airports = read_table(spark, data_dir, "airports")
    city_lookup = airports.groupBy("iata").agg(F.min("city").alias("city"))
    return lookup_replace(flights, "place", city_lookup, key="iata", value="city")


@job
def flight_delay_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank delayed departures per airport and day, adding each group's max and mean delay."""
    is_delayed = (
        was_flown() & (F.col("is_dep_delayed") == "YES") & F.isnotnull("dep_delay")
    )
    delay = F.col("dep_delay").alias("delay")
    flights = distinct_flights(spark, data_dir, *AIRPORT_DAY, delay, where=is_delayed)
    ranked = (
        OrderedGroups.of_derived(flights, AIRPORT_DAY, [F.desc("delay"), "flight_id"])
        .number("position", size="n")
        .rank(["delay"], first="first_tie", last="last_tie", dense="tight_rank")
        .totals(group_max=F.max("delay"), group_sum=F.sum("delay"))
        .rows()
    )
    group_size = F.col("n")
    return ranked.select(
        "flight_id",
        *AIRPORT_DAY,
        "delay",
        F.col("first_tie").cast("int").alias("sparse_rank"),
        F.col("tight_rank").cast("int"),
        F.col("position").cast("int").alias("row_no"),
        ntile_bucket("position", group_size, 4).alias("quartile"),
        ((F.col("first_tie") - 1) / F.greatest(group_size - 1, F.lit(1))).alias(
            "relative_rank"
        ),
        (F.col("last_tie") / group_size).alias("cumulative_share"),
        "group_max",
        (F.col("group_sum") / group_size).alias("group_mean"),
        (F.col("delay") * group_size > F.col("group_sum")).alias("above_mean"),
    )


def _timed_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    is_valid = was_flown() & all_not_null("crs_dep_time", "dep_delay")
    delay = F.col("dep_delay").alias("delay")
    return distinct_flights(
        spark, data_dir, *AIRPORT_DAY, "crs_dep_time", delay, where=is_valid
    )


def from_first_delay(
    day: Iterator[pd.DataFrame], threshold: int
) -> Iterator[pd.DataFrame]:
    """Number a day's departures and drop those before the first delay of at least `threshold`."""
    row_offset, delay_seen = 0, False
    for batch in day:
        keep_mask = (
            np.logical_or.accumulate(batch["delay"].to_numpy() >= threshold)
            | delay_seen
        )
        if delay_seen := keep_mask[-1]:
            batch["departure_no"] = row_offset + 1 + np.arange(len(batch))
            yield batch[keep_mask].drop(columns="crs_dep_time")
        row_offset += len(batch)


@job
def flights_from_first_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = 5,
    function: GroupFunction | None = None,
    schema: str = "flight_id bigint, fl_date date, origin string, departure_no bigint, delay int",
) -> DataFrame:
    """Return departures per airport and day, starting from the first delayed flight.

    Pass a custom `function` to replace `from_first_delay`. It receives the whole group in schedule
    order as an iterator of pandas DataFrames, and must yield DataFrames matching `schema`.
    """
    group_func = function or partial(from_first_delay, threshold=threshold)
    departures = _timed_departures(spark, data_dir)
    return map_sorted_groups(departures, AIRPORT_DAY, _SCHEDULE, group_func, schema)


@job
def flight_running_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag, lead, first, last, cumulative and rolling delays per airport and day."""

    def build_window_columns(day: WindowSpec) -> dict[str, Column]:
        return {
            "previous_delay": F.lag("delay").over(day),
            "next_delay": F.lead("delay").over(day),
            "last_four_delay": F.sum("delay").over(day.rowsBetween(-3, 0)),
        }

    windowed_delays = (
        OrderedGroups.of_derived(
            _timed_departures(spark, data_dir), AIRPORT_DAY, _SCHEDULE
        )
        .totals(
            first_delay=F.min_by("delay", F.struct(*_SCHEDULE)),
            last_delay=F.max_by("delay", F.struct(*_SCHEDULE)),
        )
        .trailing_sum(
            "last_hour_delay", "delay", along="crs_dep_time", width=_HHMM_HOUR
        )
        .running(running_delay=("sum", "delay"))
        .nearby(before=3, after=1, columns=build_window_columns)
        .rows()
    )
    metric_names = (
        "previous",
        "next",
        "first",
        "last",
        "running",
        "last_four",
        "last_hour",
    )
    return windowed_delays.select(
        "flight_id", "delay", *(f"{name}_delay" for name in metric_names)
    )


@job
def delay_covariation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation of departure and arrival delays per carrier."""
    return (
        delay_pairs(spark, data_dir, "carrier")
        .groupBy("carrier")
        .agg(
            F.count("*").alias("n_flights"),
            F.covar_pop(*DELAYS).alias("covar_pop"),
            F.covar_samp(*DELAYS).alias("covar_samp"),
            pearson(*DELAYS).alias("correlation"),
        )
    )
