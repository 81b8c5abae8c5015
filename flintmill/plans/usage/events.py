"""Calendar fields, user summaries and weekly billing derived from usage events."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import all_not_null
from flintmill.functions.dates import (
    date_key,
    epoch_seconds,
    from_epoch_seconds,
    week_start,
)
from flintmill.functions.numbers import (
    MONEY,
    cents,
    floor_divide,
    is_finite,
    money_sum,
    tiered_cost,
)
from flintmill.plans import job
from flintmill.sources.tables import read_table

BASE_RATE = Decimal("0.50")
BULK_RATES = {750: Decimal("0.15")}

_SECONDS_PER_HOUR = 3600


@job
def event_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each event's date, time and epoch fields, and its age relative to the latest event."""
    events = read_table(spark, data_dir, "events")
    event_date = F.col("ts").cast("date")
    seconds = epoch_seconds("ts")
    latest_date = events.agg(F.max("ts").cast("date")).scalar()
    hour_start = from_epoch_seconds(
        floor_divide(seconds, _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )
    return events.select(
        "event_id",
        date_key(event_date).alias("date_id"),
        F.date_format(event_date, "EEEE").alias("day_name"),
        F.weekofyear(event_date).alias("iso_week"),
        F.dayofyear(event_date).alias("day_of_year"),
        hour_start.alias("hour_start"),
        week_start(event_date).alias("week_start"),
        F.last_day(event_date).alias("month_end"),
        F.add_months(event_date, 3).alias("plus_three_months"),
        seconds.alias("epoch_seconds"),
        F.datediff(latest_date, event_date).alias("age_days"),
    )


@job
def user_event_summary(
    spark: SparkSession, data_dir: str, *, min_events: int = 2
) -> DataFrame:
    """Summarize each returning user's first and last event types and distinct JSON codes."""
    code = F.get_json_object("props", "$.k").try_cast("int")
    sort_key = F.struct("ts", "event_id", "event_type")
    return (
        read_table(spark, data_dir, "events")
        .filter(all_not_null("user_id", "ts", "event_type"))
        .withColumn("code", code)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_events"),
            F.min(sort_key)["event_type"].alias("first_event"),
            F.max(sort_key)["event_type"].alias("last_event"),
            F.count_distinct("code").alias("n_codes"),
            F.sum_distinct("code").alias("code_sum"),
        )
        .filter(F.col("n_events") >= min_events)
    )


@job
def tiered_usage_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill each user's weekly usage at a single rate, unrounded and with four rounding modes."""
    cost = tiered_cost("usage_total", BASE_RATE, BULK_RATES).cast("decimal(38,4)")
    return (
        read_table(spark, data_dir, "events")
        .filter(all_not_null("user_id", "ts") & is_finite("value"))
        .groupBy("user_id", week_start("ts").alias("week_start"))
        .agg(money_sum(cents("value")).alias("usage_total"))
        .select(
            "*",
            cost.alias("cost"),
            F.round(cost, 2).cast(MONEY).alias("cost_half_up"),
            F.bround(cost, 2).cast(MONEY).alias("cost_half_even"),
            F.floor(cost).cast("long").alias("cost_floor"),
            F.ceil(cost).cast("long").alias("cost_ceiling"),
        )
    )
