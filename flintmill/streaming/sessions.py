"""Windowed aggregation and sessionization for streams with arbitrarily late data.

Per-session state would require a watermark and would send a hot key to a single task. Instead,
events are bucketed into tiles: tumbling windows as long as the timeout. Only a key's first and last
event time per tile are needed, and these are plain streaming aggregates, combined map-side.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flintmill.functions.columns import alias_columns, record
from flintmill.functions.dates import (
    MICROS_PER_SECOND,
    epoch_micros,
    epoch_seconds,
    from_epoch_micros,
    from_epoch_seconds,
)
from flintmill.functions.numbers import floor_divide


def aggregate_by_tile(
    events: DataFrame,
    key: str,
    time: str,
    seconds: int,
    lateness: str | None,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate by key and `tile`, the index since the epoch of a tumbling window of `seconds`.

    `lateness` is the watermark delay, such as "1 hour". Tiles behind the watermark are evicted from
    state and accept no more rows. Without it, no rows are dropped and state grows without bound.
    """
    tile = floor_divide(epoch_micros(time), seconds * MICROS_PER_SECOND).alias("tile")
    if lateness is None:
        return events.groupBy(key, tile).agg(*alias_columns(aggregates))
    return (
        events.withColumn("_instant", F.timestamp_micros(epoch_micros(time)))
        .withWatermark("_instant", lateness)
        .groupBy(key, tile, F.window("_instant", f"{seconds} seconds"))
        .agg(*alias_columns(aggregates))
        .drop("window")
    )


def activity_tiles(
    events: DataFrame,
    key: str,
    time: str,
    gap_seconds: int,
    lateness: str | None = None,
) -> DataFrame:
    """Aggregate a stream to `first`, `last` and `hits` per key and `tile`, for sessionization."""
    bounds = {"first": epoch_micros(F.min(time)), "last": epoch_micros(F.max(time))}
    return aggregate_by_tile(
        events, key, time, gap_seconds, lateness, **bounds, hits=F.count("*")
    )


def sessions_from_tiles(tiles_df: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Merge tiles at most a gap apart into sessions, which end one gap after their last event."""
    gap_micros = gap_seconds * MICROS_PER_SECOND
    key_window = Window.partitionBy(key).orderBy("tile")
    exceeds_gap = F.col("first") - F.lag("last").over(key_window) > gap_micros
    return (
        tiles_df.withColumn("session", F.count_if(exceeds_gap).over(key_window))
        .groupBy(key, "session")
        .agg(
            from_epoch_micros(F.min("first")).alias("session_start"),
            from_epoch_micros(F.max("last") + gap_micros).alias("session_end"),
            F.sum("hits").alias("hits"),
        )
        .drop("session")
    )


def presence_tiles(
    events: DataFrame,
    key: str,
    time: str,
    timeout_seconds: int,
    lateness: str | None = None,
) -> DataFrame:
    """Aggregate a stream to the epoch seconds `seen` per key and `tile`, for active key counts."""
    event_seconds = F.collect_set(epoch_seconds(time))
    return aggregate_by_tile(
        events, key, time, timeout_seconds + 1, lateness, seen=event_seconds
    )


def active_counts_from_tiles(
    tiles_df: DataFrame, key: str, timeout_seconds: int
) -> DataFrame:
    """Count the keys `active` at each `event_second`: seen then or within the preceding timeout.

    Within a tile, a key is active until its last event in the previous tile times out, and again
    from its first event in this tile. Tiles can therefore be counted independently.
    """
    tile_seconds = timeout_seconds + 1
    tile = F.col("tile")
    null_long = F.lit(None).cast("long")
    activity_bounds = F.array(
        record(tile=tile, back_at=F.array_min("seen"), gone_at=null_long),
        record(
            tile=tile + 1, back_at=null_long, gone_at=F.array_max("seen") + tile_seconds
        ),
    )
    has_inactive_period = F.coalesce(F.col("gone_at") < F.col("back_at"), F.lit(True))
    deltas = F.array(
        record(
            second=F.when(F.isnotnull("gone_at"), tile * tile_seconds), step=F.lit(1)
        ),
        record(second=F.when(has_inactive_period, F.col("gone_at")), step=F.lit(-1)),
        record(second=F.when(has_inactive_period, F.col("back_at")), step=F.lit(1)),
    )
    deltas_df = (
        tiles_df.select(key, F.inline(activity_bounds))
        .groupBy(key, "tile")
        .agg(F.max("back_at").alias("back_at"), F.max("gone_at").alias("gone_at"))
        .select("tile", F.inline(deltas))
        .filter(F.isnotnull("second"))
    )
    events_df = tiles_df.select(
        "tile", F.explode("seen").alias("second"), F.lit(0).alias("step")
    )
    return (
        deltas_df.unionByName(events_df)
        .groupBy("tile", "second")
        .agg(
            F.sum("step").alias("change"),
            F.bool_or(F.col("step") == 0).alias("has_event"),
        )
        .withColumn(
            "active", F.sum("change").over(Window.partitionBy("tile").orderBy("second"))
        )
        .filter("has_event")
        .select(from_epoch_seconds("second").alias("event_second"), "active")
    )
