"""Stateful operators whose result depends on the row order within each key.

A per-key state function would send a hot key's entire batch to one task and sort it in memory.
Instead, a key's state is its latest output row. That row is sorted ahead of the key's new rows,
and the update is expressed as running aggregates, which `OrderedGroups` distributes across tasks.

Input streams need the columns listed by each operator, plus `order`, the sort key within a batch.
Times are in epoch microseconds.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flintmill.functions.columns import record
from flintmill.functions.numbers import floor_divide
from flintmill.operators.windows import OrderedGroups
from flintmill.streaming.runs import StreamRun
from flintmill.streaming.sinks import LiveTable

# Maps (micro-batch, state of its keys, previous batch's changes) to the changed rows.
Step = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


def _fold(
    stream: DataFrame,
    key: str,
    state_ddl: str,
    sequence_cols: Sequence[str],
    update_state: Step,
    path: str,
    run: StreamRun,
) -> LiveTable:
    """Apply `update_state` to each batch, maintaining a table of `key` and `state_ddl` columns."""
    schema = StructType([stream.schema[key], *StructType.fromDDL(state_ddl)])
    table = LiveTable(stream.sparkSession, path, schema, [key], sequence_cols)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = table.touched_by(batch_df, batch_id - 1)
        table.update(
            update_state(batch_df, state_df, table.changes.before(batch_id)), batch_id
        )

    run.each_batch(stream, "append", process_batch)
    return table


def _prepend_state(
    state_df: DataFrame, new_rows_df: DataFrame, key: str
) -> OrderedGroups:
    """Group and order rows by key. The state row sorts first because its `order` is null."""
    combined_df = state_df.unionByName(new_rows_df, allowMissingColumns=True)
    return OrderedGroups.of_derived(combined_df, [key], ["order"])


def track_current_label(
    stream: DataFrame, run: StreamRun, key: str, path: str
) -> LiveTable:
    """Track each key's current `label` and its interval, `started` to `ended`.

    Input rows have `label` and `time`. A row with the current label extends the interval in either
    direction. A row with a different label replaces it if it is later than the interval's end, and
    is ignored otherwise. The current label is thus that of the first row with the latest time.
    """

    def update_state(
        batch_df: DataFrame, state_df: DataFrame, _: DataFrame
    ) -> DataFrame:
        new_rows_df = batch_df.withColumns(
            {"started": F.col("time"), "ended": F.col("time")}
        )
        rank_key = record(ended="ended", earliness=-F.col("position"), label="label")
        is_label_change = (F.col("ended") > F.col("lead.ended")) & (
            F.col("label") != F.col("lead.label")
        )
        intervals_df = (
            _prepend_state(state_df, new_rows_df, key)
            .number("position")
            .running(inclusive=False, lead=("max", rank_key))
            .derive(switches=F.coalesce(is_label_change, F.lit(True)))
            .running(spell=("sum", F.col("switches").cast("int")))
            .rows()
            .groupBy(key, "spell", "label")
            .agg(
                F.min("started").alias("started"),
                F.max("ended").alias("ended"),
                F.bool_or("switches").alias("leads_spell"),
            )
        )
        return (
            intervals_df.filter("leads_spell")
            .groupBy(key)
            .agg(F.max_by(F.struct("label", "started", "ended"), "spell").alias("last"))
            .select(key, "last.*")
            .join(state_df, state_df.columns, "left_anti")
        )

    return _fold(
        stream,
        key,
        "label string, started long, ended long",
        (),
        update_state,
        path,
        run,
    )


def sum_count_windows(
    stream: DataFrame, run: StreamRun, key: str, size: int, path: str
) -> DataFrame:
    """Sum `value` over tumbling count windows of `size` rows per key, returning complete windows.

    Each window has a 1-based `block_no`, the `total` of its values and `last_id`, its last `row_id`.
    """

    def update_state(
        batch_df: DataFrame, state_df: DataFrame, _: DataFrame
    ) -> DataFrame:
        rows_seen = (F.col("block_no") - 1) * size + F.col("n")
        prior_state_df = state_df.withColumn("seen", rows_seen)
        new_rows_df = batch_df.withColumns(
            {"n": F.lit(1), "seen": F.lit(1), "total": F.col("value")}
        )
        return (
            _prepend_state(prior_state_df, new_rows_df, key)
            .running(through=("sum", "seen"))
            .rows()
            .groupBy(
                key, (floor_divide(F.col("through") - 1, size) + 1).alias("block_no")
            )
            .agg(
                F.sum("n").alias("n"),
                F.sum("total").alias("total"),
                F.max_by("row_id", "through").alias("last_id"),
                F.count("order").alias("n_new"),
            )
            .filter(F.col("n_new") > 0)
        )

    state_ddl = "block_no long, n long, total double, last_id long"
    table = _fold(stream, key, state_ddl, ["block_no"], update_state, path, run)
    return table.changes.read().filter(F.col("n") == size).drop("n", "batch")


def cut_capped_sessions(
    stream: DataFrame, run: StreamRun, key: str, gap: int, max_rows: int, path: str
) -> LiveTable:
    """Sessionize rows of `time`, `value` and `label` per key. Rows must arrive in time order.

    A session `is_closed` once it has `max_rows` rows, or as soon as a row of any key is more than
    `gap` later than the session's last row. Each session has a `session_no`, `started`, `ended`,
    row count `n`, the `total` of its values and its distinct `labels` in order of appearance.
    """

    def update_state(
        batch_df: DataFrame, state_df: DataFrame, prior_changes_df: DataFrame
    ) -> DataFrame:
        is_closed = F.col("is_closed")
        # A closed session is needed only to number the next one. Any open session may time out,
        # so every batch carries all open sessions forward.
        prior_state_df = prior_changes_df.filter(~is_closed).union(
            state_df.filter(is_closed)
        )
        new_rows_df = batch_df.withColumns(
            {
                "started": F.col("time"),
                "ended": F.col("time"),
                "n": F.lit(1),
                "total": F.col("value"),
                "labels": F.array_compact(F.array("label")),
                "is_closed": F.lit(False),
            }
        )
        row_offset = F.coalesce("rows_before", F.lit(0))
        exceeds_gap = F.coalesce(
            F.col("started") - F.col("last_time") > gap, F.lit(True)
        )
        starts_session = ((row_offset - F.col("burst_start")) % max_rows == 0).cast(
            "long"
        )
        ordered_labels = F.sort_array(
            F.collect_list(F.struct("rows_before", "labels"))
        )["labels"]
        max_event_time = batch_df.agg(F.max("time")).first()[0]
        return (
            _prepend_state(prior_state_df, new_rows_df, key)
            .running(
                inclusive=False,
                rows_before=("sum", "n"),
                last_time=("max", F.when(~is_closed, F.col("ended"))),
            )
            .running(burst_start=("max", F.when(exceeds_gap, row_offset)))
            .running(number=("sum", F.coalesce("session_no", starts_session)))
            .rows()
            .filter(~is_closed)
            .groupBy(key, F.col("number").alias("session_no"))
            .agg(
                F.min("started").alias("started"),
                F.max("ended").alias("ended"),
                F.sum("n").alias("n"),
                F.sum("total").alias("total"),
                F.array_distinct(F.flatten(ordered_labels)).alias("labels"),
            )
            .withColumn(
                "is_closed",
                (F.col("n") == max_rows)
                | (F.lit(max_event_time) - F.col("ended") > gap).eqNullSafe(True),
            )
        )

    state_ddl = (
        "session_no long, started long, ended long, n long, total double, "
        "labels array<string>, is_closed boolean"
    )
    return _fold(stream, key, state_ddl, ["session_no"], update_state, path, run)
