"""Updates, upserts and time travel, implemented as DataFrame transformations."""

import datetime
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flintmill.functions.columns import case_when, alias_columns
from flintmill.operators.profiling import require_unique
from flintmill.operators.ranking import latest_per_key
from flintmill.operators.windows import OrderedGroups

OPEN_END = datetime.date(9999, 12, 31)


def daily_versions(
    changes_df: DataFrame, keys: Sequence[str], changed_at: str, tie_breaker: str
) -> DataFrame:
    """Build an SCD Type 2 dimension from a change feed, keeping the latest change per key and day.

    Adds the half-open interval [`valid_from`, `valid_to`), `version_no` and `is_current`. Each
    window partition has at most one row per calendar day, however often the key changes.
    """
    dated_df = changes_df.withColumn("valid_from", F.col(changed_at).cast("date"))
    versions_df = latest_per_key(
        dated_df, [*keys, "valid_from"], [changed_at, tie_breaker]
    )
    version_window = Window.partitionBy(*keys).orderBy("valid_from")
    next_valid_from = F.lead("valid_from").over(version_window)
    return versions_df.withColumns(
        {
            "valid_to": F.coalesce(next_valid_from, F.lit(OPEN_END)),
            "version_no": F.row_number().over(version_window),
            "is_current": next_valid_from.isNull(),
        }
    )


def snapshot_as_of(
    changes_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    as_of: Column | int,
) -> DataFrame:
    """Return the latest change per key by `order_by`, among rows where `order_by[0] <= as_of`."""
    return latest_per_key(
        changes_df.filter(F.col(order_by[0]) <= as_of), keys, order_by
    )


def update_where(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    flag: str = "was_updated",
) -> DataFrame:
    """Update and flag rows matching `condition`, casting new values to the existing column types."""
    is_match = F.coalesce(condition, F.lit(False))
    updates = {
        name: F.when(is_match, value.cast(df.schema[name].dataType)).otherwise(
            F.col(name)
        )
        for name, value in assignments.items()
    }
    return df.withColumns({**updates, flag: is_match})


def merge_upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    update_when: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Upsert `source_df` into `target_df`, adding `merge_action` (`inserted`, `updated` or `kept`).

    Matched rows take `update_columns` from the source when `update_when(target_row, source_row)`
    is true or `update_when` is omitted. Both rows are passed as structs. Duplicate source keys
    raise `ValueError` because the result would be ambiguous.
    """
    require_unique(source_df, keys, "the merge source")
    value_columns = [name for name in target_df.columns if name not in keys]
    target_row = F.col("_old")
    source_row = F.col("_new")
    joined_df = target_df.select(*keys, F.struct(*value_columns).alias("_old")).join(
        source_df.select(*keys, F.struct(*value_columns).alias("_new")),
        list(keys),
        "full",
    )
    is_insert = target_row.isNull()
    is_update = source_row.isNotNull() & (
        F.lit(True) if update_when is None else update_when(target_row, source_row)
    )

    def merge_column(name: str) -> Column:
        use_source = is_insert | is_update if name in update_columns else is_insert
        return F.when(use_source, source_row[name]).otherwise(target_row[name])

    action = case_when([(is_insert, "inserted"), (is_update, "updated")], "kept")
    merged_columns = alias_columns({name: merge_column(name) for name in value_columns})
    return joined_df.select(*keys, *merged_columns, action.alias("merge_action"))


def change_history(
    changes_df: DataFrame,
    keys: Sequence[str],
    version: str,
    changed_at: str,
    tie_breaker: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Count source rows and inserted, updated and unchanged keys for each change feed version."""
    states_df = changes_df.groupBy(*keys, version).agg(
        F.count("*").alias("n_rows"),
        F.max(changed_at).alias("changed_at"),
        F.max_by(F.struct(*attributes), F.struct(changed_at, tie_breaker)).alias(
            "state"
        ),
    )
    # Each key has at most one state per version, regardless of its source row count.
    previous_state = F.lag("state").over(Window.partitionBy(*keys).orderBy(version))
    version_stats_df = (
        states_df.withColumn("before", previous_state)
        .groupBy(version)
        .agg(
            F.max("changed_at").alias("last_changed_at"),
            F.sum("n_rows").alias("source_rows"),
            F.count_if(F.isnull("before")).alias("n_inserted"),
            F.count_if(F.col("before") != F.col("state")).alias("n_updated"),
            F.count_if(F.col("before") == F.col("state")).alias("n_unchanged"),
        )
    )
    ordered_versions = OrderedGroups.of_derived(version_stats_df, [], [version])
    return ordered_versions.running(table_rows=("sum", "n_inserted")).rows()
