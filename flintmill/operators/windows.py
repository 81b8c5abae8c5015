"""Skew-aware window functions for groups of any size.

A window function sends each group to one task. `OrderedGroups` does that only for groups whose
row count is small enough. Hot groups are range-partitioned into sorted blocks, which are
processed in parallel with a small amount of state carried across block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName, alias_columns
from flintmill.functions.numbers import floor_divide
from flintmill.operators.joins import join_lookup, with_group_totals
from flintmill.operators.skew import hot_keys, join_null_safe
from flintmill.session import HOT_KEY_MIN_ROWS, ROWS_PER_BLOCK
from flintmill.workspace import materialize, materialize_counted

_GLOBAL_GROUP_KEY = "_whole_table"


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


# Supported running aggregates, each paired with the function that merges two partial results.
_RUNNING_AGGREGATES = {
    "sum": (F.sum, _null_safe_add),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def _ensure_group_keys(
    df: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Add a constant grouping key if `by` is empty, so that all rows form one group."""
    return (
        (df, by)
        if by
        else (df.withColumn(_GLOBAL_GROUP_KEY, F.lit(0)), [_GLOBAL_GROUP_KEY])
    )


def _sort_into_blocks(df: DataFrame, sort_key: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort, adding a `_block` ID and a `_row` ID consecutive within it."""
    # The input partition ID breaks ties, so that even heavily duplicated rows span several blocks.
    # Range boundaries are sampled, so materialize to keep the partitioning stable downstream.
    return materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_key, "_origin")
        .sortWithinPartitions(*sort_key)
        .drop("_origin")
        .withColumns(
            {"_block": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `by` and sorted by `order`. Chain methods to add columns, then call `rows`.

    `order` should have no ties within a group, except between exact duplicates.
    """

    by: Sequence[str]
    order: Sequence[ColumnOrName]
    small: DataFrame | None
    blocked: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
    ) -> Self:
        """Detect hot groups and sort them into blocks. An empty `by` orders the whole table."""
        df, by = _ensure_group_keys(df, by)
        if by == [_GLOBAL_GROUP_KEY]:
            return cls(by, order, None, _sort_into_blocks(df, order))
        skewed_keys = hot_keys(df, by)
        if skewed_keys is None:
            return cls(by, order, df, None)
        small_groups = join_null_safe(df, F.broadcast(skewed_keys), by, "left_anti")
        hot_groups = join_null_safe(df, F.broadcast(skewed_keys), by, "left_semi")
        return cls(
            by, order, small_groups, _sort_into_blocks(hot_groups, [*by, *order])
        )

    @classmethod
    def of_derived(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
    ) -> Self:
        """Like `of`, but materialize first. Use for costly, often small inputs like aggregates."""
        df, by = _ensure_group_keys(df, by)
        materialized, n_rows = materialize_counted(df)
        if n_rows <= HOT_KEY_MIN_ROWS.get(df.sparkSession):
            return cls(by, order, materialized, None)
        return cls.of(materialized, by, order)

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far, dropping internal columns."""
        parts = (part for part in (self.small, self.blocked) if part is not None)
        internal_cols = ("_block", "_row", "_position", _GLOBAL_GROUP_KEY)
        return reduce(
            DataFrame.unionByName, (part.drop(*internal_cols) for part in parts)
        )

    def derive(self, **columns: Column) -> Self:
        """Add columns that depend only on the current row."""
        return self._add_columns(columns, lambda blocked: blocked.withColumns(columns))

    def number(self, position_col: str, size: str | None = None) -> Self:
        """Add a one-based row number within each group, and optionally the group's size."""

        def apply_blockwise(blocked: DataFrame) -> DataFrame:
            cumulative_rows = F.sum("_rows").over(self._group.orderBy("_block"))
            block_stats = {position_col: cumulative_rows - F.col("_last_row")}
            if size is not None:
                block_stats[size] = F.sum("_rows").over(self._group)
            block_aggs = {"_rows": F.count("*"), "_last_row": F.max("_row")}
            with_offsets = self._with_block_figures(blocked, block_aggs, block_stats)
            return with_offsets.withColumn(
                position_col, F.col(position_col) + F.col("_row")
            )

        window_exprs = {position_col: F.row_number().over(self._sorted).cast("long")}
        if size is not None:
            window_exprs[size] = F.count("*").over(self._group)
        return self._add_columns(window_exprs, apply_blockwise)

    def rank(self, rank_by: Sequence[str], first: str, last: str, dense: str) -> Self:
        """Rank rows by `rank_by`, which must be a prefix of the sort order.

        Adds the `first` and `last` row number of each set of tied rows, and the `dense` rank.
        """
        bounds = {first: F.min("_position"), last: F.max("_position")}
        is_new_rank = (F.col("_position") == F.col(first)).cast("long")
        with_bounds = self.number("_position").totals(rank_by, **bounds)
        return with_bounds.running(**{dense: ("sum", is_new_rank)})

    def totals(self, within: Sequence[str] = (), **aggs: Column) -> Self:
        """Add aggregates over each group, optionally subpartitioned by the `within` columns."""
        keys = [*self.by, *within]
        window_exprs = {
            name: agg.over(Window.partitionBy(*keys)) for name, agg in aggs.items()
        }
        return self._add_columns(
            window_exprs, lambda df: with_group_totals(df, keys, **aggs)
        )

    def running(self, inclusive: bool = True, **aggs: tuple[str, ColumnOrName]) -> Self:
        """Add a cumulative `sum`, `min` or `max`, given as `name=("sum", column)`.

        The frame covers all preceding rows and, if `inclusive`, the current row. Nulls are ignored.
        """
        partial_aggs = {
            name: _RUNNING_AGGREGATES[op][0](value)
            for name, (op, value) in aggs.items()
        }
        frame = (Window.unboundedPreceding, 0 if inclusive else -1)

        def apply_blockwise(blocked: DataFrame) -> DataFrame:
            prior_blocks = self._group.orderBy("_block").rowsBetween(
                Window.unboundedPreceding, -1
            )
            block_window = (
                Window.partitionBy(*self.by, "_block")
                .orderBy("_row")
                .rowsBetween(*frame)
            )
            prefix_aggs, merged = {}, {}
            for name, (op, _) in aggs.items():
                agg_func, merge_func = _RUNNING_AGGREGATES[op]
                prefix_aggs[name] = agg_func(name).over(prior_blocks)
                merged[name] = merge_func(
                    F.col(name), partial_aggs[name].over(block_window)
                )
            return self._with_block_figures(
                blocked, partial_aggs, prefix_aggs
            ).withColumns(merged)

        window = self._sorted.rowsBetween(*frame)
        window_exprs = {name: agg.over(window) for name, agg in partial_aggs.items()}
        return self._add_columns(window_exprs, apply_blockwise)

    def nearby(
        self,
        before: int,
        after: int,
        columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> Self:
        """Add window columns that read at most `before` preceding and `after` following rows."""

        def apply_with_overlap(blocked: DataFrame) -> DataFrame:
            chunk_size = max(ROWS_PER_BLOCK.get(blocked.sparkSession), before, after)
            position = F.col("_position")
            chunk_ids = F.sequence(
                floor_divide(position - after, chunk_size),
                floor_divide(position + before, chunk_size),
            )
            return (
                self.number("_position")
                .blocked.withColumn("_run", F.explode(chunk_ids))
                .withColumns(
                    columns(Window.partitionBy(*self.by, "_run").orderBy(position))
                )
                .filter(F.col("_run") == floor_divide(position, chunk_size))
                .drop("_run", "_position")
            )

        return self._add_columns(columns(self._sorted), apply_with_overlap)

    def trailing_sum(
        self, output_col: str, value_col: str, along: str, width: int
    ) -> Self:
        """Add a rolling sum of `value_col` over the inclusive range `[along - width, along]`.

        `along` must name a non-null integer column.
        """
        range_key = F.col(along).cast("long")

        def rolling_sum(window: WindowSpec, input_col: str) -> Column:
            return F.sum(input_col).over(
                window.orderBy(range_key).rangeBetween(-width, 0)
            )

        def sum_from_subtotals(blocked: DataFrame) -> DataFrame:
            chunk_id = floor_divide(range_key, width + 1)
            sums = (
                blocked.groupBy(*self.by, along)
                .agg(F.sum(value_col).alias(output_col))
                .withColumn("_run", F.explode(F.array(chunk_id, chunk_id + 1)))
                .withColumn(
                    output_col,
                    rolling_sum(Window.partitionBy(*self.by, "_run"), output_col),
                )
                .filter(F.col("_run") == chunk_id)
                .drop("_run")
            )
            return join_lookup(blocked, sums, [*self.by, along], null_safe=True)

        return self._add_columns(
            {output_col: rolling_sum(self._group, value_col)}, sum_from_subtotals
        )

    @property
    def _group(self) -> WindowSpec:
        return Window.partitionBy(*self.by)

    @property
    def _sorted(self) -> WindowSpec:
        return self._group.orderBy(*self.order)

    def _with_block_figures(
        self,
        blocked: DataFrame,
        aggs: Mapping[str, Column],
        stats: Mapping[str, Column],
    ) -> DataFrame:
        """Aggregate by group and block, derive `stats`, and join them back to the block's rows."""
        keys = [*self.by, "_block"]
        summary = (
            blocked.groupBy(*keys)
            .agg(*alias_columns(aggs))
            .select(*keys, *alias_columns(stats))
        )
        # Safe to broadcast: blocks and hot keys are each bounded by the shuffle partition count.
        return join_null_safe(blocked.drop(*stats), F.broadcast(summary), keys)

    def _add_columns(
        self,
        window_exprs: Mapping[str, Column],
        transform_blocks: Callable[[DataFrame], DataFrame],
    ) -> Self:
        return replace(
            self,
            small=(
                None
                if self.small is None
                else self.small.withColumns(dict(window_exprs))
            ),
            blocked=None if self.blocked is None else transform_blocks(self.blocked),
        )
