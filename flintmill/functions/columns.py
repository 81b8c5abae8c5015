"""Helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing expressions through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression with its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def record(**fields: ColumnOrName) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return F.struct(*alias_columns(fields))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def case_when(
    branches: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, falling back to `default`."""
    case_expr = None
    for condition, value in branches:
        case_expr = (F if case_expr is None else case_expr).when(condition, value)
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it repeatedly."""
    return F.get(F.transform(F.array(value), body), 0)


def array_value_counts(
    array: ColumnOrName, value_field: str, count_field: str
) -> Column:
    """Count each distinct non-null element, returning (value, count) structs sorted by value.

    Counting within the row avoids the shuffle that explode and groupBy would require.
    """

    def run_length_encode(sorted_values: Column) -> Column:
        def get_run_end(element: Column, index: Column) -> Column:
            return F.when(
                ~element.eqNullSafe(F.get(sorted_values, index + 1)), index + 1
            )

        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, index: Column) -> Column:
                length = end - F.coalesce(F.get(run_ends, index - 1), F.lit(0))
                return record(
                    **{
                        value_field: F.get(sorted_values, end - 1),
                        count_field: length.cast("long"),
                    }
                )

            return F.transform(run_ends, encode_run)

        return let(
            F.array_compact(F.transform(sorted_values, get_run_end)), encode_runs
        )

    return let(F.sort_array(F.array_compact(array)), run_length_encode)


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression so downstream filters and projections don't recompute it.

    Catalyst inlines a plain alias into every pushed-down filter, but doesn't inline a generator.
    """
    return F.explode_outer(F.array(column))
