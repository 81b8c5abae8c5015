"""Row numbering, top-k and latest-row selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName
from flintmill.operators.windows import OrderedGroups


def number_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    position_col: str = "position",
    by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Assign consecutive row numbers from 1, globally or per group, in parallel across tasks."""
    return OrderedGroups.of(df, by, order).number(position_col, size).rows()


def zip_rows(
    left: DataFrame,
    left_order: Sequence[ColumnOrName],
    right: DataFrame,
    right_order: Sequence[ColumnOrName],
    pad: bool = False,
    left_size: str | None = None,
) -> DataFrame:
    """Join two sorted DataFrames on row `position`. With `pad`, pad the shorter one with nulls.

    `left_size` names an optional output column for the row count of `left`.
    """
    numbered = number_rows(left, left_order, size=left_size)
    return numbered.join(
        number_rows(right, right_order), "position", "full" if pad else "inner"
    )


def top_k(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top `k` rows, numbered from 1. Each task emits only its local top `k`."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "place",
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top `k` rows per group or, with `keep_ties`, all rows with dense rank <= `k`.

    Spark also applies the limit before the shuffle, which reduces skew from hot groups.
    """
    rank = F.dense_rank() if keep_ties else F.row_number()
    ranked = df.withColumn(rank_col, rank.over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.filter(F.col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row per key, sorting by `order` descending with nulls last."""
    descending_order = [F.desc(column) for column in order]
    return top_k_per_group(df, keys, descending_order, 1, "_age").drop("_age")
