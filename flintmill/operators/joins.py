"""Equi-joins that handle skewed join keys.

Adaptive query execution (AQE) already splits skewed joins between two plain scans, so those don't
need these helpers. It cannot do so when one side is an aggregate, as is typical of enrichment joins.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from flintmill.functions.columns import alias_columns
from flintmill.functions.numbers import null_to_zero
from flintmill.functions.text import sql_name
from flintmill.operators.skew import hot_keys, join_null_safe, row_salt
from flintmill.session import broadcast_limit, shuffle_partitions
from flintmill.workspace import materialize_with_metrics

SALT = "_salt"

# Join types that never emit unmatched right rows, which replication would duplicate.
_LEFT_DRIVEN = ("inner", "left", "left_semi", "left_anti")
# Salt buckets smaller than a partition keep the load balanced when several hash to the same task.
_SALTS_PER_SHARE = 8
_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 16


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    match data_type:
        case StructType():
            payload_bytes = sum(
                _value_bytes(value[field.name], field.dataType) for field in data_type
            )
        case StringType() | BinaryType():
            payload_bytes = null_to_zero(F.octet_length(value))
        case ArrayType(elementType=NumericType()):
            payload_bytes = null_to_zero(F.array_size(value)) * _FIELD_BYTES
        case ArrayType() | MapType():
            # An element takes at least two characters as JSON, and eight bytes in a row.
            payload_bytes = null_to_zero(F.octet_length(F.to_json(value))) * 4
        case _:
            payload_bytes = 0
    return payload_bytes + _FIELD_BYTES


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the memory size of `df` as a hash table."""
    row_bytes = sum(
        _value_bytes(F.col(sql_name(field.name)), field.dataType) for field in df.schema
    )
    return null_to_zero(F.sum(F.lit(row_bytes + _ROW_OVERHEAD_BYTES)))


def _with_salt_count(df: DataFrame, hot: DataFrame, on: Sequence[str]) -> DataFrame:
    joined_df = join_null_safe(df, F.broadcast(hot), on, "left")
    n_salts = F.coalesce(F.col("_shares") * _SALTS_PER_SHARE, F.lit(1))
    return joined_df.withColumn(SALT, n_salts).drop("_shares")


def salt_hot_keys(df: DataFrame, hot: DataFrame, on: Sequence[str]) -> DataFrame:
    """Distribute each hot key's rows across its salt values. All other rows get salt 0."""
    salt = F.pmod(row_salt(df), SALT).cast("int")
    return _with_salt_count(df, hot, on).withColumn(SALT, salt)


def replicate_hot_keys(df: DataFrame, hot: DataFrame, on: Sequence[str]) -> DataFrame:
    """Replicate each hot key's rows once per salt value to match the output of `salt_hot_keys`."""
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col(SALT) - 1))
    return _with_salt_count(df, hot, on).withColumn(SALT, exploded_salts)


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool,
    hot: DataFrame | None = None,
) -> DataFrame:
    if how not in _LEFT_DRIVEN:
        raise ValueError(f"join type must be one of {_LEFT_DRIVEN}, not {how!r}")
    if hot is not None:
        left = salt_hot_keys(left, hot, on)
        right = replicate_hot_keys(right, hot, on)
        on = [*on, SALT]
    joined_df = (
        join_null_safe(left, right, on, how)
        if null_safe
        else left.join(right, list(on), how)
    )
    return joined_df.drop(SALT)


def join_salted(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of `left` (including null) to reduce skew.

    Only right rows with hot keys are replicated. The result is the same as an unsalted join.
    """
    return _equi_join(left, right, on, how, null_safe, hot_keys(left, on))


class Lookup:
    """A derived lookup table that is materialized and measured once, then joined to larger tables.

    Uses a broadcast join if its measured size is within the session's broadcast threshold, and a
    salted join otherwise.
    """

    def __init__(self, table: DataFrame):
        self.table, metrics = materialize_with_metrics(
            table, size=size_in_bytes(table), n_rows=F.count("*")
        )
        self.n_rows = metrics["n_rows"]
        self.is_small = metrics["size"] <= broadcast_limit(table.sparkSession)

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        null_safe: bool = False,
        renamed: Mapping[str, str] | None = None,
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join `df` to the lookup table, first renaming the lookup columns according to `renamed`.

        When chaining joins, pass the original DataFrame as `keys_from` so that hot key detection
        doesn't execute the earlier joins.
        """
        lookup_df = self.table.toDF(
            *((renamed or {}).get(name, name) for name in self.table.columns)
        )
        if self.is_small:
            return _equi_join(df, F.broadcast(lookup_df), on, how, null_safe)
        hot_keys_df = hot_keys(df if keys_from is None else keys_from, on)
        return _equi_join(df, lookup_df, on, how, null_safe, hot_keys_df)


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Enrich `df` from a derived table of unknown size; see `Lookup`."""
    return Lookup(table).join(df, on, how, null_safe)


def with_group_totals(df: DataFrame, by: Sequence[str], **totals: Column) -> DataFrame:
    """Join group aggregates to each row. Unlike a window, no task has to hold an entire group."""
    lookup = Lookup(
        df.groupBy(*by).agg(*alias_columns(totals), F.count("*").alias("_rows"))
    )
    totals_df = lookup.table.drop("_rows")
    if lookup.is_small:
        return join_null_safe(df, F.broadcast(totals_df), by)
    hot_keys_df = hot_keys(lookup.table, by, weight="_rows")
    return _equi_join(df, totals_df, by, "inner", null_safe=True, hot=hot_keys_df)


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames for a Python function. The caller must keep the groups small.

    Repartitioning explicitly stops Spark from coalescing partitions that are small but expensive
    to process. Re-aliasing the columns lets both sides derive from the same DataFrame.
    """
    n_partitions = shuffle_partitions(left.sparkSession)
    left_groups, right_groups = (
        df.toDF(*df.columns).repartition(n_partitions, *keys).groupBy(*keys)
        for df in (left, right)
    )
    return left_groups.cogroup(right_groups)


def join_array(left: DataFrame, right: DataFrame, array: str, key: str) -> DataFrame:
    """Join rows where the left `array` contains the right `key`, returning each pair once."""
    exploded_df = left.withColumn(key, F.explode(F.array_distinct(array))).drop(array)
    return join_salted(exploded_df.where(F.col(key).isNotNull()), right, [key])


def join_any(
    left: DataFrame, right: DataFrame, conditions: Sequence[Column]
) -> DataFrame:
    """Inner-join on any of several equality conditions, returning each pair of rows once.

    Spark would plan an OR condition as a nested loop join. Instead, each condition runs as a
    separate equi-join that excludes pairs matched by earlier conditions.
    """
    joined_dfs, already_matched = [], F.lit(False)
    for condition in conditions:
        joined_dfs.append(left.join(right, condition & ~already_matched))
        already_matched |= condition.eqNullSafe(True)
    return reduce(DataFrame.union, joined_dfs)


def join_natural(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on all shared column names. Sharing none is an error rather than a cross product."""
    join_keys = [name for name in left.columns if name in right.columns]
    if not join_keys:
        raise ValueError("a natural join needs at least one shared column name")
    return left.join(right, join_keys, how)


def lookup_replace(
    df: DataFrame, column: str, lookup_df: DataFrame, key: str, value: str
) -> DataFrame:
    """Map `column` through a lookup table with unique keys, leaving unmatched values unchanged."""
    replacements_df = lookup_df.select(
        F.col(key).alias(column), F.col(value).alias("_replacement")
    )
    joined_df = join_lookup(df, replacements_df, [column])
    return joined_df.withColumn(column, F.coalesce("_replacement", column)).select(
        *df.columns
    )
