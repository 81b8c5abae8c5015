"""Range, as-of and point-in-time joins, expressed as equi-joins to avoid nested loop joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.functions.numbers import floor_divide, null_to_zero
from flintmill.operators.joins import Lookup, join_lookup
from flintmill.operators.windows import OrderedGroups

# Cell width grows by a factor of 2**3 at each grid level.
_GRID_STEP_BITS = 3
# A fact is compared with up to this many versions of its key. Longer histories are binned by time.
_MAX_VERSIONS_COMPARED = 32


def _cell(value_col: str) -> Column:
    return F.call_function("shiftright", F.col(value_col).cast("long"), F.col("_grid"))


def join_range(
    points: DataFrame,
    ranges: DataFrame,
    value_col: str,
    start_col: str,
    end_col: str,
    how: str = "left",
) -> DataFrame:
    """Join each point to every range where `start_col <= value_col <= end_col`, all integers.

    Each range is indexed by the few cells it overlaps at a grid level matching its width, so wide
    ranges cost no more than narrow ones. Each distinct value probes one cell per level in use.
    """
    width = F.col(end_col).cast("decimal(20,0)") - F.col(start_col) + 1
    grid_bits = (F.floor(F.log2(width) / _GRID_STEP_BITS) * _GRID_STEP_BITS).cast("int")
    gridded = ranges.filter(F.col(start_col) <= F.col(end_col)).withColumn(
        "_grid", grid_bits
    )
    range_index = gridded.withColumn(
        "_cell", F.explode(F.sequence(_cell(start_col), _cell(end_col)))
    )

    probes = (
        points.select(value_col)
        .distinct()
        .withColumn("_grids", gridded.agg(F.collect_set("_grid")).scalar())
        .select(value_col, F.explode("_grids").alias("_grid"))
        .withColumn("_cell", _cell(value_col))
    )
    matches = (
        probes.join(range_index, ["_grid", "_cell"])
        .filter(F.col(value_col).between(F.col(start_col), F.col(end_col)))
        .drop("_grid", "_cell")
    )
    return join_lookup(points, matches, [value_col], how)


def join_asof(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Left-join each row to the right row with the greatest `right_on` <= its `left_on`.

    Rows must match on the `by` columns, and `right` must be unique on `by` and `right_on`.
    Distinct left values are unioned with the right rows, sorted, and forward-filled from them.
    """
    payload_cols = [
        right_on,
        *(name for name in right.columns if name not in (right_on, *by)),
    ]
    candidates = right.dropna(subset=[*by, right_on]).select(
        *by, F.col(right_on).alias(left_on), F.struct(*payload_cols).alias("_offer")
    )
    probes = left.select(*by, left_on).dropna().distinct()
    combined = candidates.unionByName(probes, allowMissingColumns=True)
    matches = (
        OrderedGroups.of_derived(combined, by, [left_on, F.col("_offer").isNull()])
        .running(_matched=("max", "_offer"))
        .rows()
        .filter(F.col("_offer").isNull())
        .select(*by, left_on, "_matched.*")
    )
    return join_lookup(left, matches, [*by, left_on])


def join_valid_at(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    as_of_date: Column,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Inner-join each fact to its key's version where `valid_from <= as_of_date < valid_to`.

    Keys with many versions are also joined on equal-width time bins, roughly one per version.
    """
    history = Lookup(versions)
    long_history_stats = (
        history.table.groupBy(*keys)
        .agg(F.min(valid_from), F.max(valid_from), F.count("*"))
        .toDF(*keys, "_first", "_last", "_versions")
        .filter(F.col("_versions") > _MAX_VERSIONS_COMPARED)
    )
    is_valid = (F.col(valid_from) <= as_of_date) & (as_of_date < F.col(valid_to))
    if long_history_stats.isEmpty():
        return history.join(facts, keys, "inner").filter(is_valid)
    stats_lookup = Lookup(long_history_stats)

    def time_bin(date: Column) -> Column:
        bin_days = floor_divide(F.datediff("_last", "_first"), F.col("_versions")) + 1
        return null_to_zero(
            floor_divide(F.datediff(F.least(date, "_last"), "_first"), bin_days)
        )

    def with_time_bin(df: DataFrame, bin_expr: Column) -> DataFrame:
        return stats_lookup.join(df, keys).select(*df.columns, bin_expr.alias("_era"))

    version_bins = F.explode(
        F.sequence(time_bin(F.col(valid_from)), time_bin(F.date_sub(valid_to, 1)))
    )
    join_inputs = with_time_bin(facts, time_bin(as_of_date)), with_time_bin(
        history.table, version_bins
    )
    return (
        join_lookup(*join_inputs, [*keys, "_era"], "inner")
        .filter(is_valid)
        .drop("_era")
    )
