"""Tests that skew-aware and inequality joins match the standard joins they replace."""

import random

import pytest
from pyspark.sql import functions as F

from flintmill.operators.history import daily_versions
from flintmill.operators.joins import (
    SALT,
    join_any,
    join_lookup,
    join_natural,
    join_salted,
    salt_hot_keys,
)
from flintmill.operators.range_joins import join_asof, join_range, join_valid_at
from flintmill.operators.skew import hot_keys
from flintmill.sources.literals import from_records
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 and the null key each cover about a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 20)
    return spark.range(600, numPartitions=4).withColumn("key", key)


@pytest.fixture
def names(spark):
    rows = [(0, "zero"), (0, "nought"), (1, "one"), (None, "none"), (99, "unused")]
    return from_records(spark, rows, "key long, name string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, skewed, names, how):
    assert_same_rows(
        join_salted(skewed, names, ["key"], how), skewed.join(names, "key", how)
    )


def test_salted_join_rejects_full_outer_join(skewed, names):
    with pytest.raises(ValueError, match="join type"):
        join_salted(skewed, names, ["key"], "full")


def test_salts_only_hot_keys_and_distributes_duplicate_rows(as_if_large, skewed):
    hot_keys_df = hot_keys(skewed, ["key"])
    assert {row.key for row in hot_keys_df.collect()} == {0, None}
    salted_df = salt_hot_keys(skewed.select("key"), hot_keys_df, ["key"])
    salt_counts = dict(salted_df.groupBy("key").agg(F.count_distinct(SALT)).collect())
    assert {key for key, n_salts in salt_counts.items() if n_salts > 1} == {0, None}


def test_small_lookup_is_broadcast(skewed, names):
    assert "hashpartitioning" not in get_physical_plan(
        join_lookup(skewed, names, ["key"])
    )


def test_large_lookup_is_salted(as_if_large, skewed, names):
    plan = get_physical_plan(join_lookup(skewed, names, ["key"]))
    assert any("SortMergeJoin" in line and SALT in line for line in plan.splitlines())


def test_join_any_matches_or_condition_join(skewed, names):
    right_df = names.withColumnRenamed("key", "code")
    by_id = F.col("id") == F.col("code")
    by_key = F.col("key") == F.col("code")
    assert_same_rows(
        join_any(skewed, right_df, [by_key, by_id]),
        skewed.join(right_df, by_key | by_id),
    )


def test_natural_join_requires_common_column(skewed, names):
    with pytest.raises(ValueError, match="shared column"):
        join_natural(skewed.select("id"), names)


def test_range_join_handles_widely_varying_interval_widths(spark):
    rng = random.Random(1)
    ranges = [
        (start := rng.randint(-500, 500), start + 3**n - 2)
        for n in range(12)
        for _ in "ab"
    ]
    ranges.append((-(2**63), 2**63 - 1))
    points = [
        None,
        *(
            bound + offset
            for pair in ranges[:-1]
            for bound in pair
            for offset in (-1, 0, 1)
        ),
    ]
    joined_df = join_range(
        spark.createDataFrame([(point,) for point in points], "x long"),
        spark.createDataFrame(ranges, "low long, high long"),
        *("x", "low", "high"),
    )
    matches = [
        (x, low, high) for x in points[1:] for low, high in ranges if low <= x <= high
    ]
    assert_same_rows(joined_df, [(None, None, None), *matches])


def test_point_in_time_join_handles_long_and_short_histories(spark):
    def offset_to_date(offset_col):
        return F.date_from_unix_date(F.col(offset_col).cast("int"))

    starts = {"long": [n * n for n in range(2, 42)], "short": [10, 500]}
    changes = [(key, start) for key in starts for start in starts[key]]
    changes_df = from_records(spark, changes, "key string, start int").withColumn(
        "at", offset_to_date("start")
    )
    facts_df = spark.range(1800).withColumn("key", F.explode(F.lit(list(starts))))
    joined_df = join_valid_at(
        facts_df,
        daily_versions(changes_df, ["key"], "at", "start"),
        ["key"],
        offset_to_date("id"),
    )
    expected = [
        (key, offset, max(start for start in starts[key] if start <= offset))
        for key in starts
        for offset in range(starts[key][0], 1800)
    ]
    assert_same_rows(joined_df.select("key", "id", "start"), expected)


def test_asof_join_within_groups(spark):
    quotes = [("a", 1, 10), ("a", 5, 50), ("b", 3, 30), (None, 0, 0)]
    expected = [
        ("a", 0, None, None),
        ("a", 4, 1, 10),
        ("a", 5, 5, 50),
        ("a", 5, 5, 50),
        ("a", None, None, None),
        ("b", 9, 3, 30),
        (None, 9, None, None),
    ]
    joined_df = join_asof(
        from_records(spark, [row[:2] for row in expected], "symbol string, traded int"),
        from_records(spark, quotes, "symbol string, quoted int, price int"),
        "traded",
        "quoted",
        by=["symbol"],
    )
    assert_same_rows(joined_df, expected)
