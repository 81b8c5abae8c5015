"""Deterministic samples and splits. A row's random draw depends only on the seed and its key."""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName, case_when, record
from flintmill.functions.randomness import uniform
from flintmill.operators.joins import join_lookup
from flintmill.session import shuffle_partitions

_Z_95_PERCENT = 1.96
_SLOTS_PER_PARTITION = 32


def in_sample(
    keys: Sequence[ColumnOrName], fraction: Column | float, seed: int
) -> Column:
    """Return a Bernoulli sampling predicate that is true with probability `fraction`."""
    return uniform(seed, "sample", *keys) < fraction


def split_name(
    keys: Sequence[ColumnOrName], weights: Mapping[str, float], seed: int
) -> Column:
    """Assign each row the name of one of several disjoint splits, in proportion to `weights`."""
    draw = uniform(seed, "split", *keys) * sum(weights.values())
    branches = [
        (draw < bound, name)
        for name, bound in zip(weights, accumulate(weights.values()))
    ]
    return case_when(branches[:-1], list(weights)[-1])


def stratum_fraction(stratum_col: str, fractions: Mapping[object, float]) -> Column:
    """Return the exact sampling fraction of a row's stratum, or 0 if the stratum isn't listed."""
    branches = [
        (F.col(stratum_col) == stratum, Decimal(str(frac)))
        for stratum, frac in fractions.items()
    ]
    return case_when(branches, Decimal(0))


def _random_sort_key(keys: Sequence[str], seed: int) -> Column:
    """Build a seeded random sort key, using the unique `keys` to break ties."""
    return record(draw=uniform(seed, "exact sample", *keys), key=F.struct(*keys))


def mark_exact_sample(
    df: DataFrame, keys: Sequence[str], size: int, seed: int, output_col: str
) -> DataFrame:
    """Flag exactly `size` random rows, or all rows if there are fewer."""
    sort_key = _random_sort_key(keys, seed)
    sampled_keys = df.select(sort_key.alias("ticket")).orderBy("ticket").limit(size)
    cutoff = sampled_keys.agg(F.max("ticket")).scalar()
    return df.withColumn(output_col, F.coalesce(sort_key <= cutoff, F.lit(False)))


def mark_exact_stratified_sample(
    df: DataFrame,
    keys: Sequence[str],
    stratum_col: str,
    fractions: Mapping[object, float],
    seed: int,
    output_col: str,
) -> DataFrame:
    """Flag exactly the requested fraction of each stratum, rounding the sample size up.

    The full table is never sorted or shuffled. Counting random draws per bucket identifies the
    bucket where a stratum reaches its sample size, and only that one is ranked to find the cutoff.
    """
    n_buckets = shuffle_partitions(df.sparkSession) * _SLOTS_PER_PARTITION
    sort_key = _random_sort_key(keys, seed)
    candidates = df.filter(F.col(stratum_col).isin(list(fractions))).select(
        stratum_col,
        sort_key.alias("_last_winner"),
        F.floor(sort_key["draw"] * n_buckets).alias("slot"),
    )
    window = Window.partitionBy(stratum_col)
    sample_size = F.ceil(
        F.sum("count").over(window) * stratum_fraction(stratum_col, fractions)
    )
    n_preceding = F.sum("count").over(window.orderBy("slot")) - F.col("count")
    cutoff_buckets = (
        candidates.groupBy(stratum_col, "slot")
        .count()
        .withColumn("places_left", sample_size - n_preceding)
        .filter(F.col("places_left").between(1, F.col("count")))
    )
    cutoffs = (
        join_lookup(candidates, cutoff_buckets, [stratum_col, "slot"], "inner")
        .withColumn("place", F.row_number().over(window.orderBy("_last_winner")))
        .filter(F.col("place") == F.col("places_left"))
        .select(stratum_col, "_last_winner")
    )
    is_sampled = F.coalesce(sort_key <= F.col("_last_winner"), F.lit(False))
    return join_lookup(df, cutoffs, [stratum_col]).select(
        *df.columns, is_sampled.alias(output_col)
    )


def estimate_counts(
    df: DataFrame,
    by: Sequence[str],
    row_key: Sequence[ColumnOrName],
    fraction: float,
    seed: int,
) -> DataFrame:
    """Estimate group row counts from a sample, with a 95% confidence interval [`low`, `high`]."""
    n_sampled = F.count("*")
    estimate = n_sampled * (1 / fraction)
    margin = F.sqrt(n_sampled) * (_Z_95_PERCENT * math.sqrt(1 - fraction) / fraction)
    return (
        df.filter(in_sample(row_key, fraction, seed))
        .groupBy(*by)
        .agg(
            n_sampled.alias("sampled"),
            estimate.alias("estimate"),
            (estimate - margin).alias("low"),
            (estimate + margin).alias("high"),
        )
    )
