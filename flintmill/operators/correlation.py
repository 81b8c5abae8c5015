"""Rank products and pairwise correlations for panel members (e.g. genes) across samples and studies.

Each sample has few members, but the number of samples and studies is unbounded. Measurements are
therefore collected into per-sample arrays, which avoids a self-join and ensures that no task holds
all the samples for a member or pair.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flintmill.functions.columns import all_not_null
from flintmill.functions.numbers import floor_divide
from flintmill.functions.statistics import correlation_p_value, normalized_product
from flintmill.operators.joins import cogroup
from flintmill.operators.windows import OrderedGroups
from flintmill.session import ROWS_PER_BLOCK, shuffle_partitions
from flintmill.workspace import materialize

# Limits the member list that is collected and broadcast. The number of pairs grows quadratically.
MAX_CORRELATION_MEMBERS = 10_000

_RANKED_SCHEMA = "sample string, member int, value double, ranks array<double>"
_PARTIAL_MOMENTS_SCHEMA = (
    "a int, b int, n long, "
    "mean_a double, min_a double, max_a double, mean_b double, min_b double, max_b double, "
    "aa double, rank_aa double, ab double, rank_ab double, bb double, rank_bb double"
)
_RANKS_PER_SLICE = 1_000_000


def rank_product(df: DataFrame, study: str, member: str, value: str) -> DataFrame:
    """Return `n_studies` and `rank_product` (geometric mean of per-study ranks) for each member.

    Within each study, members are ranked by absolute mean in descending order (Breitling et
    al., 2004). Averaging log ranks avoids overflow for any number of studies.
    """
    # Decimal sum / count is far more precise than `avg`, so close means don't become ties.
    score = F.abs(F.sum(value) / F.count("*")).alias("score")
    scores_df = df.where(all_not_null(member, value)).groupBy(study, member).agg(score)
    return (
        OrderedGroups.of_derived(scores_df, [study], [F.desc("score"), member])
        .number("rank")
        .rows()
        .groupBy(member)
        .agg(
            F.count("*").alias("n_studies"),
            F.exp(F.avg(F.log("rank"))).alias("rank_product"),
        )
    )


def pairwise_correlation(
    df: DataFrame, member: str, sample: str, value: str
) -> DataFrame:
    """Compute Pearson and Spearman correlations and p-values for each member pair `a` < `b`.

    Replicates are averaged first. Correlations and ranks use only the `n` samples that contain
    both members. A correlation is null if either member is constant across those samples.
    """
    valid_df = df.where(all_not_null(member, sample, value)).select(
        F.col(member).cast("string").alias("name"),
        F.col(sample).cast("string").alias("sample"),
        F.col(value).alias("value"),
    )
    names = sorted(
        row["name"]
        for row in valid_df.select("name").distinct().take(MAX_CORRELATION_MEMBERS + 1)
    )
    if len(names) > MAX_CORRELATION_MEMBERS:
        raise ValueError(
            f"all pairs can be correlated for at most {MAX_CORRELATION_MEMBERS} members"
        )
    member_ids = pa.table(
        {"name": pa.array(names, pa.string()), "member": np.arange(len(names))}
    )
    members_df = F.broadcast(
        df.sparkSession.createDataFrame(member_ids, "name string, member int")
    )
    mean = (F.sum("value") / F.count("*")).cast("double").alias("value")
    cells = valid_df.join(members_df, "name").groupBy("member", "sample").agg(mean)
    samples_df = (
        _compute_pairwise_ranks(_assign_value_buckets(cells, len(names)))
        .repartition(shuffle_partitions(df.sparkSession), "sample")
        .groupBy("sample")
        .agg(
            F.sort_array(F.collect_list(F.struct("member", "value", "ranks"))).alias(
                "cells"
            )
        )
    )
    correlations_df = _merge_partial_moments(
        samples_df.select("cells").mapInArrow(_partial_moments, _PARTIAL_MOMENTS_SCHEMA)
    )
    for side in "ab":
        correlations_df = correlations_df.join(
            members_df.toDF(f"name_{side}", side), side
        )
    return correlations_df.select(
        F.col("name_a").alias("a"),
        F.col("name_b").alias("b"),
        "n",
        "pearson",
        correlation_p_value("pearson", "n").alias("pearson_p"),
        "spearman",
        correlation_p_value("spearman", "n").alias("spearman_p"),
    )


def _assign_value_buckets(cells: DataFrame, n_members: int) -> DataFrame:
    """Split each member's sorted values into range buckets (`band`).

    Tied values share a bucket. A run of ties too large for one task gets its own bucket and is
    split into chunks (`piece`); it needs no sorting because all its ranks are equal. Also adds
    `partners`, a bitset of the members present in the sample.
    """
    block_size = ROWS_PER_BLOCK.get(cells.sparkSession)
    word_index = F.shiftright("member", 6)
    bit_mask = F.expr("shiftleft(1L, member % 64)")
    bitset_words = (
        F.bit_or(F.when(word_index == i, bit_mask).otherwise(0)).over(
            Window.partitionBy("sample")
        )
        for i in range(n_members // 64 + 1)
    )
    with_partners_df = materialize(cells.withColumn("partners", F.array(*bitset_words)))
    numbered_df = (
        OrderedGroups.of(with_partners_df, ["member"], ["value", "sample"])
        .number("position")
        .totals(within=["value"], run_start=F.min("position"), run_length=F.count("*"))
        .rows()
    )
    is_long_run = F.col("run_length") > block_size
    shared_bucket = floor_divide(F.col("run_start") - 1, block_size) * block_size
    return materialize(
        numbered_df.select(
            *with_partners_df.columns,
            F.when(is_long_run, F.col("run_start"))
            .otherwise(shared_bucket)
            .alias("band"),
            F.when(is_long_run, floor_divide("position", block_size))
            .otherwise(0)
            .alias("piece"),
        )
    )


def _compute_pairwise_ranks(bucketed_df: DataFrame) -> DataFrame:
    """Compute each value's centred rank per partner, over the samples both members share."""
    pair_window = Window.partitionBy("member", "partner")
    running_count = F.sum("count").over(
        pair_window.orderBy("band").rangeBetween(Window.unboundedPreceding, 0)
    )
    n_below = running_count - F.sum("count").over(
        Window.partitionBy("member", "partner", "band")
    )
    n_above = F.sum("count").over(pair_window) - running_count
    midranks_df = (
        bucketed_df.select(
            "member", "band", "piece", F.posexplode("partners").alias("word", "bits")
        )
        .groupBy("member", "band", "piece", "word", "bits")
        .count()
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .where(F.getbit("bits", "bit") == 1)
        .groupBy(
            "member",
            "band",
            "piece",
            (F.col("word") * 64 + F.col("bit")).alias("partner"),
        )
        .agg(F.sum("count").alias("count"))
        .select(
            "member",
            "band",
            "piece",
            "partner",
            ((n_below - n_above) / 2).alias("middle"),
        )
    )
    chunks = cogroup(bucketed_df, midranks_df, ["member", "band", "piece"])
    return chunks.applyInArrow(_rank_chunk, _RANKED_SCHEMA)


def _rank_chunk(cells: pa.Table, middles: pa.Table) -> pa.Table:
    """Rank a chunk's values per partner and centre the ranks on the bucket's midrank."""
    bitset_words = (
        cells["partners"].combine_chunks().flatten().to_numpy().reshape(len(cells), -1)
    )
    cell_idx, partner_ids = np.nonzero(
        np.unpackbits(bitset_words.view(np.uint8), axis=1, bitorder="little")
    )
    n_partners = np.bincount(cell_idx)
    partner_idx = pd.Index(middles["partner"].to_pandas()).get_indexer(partner_ids)
    values = pd.Series(np.repeat(cells["value"].to_numpy(), n_partners))
    centred_ranks = (
        values.groupby(partner_idx).rank().to_numpy()
        - (np.bincount(partner_idx)[partner_idx] + 1) / 2
    )
    ranks = pa.ListArray.from_arrays(
        np.append(0, n_partners.cumsum()).astype(np.int32),
        centred_ranks + middles["middle"].to_numpy()[partner_idx],
    )
    return cells.select(["sample", "member", "value"]).append_column("ranks", ranks)


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one row of moments per pair, in slices to limit memory use."""
    acc = None
    for batch in batches:
        samples = batch.column(0)
        n_ranks = samples.value_lengths().to_numpy().astype(np.int64) ** 2
        _, slice_starts = np.unique(
            n_ranks.cumsum() // _RANKS_PER_SLICE, return_index=True
        )
        for start, end in pairwise([*slice_starts, len(samples)]):
            moments = _compute_pair_moments(_align_member_pairs(samples[start:end]))
            acc = (
                moments
                if acc is None
                else _merge_local_moments(pd.concat([acc, moments]))
            )
    if acc is not None:
        yield pa.RecordBatch.from_pandas(acc, preserve_index=False)


def _align_member_pairs(samples: pa.ListArray) -> pd.DataFrame:
    """Return the values and pairwise ranks of members `a` < `b` for each sample containing both."""
    cells = samples.flatten()
    sizes = samples.value_lengths().to_numpy().astype(np.int64)
    members = cells.field("member").to_numpy()
    values = cells.field("value").to_numpy()
    ranks = cells.field("ranks").flatten().to_numpy()

    # A cell's n-th rank corresponds to its pairing with the n-th cell of the same sample.
    n_partners = np.repeat(sizes, sizes)
    rank_offsets = (n_partners.cumsum() - n_partners) - np.repeat(
        sizes.cumsum() - sizes, sizes
    )
    cell_idx = np.repeat(np.arange(len(cells)), n_partners)
    partner_idx = np.arange(len(ranks)) - rank_offsets[cell_idx]
    a = cell_idx[cell_idx < partner_idx]
    b = partner_idx[cell_idx < partner_idx]
    return pd.DataFrame(
        {
            "a": members[a],
            "b": members[b],
            "value_a": values[a],
            "value_b": values[b],
            "rank_a": ranks[rank_offsets[a] + b],
            "rank_b": ranks[rank_offsets[b] + a],
        }
    )


def _compute_pair_moments(pairs_pdf: pd.DataFrame) -> pd.DataFrame:
    """Compute each pair's count, per-side mean, min and max, and sums of centred products."""
    grouped = pairs_pdf.groupby(["a", "b"])
    deviations = {
        x: pairs_pdf[f"value_{x}"] - grouped[f"value_{x}"].transform("mean")
        for x in "ab"
    }
    products = {}
    for x, y in ("aa", "ab", "bb"):
        products[f"{x}{y}"] = deviations[x] * deviations[y]
        products[f"rank_{x}{y}"] = pairs_pdf[f"rank_{x}"] * pairs_pdf[f"rank_{y}"]
    aggregations = {
        "n": ("value_a", "size"),
        **{
            f"{stat}_{x}": (f"value_{x}", stat)
            for x in "ab"
            for stat in ("mean", "min", "max")
        },
        **{name: (name, "sum") for name in products},
    }
    moments = pairs_pdf.assign(**products).groupby(["a", "b"]).agg(**aggregations)
    return moments.reset_index()


def _merge_local_moments(partials_pdf: pd.DataFrame) -> pd.DataFrame:
    """Merge partial moments into one row per pair, recentring them on the pair's pooled mean."""
    partials_pdf = partials_pdf.reset_index(drop=True)
    pair_keys = [partials_pdf["a"], partials_pdf["b"]]
    n = partials_pdf["n"]
    weights = n / n.groupby(pair_keys).transform("sum")
    pooled_means = {
        x: (partials_pdf[f"mean_{x}"] * weights).groupby(pair_keys).transform("sum")
        for x in "ab"
    }
    deltas = {x: partials_pdf[f"mean_{x}"] - pooled_means[x] for x in "ab"}
    recentred_pdf = partials_pdf.assign(
        **{
            x + y: partials_pdf[x + y] + n * deltas[x] * deltas[y]
            for x, y in ("aa", "ab", "bb")
        },
        **{f"mean_{x}": pooled_means[x] for x in "ab"},
    )
    agg_by_prefix = {"mean": "first", "min": "min", "max": "max"}
    aggregations = {
        name: agg_by_prefix.get(name.partition("_")[0], "sum")
        for name in partials_pdf.columns[2:]
    }
    return recentred_pdf.groupby(["a", "b"]).agg(aggregations).reset_index()


def _merge_partial_moments(partials_df: DataFrame) -> DataFrame:
    """Compute correlations from partial moments.

    Moments are merged about their pooled mean (Chan, Golub and LeVeque, 1979).
    """
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    recentred_df = partials_df.withColumns(
        {
            mean_col: F.col(mean_col)
            - F.sum(F.col(mean_col) * n).over(pair_window) / F.sum(n).over(pair_window)
            for mean_col in ("mean_a", "mean_b")
        }
    )
    ab, aa, bb = (
        F.sum(F.col(x + y) + n * F.col(f"mean_{x}") * F.col(f"mean_{y}"))
        for x, y in ("ab", "aa", "bb")
    )
    both_non_constant = (F.min("min_a") < F.max("max_a")) & (
        F.min("min_b") < F.max("max_b")
    )
    return recentred_df.groupBy("a", "b").agg(
        F.sum(n).alias("n"),
        F.when(both_non_constant, normalized_product(ab, aa, bb)).alias("pearson"),
        normalized_product(F.sum("rank_ab"), F.sum("rank_aa"), F.sum("rank_bb")).alias(
            "spearman"
        ),
    )
