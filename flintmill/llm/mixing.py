"""Weighted source mixing by pivotal sampling, using only DataFrame operations.

A source's target usually implies a fractional number of copies per document. Sampling those
fractions independently would cause random deviations from the target. In the pivotal method
(Deville and Tillé, 1998), two undecided documents exchange mass (expected words), randomly and
without bias, until one fraction reaches 0 or 1. The other carries over to the next step. The steps
run as a tree aggregation in which each node passes one residual to its parent, leaving a single
fraction per source.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.functions.columns import case_when, record
from flintmill.functions.numbers import floor_divide
from flintmill.functions.randomness import uniform
from flintmill.llm.documents import WORD_PATTERN, null_to_empty
from flintmill.operators.joins import Lookup
from flintmill.operators.skew import join_null_safe
from flintmill.operators.windows import OrderedGroups
from flintmill.workspace import materialize, materialize_with_metrics, store_table

# Adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]

# Approximate number of candidates aggregated in each tree node.
_FAN_IN = 128


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    rules = [
        (F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", case_when(rules, 0.0))


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = OrderedGroups.of_derived(sources, [], [F.asc_nulls_last("source")])
        cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
        weight = F.get(F.lit([float(value) for value in cycle]), cycle_index)
        return ordered.number("place").rows().withColumn("weight", weight).drop("place")

    return assign_weights


def _words_per_weight(sources: DataFrame, budget: float, cap: Column) -> float:
    """Return the word budget per unit of weight, redistributing any excess over a source's cap."""
    rate, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * rate >= cap
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return rate
        rate = max(rate, (budget - (capped_words or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _pivotal_sampling_step(state: Column, challenger: Column) -> Column:
    """Redistribute mass between the state's undecided candidate (`holder`) and `challenger`.

    Each candidate has a `size` and a `mass`, the expected word count from its extra copy. The step
    preserves the total mass and each candidate's expected mass. If a candidate is rounded up, its
    key is appended to `winners`.
    """
    holder = state["holder"]
    total = holder["mass"] + challenger["mass"]
    upper = F.least(holder["size"], total)
    lower = F.greatest(total - challenger["size"], F.lit(0))
    holder_gains = challenger["draw"] * (upper - lower) < holder["mass"] - lower

    def pivot(recipient: Column, donor: Column) -> Column:
        def build_state(
            candidate: Column, mass: Column, selected_keys: Column
        ) -> Column:
            return record(
                holder=candidate.withField("mass", mass), winners=selected_keys
            )

        updated_keys = F.concat(state["winners"], F.array(recipient["key"]))
        rounded_up = build_state(donor, total - recipient["size"], updated_keys)
        undecided = build_state(recipient, total, state["winners"])
        return F.when(total >= recipient["size"], rounded_up).otherwise(undecided)

    return F.when(holder_gains, pivot(holder, challenger)).otherwise(
        pivot(challenger, holder)
    )


def _sample_extra_copies(candidates: DataFrame, n_levels: int, seed: int) -> DataFrame:
    """Return the `source` and `key` of the candidates selected for an extra copy.

    The `node` column assigns each candidate to a leaf of the aggregation tree.
    """
    members, selections = F.col("entrants"), []
    initial = record(holder=F.get(members, 0), winners=F.array().cast("array<bigint>"))
    final_state = F.aggregate(
        F.slice(members, 2, F.size(members)), initial, _pivotal_sampling_step
    )
    for level in range(n_levels):
        draw = uniform(seed, f"duel {level}", "key").alias("draw")
        sorted_members = F.sort_array(
            F.collect_list(F.struct("key", "size", "mass", draw))
        )
        nodes = candidates.groupBy("source", "node").agg(
            sorted_members.alias("entrants")
        )
        results = materialize(
            nodes.select("source", "node", F.inline(F.array(final_state)))
        )
        selections.append(results.select("source", F.explode("winners").alias("key")))
        parent = floor_divide(F.col("node"), _FAN_IN).alias("node")
        candidates = results.select("source", parent, "holder.*")
    selected_residuals = candidates.filter(2 * F.col("mass") > F.col("size")).select(
        "source", "key"
    )
    return reduce(DataFrame.union, selections, selected_residuals)


class Mixture:
    """Samples documents so that the word count of each `source` matches its weight.

    The word budget is `share` times the corpus word count. Each source is capped at `max_epochs`
    times its own word count, and the excess is redistributed by weight. A source's sampled word
    count differs from its target by at most half a document.

    A null source is treated as its own source. Documents without words are never sampled. Rows
    with the same ID and text are rounded together as one larger document. The result depends on
    the seed and the rows, not on row order or partitioning. Empty input produces an empty mixture.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        self._docs = docs
        self._key = F.xxhash64(F.lit(seed), "doc_id", null_to_empty()).alias("key")
        word_count = (
            F.regexp_count(null_to_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        self._sizes = store_table(
            docs.select("doc_id", "source", self._key, word_count)
        )

        totals = self._sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("*") / _FAN_IN).alias("n_leaves"),
        )
        sources, metrics = materialize_with_metrics(
            weights(totals), words=F.sum("source_size"), n_leaves=F.max("n_leaves")
        )
        cap = F.col("source_size") * float(max_epochs)
        words_per_weight = _words_per_weight(
            sources, share * (metrics["words"] or 0), cap
        )
        target = F.least(F.col("weight") * words_per_weight, cap)
        epochs = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
        self._sources = Lookup(
            sources.withColumns({"target": target, "epochs": epochs})
        )

        # Merge duplicate rows first, since they would all hash to the same leaf.
        candidates = (
            self._sources.join(self._sizes, ["source"], "inner", null_safe=True)
            .withColumn("mass", F.col("epochs") % 1 * F.col("size"))
            .filter(F.col("mass") > 0)
            .groupBy("source", F.pmod("key", "n_leaves").alias("node"), "key")
            .agg(
                F.sum("size").alias("size"),
                (F.max("mass") * F.count("*")).alias("mass"),
            )
        )
        n_levels = 1 + math.ceil(
            math.log2(metrics["n_leaves"] or 1) / math.log2(_FAN_IN)
        )
        self._winners = store_table(_sample_extra_copies(candidates, n_levels, seed))

    def plan(self) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `source`.
        """
        copies = F.when(F.col("size") > 0, F.col("copies")).otherwise(0)
        return self._with_copies(self._sizes, self._winners).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with each input row emitted unchanged once per sampled copy."""
        non_empty_docs = self._docs.filter(F.col("text").rlike(WORD_PATTERN))
        keyed = non_empty_docs.select(F.struct("*").alias("row"), "source", self._key)
        # Selected keys grow with the corpus, so never broadcast them. A shuffle hash join avoids
        # sorting the texts.
        counted = self._with_copies(keyed, self._winners.hint("shuffle_hash"))
        return counted.select(
            "row", F.explode(F.array_repeat(F.lit(0), "copies"))
        ).select("row.*")

    def _with_copies(self, df: DataFrame, selected_keys: DataFrame) -> DataFrame:
        extras = selected_keys.withColumn("extra", F.lit(1))
        with_extras = join_null_safe(df, extras, ["key", "source"], "left")
        joined = self._sources.join(
            with_extras, ["source"], null_safe=True, keys_from=self._sizes
        )
        copies = F.floor("epochs").cast("int") + F.coalesce("extra", F.lit(0))
        return joined.withColumn("copies", copies)
