"""Tests that data mixing closely meets its targets, is unbiased and is deterministic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flintmill.llm.mixing import Mixture, cyclic_weights, named_weights
from tests.llm.corpora import create_df, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "doc_id long, text string, source string"


def assert_targets_are_met(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
        assert row.taken == row.copies * row.size and row.copies <= 3
        assert row.size == 0 or abs(row.copies - row.target / row.source_size) < 1
    for rows in by_source.values():
        abs_error = abs(sum(row.taken for row in rows) - rows[0].target)
        assert abs_error <= max(row.size for row in rows) / 2 + 1e-6


def test_excess_is_redistributed_until_targets_are_within_cap(spark, at_any_size):
    sizes = {"B": 700, "a": 70, "b": 10, "é": 0, None: 220}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    plan = Mixture(create_df(spark, rows, SCHEMA), cyclic_weights([1, 2, 3])).plan()
    targets = {"B": 760 / 3, "a": 210.0, "b": 30.0, "é": 0.0, None: 2 * 760 / 3}
    assert_same_rows(plan.select("source", "target"), targets.items())
    assert "Python" not in get_physical_plan(plan)


def test_deep_tree_meets_targets_without_length_bias(spark):
    docs = spark.range(60_000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("w "), F.when(F.col("id") % 2 == 0, 1).otherwise(20)).alias(
            "text"
        ),
        F.when(F.col("id") % 3 == 0, "hot").otherwise("rest").alias("source"),
    )
    plan = Mixture(docs, named_weights({"hot": 4, "rest": 1})).plan().collect()
    assert_targets_are_met(plan)
    for source, epochs in [("hot", 2.4), ("rest", 0.3)]:
        for size in (1, 20):
            copies = [
                row.copies for row in plan if (row.source, row.size) == (source, size)
            ]
            assert sum(copies) / len(copies) == pytest.approx(epochs, abs=0.02)


def test_plan_depends_on_seed_not_row_order_or_partitioning(spark):
    rng = random.Random(5)
    rows = [
        (n, "w " * rng.randrange(60), rng.choice(["a", "b", None])) for n in range(900)
    ]
    weights = cyclic_weights([1, 2, 3])
    plan = Mixture(create_df(spark, rows, SCHEMA), weights).plan().collect()
    assert_targets_are_met(plan)
    assert_same_rows(
        Mixture(create_df(spark, rows[::-1], SCHEMA).repartition(5), weights).plan(),
        plan,
    )
    assert set(
        Mixture(create_df(spark, rows, SCHEMA), weights, seed=1).plan().collect()
    ) != set(plan)


def test_edge_case_row_counts_match_plan(spark):
    rows = [(*row, "long" if row[0] == -6 else None) for row in make_edge_case_rows()]
    docs = with_conflicting_columns(
        create_df(spark, [*rows, (1, "left out", "unnamed")], SCHEMA)
    )
    mixture = Mixture(docs, named_weights({"long": 200, None: 1}))
    planned = Counter()
    for row in mixture.plan().collect():
        planned[row.doc_id] += row.copies
    mixed_df = mixture.documents()
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned
    assert (
        planned[-6] == 1
        and planned[-7] >= 3
        and planned[-1] == planned[-3] == planned[1] == 0
    )


def test_empty_input_returns_empty_mixture(spark):
    mixture = Mixture(create_df(spark, [], SCHEMA), cyclic_weights([1]))
    assert mixture.plan().collect() == mixture.documents().collect() == []
