"""Tests for exact top-k search, feature encoding and other ML utilities."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flintmill.ml.best_matches import TopKSearch, top_k_matches
from flintmill.ml.clustering import Gaussian, with_memberships
from flintmill.ml.factors import FactorModel
from flintmill.ml.training import FeatureEncoder, checkpoint_examples
from flintmill.ml.word_embeddings import mean_word_vectors
from flintmill.session import ROWS_PER_BLOCK, overridden
from flintmill.sources.literals import from_records
from flintmill.workspace import materialize
from tests.support import assert_same_rows


def create_vectors_df(spark, matrix):
    rows = list(enumerate(matrix.tolist()))
    return materialize(spark.createDataFrame(rows, "id long, features array<float>"))


@pytest.mark.parametrize("n_candidates", [3, 4000])
def test_top_k_matches_agrees_with_brute_force(spark, n_candidates):
    rng = np.random.default_rng(1)
    # The largest-norm candidates share a direction, so they give weak bounds for opposite queries.
    candidates = (rng.normal(size=(n_candidates, 4)) + 2).astype(np.float32)
    queries = rng.normal(size=(150, 4)).astype(np.float32)
    candidates[0] = queries[0] = 0
    with overridden(spark, {ROWS_PER_BLOCK.key: 80}):
        matches = top_k_matches(
            create_vectors_df(spark, queries),
            create_vectors_df(spark, candidates),
            4,
            k=5,
        ).collect()

    scores = queries.astype(float) @ candidates.astype(float).T
    top_scores = -np.sort(-scores)[:, :5]
    expected = [
        (query_id, i + 1, score) for (query_id, i), score in np.ndenumerate(top_scores)
    ]
    assert_same_rows([(row.id, row.place, row.score) for row in matches], expected)
    assert [row.score for row in matches] == pytest.approx(
        [scores[row.id, row.match] for row in matches]
    )
    assert len({(row.id, row.match) for row in matches}) == len(matches)


def test_top_k_search_cost_scales_subquadratically(spark):
    def measure_cost(n_rows):
        queries_df, candidates_df = (
            spark.range(n_rows).withColumn(
                "features", F.array(*map(F.randn, seeds)).cast("array<float>")
            )
            for seeds in (range(0, 400, 100), range(400, 800, 100))
        )
        with overridden(spark, {ROWS_PER_BLOCK.key: 250}):
            search = TopKSearch(queries_df, candidates_df, size=4, k=5)
        n_replicated_rows = search.visitors.count() + search.visited.count()
        return np.array(
            [n_replicated_rows, search.routes.agg(F.sum("n_pairs")).first()[0]]
        )

    # With 16 times the rows, a brute-force search would compare 256 times as many pairs.
    assert (measure_cost(32_000) / measure_cost(2_000) < 32).all()


def test_factor_model_supports_64_bit_ids(spark):
    ratings = [(2**40 + user, item, user * item) for user in (1, 2) for item in (1, 2)]
    schema = "user long, item long, rating float"
    ratings_df = from_records(spark, ratings, schema)
    model = FactorModel.fit(
        ratings_df, "user", "item", "rating", rank=1, maxIter=3, regParam=1e-6
    )
    pairs_df = from_records(spark, [*ratings, (1, 1, None)], schema)
    predictions_df = model.predict(pairs_df, "user", "item").select(
        "user", "item", "prediction"
    )
    assert_same_rows(predictions_df, pairs_df, tolerance=1e-3)


def test_outlier_is_assigned_to_most_likely_component(spark):
    mixture = [Gaussian(0.5, np.array([mean]), np.eye(1)) for mean in (0.0, 2.0)]
    points_df = from_records(spark, [(1,), (1000,)], "x double")
    assert_same_rows(
        with_memberships(points_df, mixture, ["x"]),
        [(1, 0, [0.5, 0.5]), (1000, 1, [0, 1])],
    )


def test_cooccurring_words_have_similar_embeddings(spark):
    rng = np.random.default_rng(1)
    topics = [["sun", "rain", "wind"], ["cat", "dog", "fox"]]
    texts = [rng.choice(topic, 20).tolist() for topic in topics * 400]
    texts += [["sun"], ["rain"], ["cat"], ["rare"], ["sun", "rare", "sun"], []]
    documents_df = spark.createDataFrame(
        list(enumerate(texts)), "id long, tokens array<string>"
    )
    vectors = sorted(mean_word_vectors(materialize(documents_df), "id", 3).collect())
    sun, rain, cat, rare, mixed, empty = (np.array(row.vector) for row in vectors[-6:])
    assert np.linalg.norm(sun - rain) < np.linalg.norm(sun - cat)
    assert mixed == pytest.approx((2 * sun + rare) / 3)
    assert rare.any() and not empty.any()


def test_empty_and_unseen_categories_are_encoded(spark):
    schema = "kind string, size int"
    encoder = FeatureEncoder.fit(
        from_records(spark, [("", 1), ("a", 2), ("a", 3)], schema), ["kind", "size"]
    )
    encoded = encoder.model.transform(
        from_records(spark, [("", 5), ("new", 6)], schema)
    ).collect()
    assert [encoder.by_slot(row.features.toArray()) for row in encoded] == [
        {"kind=a": 0, "kind=": 1, "size": 5},
        {"kind=a": 0, "kind=": 0, "size": 6},
    ]


def test_low_cardinality_numeric_columns_can_be_categorical(spark):
    df = from_records(spark, [(4, 1), (4, 2), (6, 3)], "cylinders int, weight int")
    encoder = FeatureEncoder.fit(df, df.columns, max_codes=2)
    assert encoder.slot_names == ["cylinders=4", "cylinders=6", "weight"]


def test_rejects_empty_training_data(spark):
    with pytest.raises(ValueError, match="no rows"):
        checkpoint_examples(spark.range(0))
