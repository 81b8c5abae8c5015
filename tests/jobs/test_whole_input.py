"""Test that models train on the full input and that partial statistics merge exactly."""

import numpy as np
import pytest
from pyspark.ml.clustering import LDA

from flintmill.operators.correlation import pairwise_correlation
from flintmill.plans.corpus.vectors import document_topics
from flintmill.plans.sensors.clusters import sensor_cluster_sweep
from flintmill.plans.topics.spam import spam_filter
from flintmill.session import overridden
from flintmill.sources.files import write_files
from flintmill.sources.tables import table_path
from tests.job_runs import parametrize_jobs


def test_lda_fits_large_corpus_without_subsampling(spark, tmp_path, monkeypatch):
    documents = spark.range(5_000).selectExpr(
        "id AS doc_id", "concat('w', id % 7) AS text"
    )
    write_files(documents, table_path(tmp_path, "documents"))
    sample_fractions, original_fit = [], LDA.fit

    def spy_on_fit(estimator, df):
        sample_fractions.append(estimator.getSubsamplingRate() * df.count() / 5_000)
        return original_fit(estimator, df)

    monkeypatch.setattr(LDA, "fit", spy_on_fit)
    document_topics(spark, str(tmp_path), n_topics=2, iterations=2)
    assert sample_fractions == [1]


def test_bisecting_kmeans_separates_nearby_points(spark, tmp_path):
    axes = "array(0D, 1D, 100D)[id % 3] AS x", "0D AS y", "0D AS z"
    readings = spark.range(60).selectExpr(
        "id AS reading_id", *axes, "'sit' AS activity"
    )
    write_files(readings, table_path(tmp_path, "activity_readings"))
    clusters = sensor_cluster_sweep(spark, str(tmp_path), ks=[3]).filter(
        "method = 'bisecting'"
    )
    assert [row.n_points for row in clusters.collect()] == [20, 20, 20]


def test_spam_filter_handles_more_terms_than_features(spark, tmp_path):
    # Each synthetic message has one token that predicts the label and one unique token.
    line_expr = "concat(if(id % 2 = 0, 'ham\\tlunch', 'spam\\tprize'), ' w', 1000 + id) AS raw_line"
    lines = spark.range(900).selectExpr(
        "id AS line_id", "'messages' AS topic", line_expr
    )
    write_files(lines, table_path(tmp_path, "topic_lines"))
    test_rows = (
        spam_filter(spark, str(tmp_path), n_slots=64).filter("is_test").collect()
    )
    assert sum(row.label == row.predicted for row in test_rows) > 0.8 * len(test_rows)


@parametrize_jobs("activity_tree_classifiers", min_leaf_share=0.4, n_boosted_trees=1)
def test_tree_size_is_configurable(outcome):
    assert len({row.tree_activity for row in outcome.rows}) <= 2


def test_correlations_are_exact_across_arrow_batches(spark):
    values = np.random.default_rng(0).normal(1_000, 1, (40, 70))
    rows = [
        (f"{gene:02}", str(sample), float(v))
        for (sample, gene), v in np.ndenumerate(values)
    ]
    df = spark.createDataFrame(rows, "gene string, sample string, value double")
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        pairs = pairwise_correlation(df, "gene", "sample", "value").collect()
    ranks = values.argsort(axis=0).argsort(axis=0)
    upper_triangle = np.triu_indices(70, 1)
    for method, matrix in (("pearson", values), ("spearman", ranks)):
        expected = np.corrcoef(matrix.T)[upper_triangle]
        assert [row[method] for row in sorted(pairs)] == pytest.approx(
            expected, abs=1e-9
        )
