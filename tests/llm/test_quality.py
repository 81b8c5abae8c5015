"""Tests for the text quality classifier and hierarchical shrinkage of site scores."""

import random

import pytest

from flintmill.llm.quality import SitePrior, TextClassifier, score_with_sites
from tests.llm.corpora import (
    create_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, label long"
SCORED_SCHEMA = "doc_id long, host string, path string, log_odds double, label long"
PATH_STATS_SCHEMA = "host long, n long, total double, squares double"


def simulate_path_stats(host_stddev: float, path_stddev: float) -> list[tuple]:
    rng, rows = random.Random(8), []
    for host in range(500):
        host_mean = rng.gauss(0.5, host_stddev)
        for _ in range(rng.randint(1, 8)):
            mean, n = rng.gauss(host_mean, path_stddev), rng.randint(1, 200)
            n_positive = float(sum(rng.random() < mean for _ in range(n)))
            rows.append((host, n, n_positive, n_positive))
    return rows


def test_fit_recovers_prior_strengths(spark):
    prior = SitePrior.fit(
        create_df(spark, simulate_path_stats(0.1, 0.05), PATH_STATS_SCHEMA)
    )
    assert prior.mean == pytest.approx(0.5, abs=0.02)
    assert prior.host_strength == pytest.approx(0.2375 / 0.1**2, rel=0.2)
    assert prior.path_strength == pytest.approx(0.2375 / 0.05**2, rel=0.2)
    homogeneous_prior = SitePrior.fit(
        create_df(spark, simulate_path_stats(0, 0), PATH_STATS_SCHEMA)
    )
    assert min(homogeneous_prior.host_strength, homogeneous_prior.path_strength) > 1_000


def test_site_prior_resolves_ambiguous_texts_and_shrinks_sparse_sites(
    spark, at_any_size
):
    label_counts = {
        ("good", "a"): (58, 2),
        ("good", "b"): (57, 3),
        ("good", "forum"): (24, 36),
        ("bad", "a"): (2, 58),
        ("bad", "b"): (3, 57),
        (None, None): (58, 2),
        ("sparse", "a"): (0, 1),
        ("bad", "new"): (0, 0),
        ("new", "a"): (0, 0),
    }
    rows = [(0, *site, 0.0, None) for site in label_counts] + [(1, "bad", "a", 9.0, 0)]
    for site, (n_positive, n_negative) in label_counts.items():
        rows += [(2, *site, 0.0, 1)] * n_positive + [(2, *site, 0.0, 0)] * n_negative
    result = score_with_sites(
        with_conflicting_columns(create_df(spark, rows, SCORED_SCHEMA)), 0.0
    ).collect()
    assert len(result) == len(rows)
    score = {(row.host, row.path): row.score for row in result if row.doc_id == 0}
    assert (
        score["bad", "a"] < 0.1 and score["good", "a"] > 0.9 and score[None, None] > 0.9
    )
    assert score["good", "forum"] < 0.5 and score["bad", "new"] < 0.15
    assert score["bad", "new"] < score["sparse", "a"] < score["new", "a"]
    assert score["new", "a"] == pytest.approx(206.5 / 371)
    assert [row.keep for row in result if row.doc_id == 1] == [True]


def test_classifier_uses_full_text_and_handles_edge_cases(spark):
    rng = random.Random(9)

    def make_prose(n_words: int) -> str:
        return " ".join(generate_words(rng, n_words)) + "."

    # Low-quality texts are synthetic: prose followed by a single repeated word.
    def make_low_quality_text(n_words: int) -> str:
        return make_prose(n_words) + " w1234" * n_words + "."

    sizes = [int(10 ** rng.uniform(1, 3.5)) for _ in range(200)]
    rows = [
        (n, (make_low_quality_text, make_prose)[n % 2](size), n % 2)
        for n, size in enumerate(sizes)
    ]
    rows += [(1, None, 0), (2, "x", None)]
    classifier = TextClassifier.fit(
        create_df(spark, rows, LABELLED_SCHEMA), max_examples=150
    )
    docs = with_conflicting_columns(
        create_df(
            spark,
            [
                *make_edge_case_rows(),
                (1, make_prose(5_000)),
                (2, make_low_quality_text(5_000)),
            ],
        )
    )
    log_odds = dict(docs.select("doc_id", classifier.log_odds()).collect())
    assert log_odds[2] < 0 < log_odds[1] and log_odds[-1] is log_odds[-3] is None


@pytest.mark.parametrize("rows", [[], [(1, "fine", 1)]], ids=["no labels", "one kind"])
def test_keeps_non_blank_texts_when_trained_on_fewer_than_two_classes(spark, rows):
    classifier = TextClassifier.fit(create_df(spark, rows, LABELLED_SCHEMA))
    docs = create_df(spark, [(1, "any", None), (2, "other", None)], LABELLED_SCHEMA)
    site_columns = {"host": docs.text, "path": docs.text}
    classified_df = docs.withColumns(
        {"log_odds": classifier.log_odds(), **site_columns}
    )
    scored_df = score_with_sites(classified_df, classifier.base_log_odds)
    assert [row.keep for row in scored_df.collect()] == [True] * 2


def test_blank_text_scores_zero_and_empty_input_returns_no_rows(spark):
    [row] = score_with_sites(
        create_df(spark, [(None,) * 5], SCORED_SCHEMA), 0.0
    ).collect()
    assert (row.score, row.keep) == (0, False)
    assert score_with_sites(create_df(spark, [], SCORED_SCHEMA), 0.0).collect() == []
