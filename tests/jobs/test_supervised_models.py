"""Test that supervised models perform well on held-out data and report correct metrics."""

import math
from collections import Counter, defaultdict
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.job_runs import parametrize_jobs
from tests.support import read_text_lines


def held_out(outcome, test_fraction):
    test_rows = [row for row in outcome.rows if row.is_test]
    assert len(test_rows) / len(outcome.rows) == pytest.approx(test_fraction, abs=0.06)
    return test_rows


def accuracy(rows, label_col, pred_col):
    return fmean(row[label_col] == row[pred_col] for row in rows)


def rmse(rows, label_col, pred_col):
    return math.sqrt(
        fmean((float(row[label_col]) - row[pred_col]) ** 2 for row in rows)
    )


def r2(rows, label_col, pred_col):
    return (
        1
        - (rmse(rows, label_col, pred_col) / pstdev(row[label_col] for row in rows))
        ** 2
    )


@parametrize_jobs("delay_linear_regression")
def test_linear_regression_matches_least_squares(outcome):
    query = "SELECT flight_id, [1, try_cast(dep_delay AS INT), taxi_out, distance] FROM flights"
    features = dict(outcome.sql(query))
    matrix = np.array([features[row.flight_id] for row in outcome.rows], float)
    weights = np.linalg.lstsq(matrix, [row.arr_delay for row in outcome.rows])[0]
    assert [row.prediction for row in outcome.rows] == pytest.approx(
        matrix @ weights, abs=1e-6
    )
    ols_rmse = rmse(outcome.rows, "arr_delay", "prediction")
    assert (
        ols_rmse
        <= rmse(outcome.rows, "arr_delay", "elastic_prediction")
        <= ols_rmse + 1
    )
    assert outcome.report()["least_squares"]["rmse"] == pytest.approx(ols_rmse)


@parametrize_jobs("air_time_glm_tuning", "typical")
def test_glm_tuning(outcome):
    flights = outcome.sql("SELECT DISTINCT flight_id, distance, air_time FROM flights")
    _, distance, air_time = np.array(
        [flight for flight in flights if None not in flight]
    ).T
    coefs = np.polyfit(distance, air_time, 1)
    rows = sorted(outcome.rows)
    assert (rows[0].slope, rows[0].intercept) == pytest.approx(tuple(coefs))
    assert rows[0].cv_rmse == pytest.approx(
        np.std(air_time - np.polyval(coefs, distance)), rel=0.1
    )
    assert rows[0].slope > rows[1].slope > rows[2].slope and rows[0].n_flights == len(
        distance
    )
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda row: row.cv_rmse)
    ]


@parametrize_jobs("delay_forest_job", "typical")
def test_random_forest_reports_r2_and_feature_importances(outcome):
    score = r2(held_out(outcome, 0.2), "arr_delay", "prediction")
    assert score >= 0.4 and outcome.report()["test_r2"] == pytest.approx(score)
    _, *lines = read_text_lines(outcome.folder / "importances")
    importances = {
        name: float(value) for name, value in (line.split(",") for line in lines)
    }
    assert set(importances) == {"dep_delay", "carrier", "taxi_out", "distance"}
    assert list(importances.values()) == sorted(importances.values(), reverse=True)
    assert sum(importances.values()) == pytest.approx(1)


@parametrize_jobs("delay_tree_regressors", "typical")
def test_tree_regressors(outcome):
    for pred_col in ("tree_prediction", "boosted_prediction"):
        assert r2(held_out(outcome, 0.2), "arr_delay", pred_col) >= 0.4
    leaf_labels = defaultdict(list)
    for row in outcome.rows:
        leaf_labels[row.tree_prediction] += [] if row.is_test else [row.arr_delay]
    assert len(leaf_labels) <= 32
    assert list(leaf_labels) == pytest.approx(
        [fmean(labels) for labels in leaf_labels.values()]
    )


@parametrize_jobs("delay_logistic_classifier", "typical")
def test_logistic_classifier(outcome):
    test_rows = held_out(outcome, 0.2)
    on_time, late = (
        np.array([r.probability for r in test_rows if r.label == y]) for y in (0, 1)
    )
    auc = np.mean(np.sign(late[:, None] - on_time) + 1) / 2
    assert auc >= 0.85 and outcome.report()["test_auc_roc"] == pytest.approx(auc)
    assert all(row.prediction == (row.probability > 0.5) for row in outcome.rows)


@parametrize_jobs("delay_logistic_classifier")
def test_unlabelled_flights_are_scored_but_excluded_from_test_set(outcome):
    unlabelled = [row for row in outcome.rows if row.label is None]
    assert unlabelled and all(
        not row.is_test and 0 <= row.probability <= 1 for row in unlabelled
    )


@parametrize_jobs("delay_classifier_tuning", "typical")
def test_classifier_tuning_saves_best_model(outcome):
    [best] = [row for row in outcome.rows if row.is_best]
    assert (
        len(outcome.rows) == 7
        and best.mean_auc == max(row.mean_auc for row in outcome.rows) >= 0.85
    )
    saved_model = PipelineModel.load(str(outcome.folder / "model")).stages[-1]
    assert saved_model.getRegParam() == float(best.reg_param)


@parametrize_jobs("delay_classifier_tuning", strengths=(0.01, 0.5), n_folds=None)
def test_tuning_with_train_validation_split(outcome):
    assert sorted(row.is_best for row in outcome.rows) == [False, True]
    assert all(0.5 < row.mean_auc <= 1 for row in outcome.rows)


@parametrize_jobs("activity_tree_classifiers", "typical")
def test_tree_classifiers(outcome):
    test_rows = held_out(outcome, 0.2)
    scores = {
        "tree": accuracy(test_rows, "activity", "tree_activity"),
        "forest": accuracy(test_rows, "activity", "forest_activity"),
        "boosted": fmean(
            row.boosted_stairs == ("stairs" in row.activity) for row in test_rows
        ),
    }
    assert min(scores.values()) >= 0.9 and outcome.report()[
        "test_accuracy"
    ] == pytest.approx(scores)


@parametrize_jobs("activity_one_vs_rest", "typical")
def test_one_vs_rest(outcome):
    test_rows = held_out(outcome, 0.2)
    assert accuracy(test_rows, "activity", "predicted") >= 0.85
    confusion_matrix = Counter(
        {
            (c["actual"], c["predicted"]): c["n"]
            for c in outcome.report()["test_confusion"]
        }
    )
    assert confusion_matrix == Counter(
        (row.activity, row.predicted) for row in test_rows
    )


@parametrize_jobs("activity_neural_classifier", "typical")
def test_neural_classifier(outcome):
    assert accuracy(held_out(outcome, 0.25), "activity", "predicted") >= 0.8
    assert all(1 / 6 <= row.confidence <= 1 for row in outcome.rows)


@parametrize_jobs("stream_model_scoring", "typical")
def test_streaming_predictions(outcome):
    [(n_valid,)] = outcome.sql(
        "SELECT count(*) FROM activity_readings WHERE isfinite(x + y + z)"
    )
    assert len(outcome.rows) == n_valid
    assert (
        accuracy([row for row in outcome.rows if row.activity], "activity", "predicted")
        >= 0.8
    )


@parametrize_jobs("spam_filter", "typical")
def test_spam_filter(outcome):
    test_rows = held_out(outcome, 0.3)
    score = accuracy(test_rows, "label", "predicted")
    assert score >= 0.88 and outcome.report()["test_accuracy"] == pytest.approx(score)
    assert (
        accuracy(
            [row for row in test_rows if row.label == "spam"], "label", "predicted"
        )
        >= 0.65
    )
    assert {row.predicted for row in outcome.rows} == {"ham", "spam"}


@parametrize_jobs("embedding_classifier")
def test_embedding_classifier_ranks_errors(outcome):
    test_rows = sorted(
        held_out(outcome, 0.4), key=lambda row: (row.p_label, row.vec_id)
    )
    assert [row.error_rank for row in test_rows] == list(range(1, len(test_rows) + 1))
    assert [row["vec_id"] for row in outcome.report()["worst_errors"]] == [
        r.vec_id for r in test_rows[:10]
    ]
    train_rows = [row for row in outcome.rows if not row.is_test]
    priors = [
        n / len(train_rows) for n in Counter(row.label for row in train_rows).values()
    ]
    entropy = -sum(prior * math.log(prior) for prior in priors)
    assert fmean(-math.log(row.p_label) for row in train_rows) <= entropy + 0.001


@parametrize_jobs("rating_predictions", "typical")
def test_rating_predictions(outcome):
    users, movies = (
        {row[i] for row in outcome.rows if not row.is_test} for i in (0, 1)
    )
    for row in outcome.rows:
        assert (row.prediction is not None) == (
            row.user_id in users and row.movie_id in movies
        )
    test_rows = [row for row in held_out(outcome, 0.2) if row.prediction is not None]
    test_rmse = rmse(test_rows, "rating", "prediction")
    assert test_rmse <= 0.75 * pstdev(float(row.rating) for row in test_rows)
    assert outcome.report()["test_rmse"] == pytest.approx(test_rmse)


@parametrize_jobs("movie_recommendations", "typical")
def test_recommended_movies_are_rated_above_average(outcome):
    ratings = dict(outcome.sql("""SELECT (user_id, movie_id),
                      last(rating ORDER BY rated_at NULLS FIRST, rating)::DOUBLE
               FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id"""))
    for key_index, entity in enumerate(["user", "movie"]):
        rec_counts = Counter(
            row[key_index + 1] for row in outcome.rows if row.list_for == entity
        )
        assert rec_counts == {pair[key_index]: 10 for pair in ratings}
    rec_ratings = [
        ratings[row[1:3]]
        for row in outcome.rows
        if row.list_for == "user" and row[1:3] in ratings
    ]
    assert (
        len(rec_ratings) >= 100 and fmean(rec_ratings) >= fmean(ratings.values()) + 0.5
    )
    scores = {row[1:3]: row.score for row in outcome.rows}
    assert all(row.score == scores[row[1:3]] for row in outcome.rows)
