"""Test clustering, mixture and topic models against trivial baselines, and validate embeddings."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.job_runs import parametrize_jobs
from tests.support import read_parquet_rows


def load_sensor_points(outcome):
    query = "SELECT DISTINCT reading_id, x, y, z FROM activity_readings WHERE isfinite(x + y + z)"
    return np.array(outcome.sql(query))[:, 1:]


def kmeans_cost(points, centroids):
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2).min(axis=1).sum()


def gaussian_density(points, mean, covariance):
    deviations = points - mean
    exponent = (
        -np.einsum("ni,ij,nj->n", deviations, np.linalg.inv(covariance), deviations) / 2
    )
    return np.exp(exponent) / math.sqrt(np.linalg.det(2 * math.pi * covariance))


@parametrize_jobs("purchase_clusters", "typical")
def test_purchase_clusters(outcome):
    lines = outcome.sql(
        """SELECT invoice_date < '2011-07-01',
                  coalesce(unit_price, 0)::DOUBLE, coalesce(quantity, 0),
                  isodow(invoice_date) - 1 FROM invoice_lines WHERE invoice_date IS NOT NULL"""
    )
    centroids = [row.centre for row in outcome.rows]
    assert len(centroids) <= 20
    for split, is_train in (("test", False), ("train", True)):
        points = np.array(
            [
                [p, q, *np.eye(7)[day]]
                for in_train, p, q, day in lines
                if in_train == is_train
            ]
        )
        cost = sum(row[f"{split}_cost"] for row in outcome.rows)
        assert sum(row[f"n_{split}"] for row in outcome.rows) == len(points)
        assert cost == pytest.approx(kmeans_cost(points, centroids))
    assert cost <= kmeans_cost(points, [points.mean(axis=0)]) / 4


@parametrize_jobs("sensor_cluster_sweep", "typical")
def test_cluster_sweep(outcome):
    points = load_sensor_points(outcome)
    points /= points.std(axis=0, ddof=1)
    clusterings = defaultdict(list)
    for row in outcome.rows:
        clusterings[row.method, row.k].append(row)
    assert len(clusterings) == 14
    for (method, k), clusters in clusterings.items():
        cost = sum(row.cost for row in clusters)
        assert len(clusters) <= k and sum(row.n_points for row in clusters) == len(
            points
        )
        if method == "kmeans":
            assert cost == pytest.approx(
                kmeans_cost(points, [row.centre for row in clusters])
            )
        if k == 8:
            assert cost <= 0.35 * kmeans_cost(points, [points.mean(axis=0)])
            assert sum(row.majority_count for row in clusters) > len(points) / 2


@parametrize_jobs("sensor_gaussian_mixture", "typical")
def test_gaussian_mixture(outcome):
    points = load_sensor_points(outcome)
    components = sorted(outcome.rows)
    weighted_pdfs = np.array(
        [
            c.weight
            * gaussian_density(points, c.mean, np.reshape(c.covariance, (3, 3)))
            for c in components
        ]
    )
    baseline_pdf = gaussian_density(
        points, points.mean(axis=0), np.cov(points.T, bias=True)
    )
    assert np.log(weighted_pdfs.sum(axis=0)).mean() >= np.log(baseline_pdf).mean() + 0.3
    assert sum(c.weight * np.array(c.mean) for c in components) == pytest.approx(
        points.mean(axis=0), abs=0.01
    )
    assert [c.n_points for c in components] == np.bincount(
        weighted_pdfs.argmax(axis=0), minlength=5
    ).tolist()
    assert len(read_parquet_rows(outcome.folder / "memberships")) == len(points)


@parametrize_jobs("document_topics", "typical")
def test_topic_model_outperforms_unigram_baseline(outcome):
    texts = [(row["text"] or "").lower() for row in outcome.table("documents")]
    term_sets = [set(re.findall(r"\S+", text, re.ASCII)) for text in texts]
    doc_freq = Counter(term for terms in term_sets for term in terms)
    vocab = sorted(sorted(doc_freq, key=lambda term: (-doc_freq[term], term))[:500])
    rows = sorted(outcome.rows)
    assert [row[:3] for row in rows] == [
        (i, t, doc_freq[t]) for i in range(10) for t in vocab
    ]

    weights = np.reshape([row.weight for row in rows], (10, 500))
    assert weights.sum(axis=1) == pytest.approx(1)
    doc_term = np.array([[term in terms for term in vocab] for terms in term_sets])
    topic_loglik = (doc_term @ np.log(weights).T).max(axis=1).sum() / doc_term.sum()
    unigram_loglik = (
        doc_term @ np.log(doc_term.sum(axis=0) / doc_term.sum())
    ).sum() / doc_term.sum()
    assert topic_loglik >= unigram_loglik + 0.1
    assert [terms[0] for terms in outcome.report()["top_terms"]] == [
        r.term for r in rows if r.term_rank == 1
    ]


@parametrize_jobs("word_vectors")
def test_every_document_has_an_embedding(outcome):
    assert len(outcome.rows) == len(outcome.table("documents"))
    assert all(
        len(row.vector) == 3 and np.isfinite(row.vector).all() for row in outcome.rows
    )
    assert all(any(row.vector) == (row.n_tokens > 0) for row in outcome.rows)
