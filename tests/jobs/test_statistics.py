"""Test statistical and text jobs that have no SQL equivalent against reference calculations."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from statistics import correlation, mean

import numpy as np
import pytest

from tests.job_runs import parametrize_jobs
from tests.support import assert_same_rows


def two_sided_p_value(r, n):
    """Compute a correlation's p-value by integrating the density of asin(r), a power of cosine."""

    def integrate_tail(start):
        angles = np.linspace(start, math.pi / 2, 20_001)
        return np.trapezoid(np.abs(np.cos(angles)) ** (n - 3), angles)

    return float(integrate_tail(math.asin(min(abs(r), 1))) / integrate_tail(0))


def chi_square_tail(statistic, dof):
    """Compute the chi-square upper-tail probability from the lower incomplete gamma series."""
    shape, x = dof / 2, statistic / 2
    log_terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1) for k in range(5000)
    )
    return 1 - math.fsum(map(math.exp, log_terms))


@parametrize_jobs("gene_pair_correlation", also_large=True)
def test_gene_correlations(outcome):
    measurements = defaultdict(lambda: defaultdict(list))
    for row in outcome.table("gene_values"):
        if None not in row.values():
            measurements[row["gene_id"]][row["patient_id"]].append(
                Fraction(row["biomarker_value"])
            )

    def compute_stats(x, y, method):
        r = correlation(x, y, method=method) if len(set(x)) > 1 < len(set(y)) else None
        p = two_sided_p_value(r, len(x)) if r is not None and len(x) >= 3 else None
        return [
            0.0 if value is not None and abs(value) < 1e-6 else value
            for value in (r, p)
        ]

    expected = []
    for a, b in combinations(sorted(measurements), 2):
        if patients := measurements[a].keys() & measurements[b].keys():
            x, y = (
                [float(mean(measurements[gene][patient])) for patient in patients]
                for gene in (a, b)
            )
            expected.append(
                (
                    a,
                    b,
                    len(patients),
                    *compute_stats(x, y, "linear"),
                    *compute_stats(x, y, "ranked"),
                )
            )
    assert_same_rows(outcome.rows, expected, tolerance=1e-7)


@parametrize_jobs("chi_square_selection")
def test_chi_square_selection(outcome):
    flights = outcome.sql(
        """SELECT DISTINCT flight_id, is_dep_delayed, carrier, origin, dest, dayofweek(fl_date),
                  floor(crs_dep_time / 100) FROM flights"""
    )
    _, labels, *features = zip(*(flight for flight in flights if None not in flight))
    results = []
    for name, values in zip(
        ["carrier", "origin", "dest", "weekday", "dep_hour"], features
    ):
        counts = Counter(zip(values, labels))
        observed = np.array(
            [[counts[value, label] for label in set(labels)] for value in set(values)]
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        statistic = float(((observed - expected) ** 2 / expected).sum())
        dof = (len(observed) - 1) * (len(observed.T) - 1)
        results.append((name, statistic, dof, chi_square_tail(statistic, dof)))
    results.sort(key=lambda result: (max(result[3], 1e-9), -result[1]))
    assert_same_rows(
        outcome.rows, [(*result, rank < 2) for rank, result in enumerate(results)]
    )


@parametrize_jobs("principal_components")
def test_principal_components(outcome):
    valid_embeddings = {
        row["vec_id"]: row["embedding"]
        for row in outcome.table("embeddings")
        if len(row["embedding"] or []) == 64
        and np.isfinite(np.array(row["embedding"], float)).all()
    }
    matrix = np.array(list(valid_embeddings.values()))
    axes = np.linalg.eigh(np.cov(matrix.T)).eigenvectors.T[:-3:-1]
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes])
    expected = [
        (vec_id, *point)
        for vec_id, point in zip(valid_embeddings, (matrix @ axes.T).tolist())
    ]
    assert_same_rows(outcome.rows, expected, tolerance=1e-7)


@parametrize_jobs(
    ["principal_components", "gene_pair_correlation", "word_vectors"], "empty"
)
def test_empty_input_returns_no_rows(outcome):
    assert outcome.rows == []


@parametrize_jobs(
    "price_rescale_by_brand",
    function=lambda pdf: pdf.assign(width=pdf["high"] - pdf["low"])[
        ["p_partkey", "width"]
    ],
    schema="p_partkey long, width double",
)
def test_custom_function_overrides_default_rescaling(outcome):
    expected = outcome.sql(
        """SELECT p_partkey, max(price) OVER brand - min(price) OVER brand
           FROM (SELECT *, if(isfinite(p_retailprice), p_retailprice, NULL) AS price FROM part)
           WINDOW brand AS (PARTITION BY p_brand)"""
    )
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs("character_count")
def test_character_count_uses_full_unicode_uppercasing(outcome):
    text = "".join(row["text"] or "" for row in outcome.table("documents")).upper()
    assert_same_rows(
        outcome.rows, Counter(char for char in text if not char.isspace()).items()
    )


@parametrize_jobs("hashed_term_vectors")
def test_hashed_vectors(outcome):
    tokens = {
        row["doc_id"]: re.findall(r"\S+", (row["text"] or "").lower(), re.ASCII)
        for row in outcome.table("documents")
    }
    doc_freqs = Counter(index for row in outcome.rows for index in row.slots)
    assert len(outcome.rows) == len(tokens) and set(doc_freqs) <= set(range(10_000))
    assert len(doc_freqs) >= min(len(set().union(*tokens.values())), 10_000) / 2
    idf = {
        index: math.log((len(tokens) + 1) / (n + 1)) * (n >= 2)
        for index, n in doc_freqs.items()
    }
    for row in outcome.rows:
        assert row.n_tokens == sum(row.counts) == len(tokens[row.doc_id])
        assert row.slots == sorted(set(row.slots))
        assert row.weights == pytest.approx(
            [tf * idf[i] for i, tf in zip(row.slots, row.counts)]
        )
