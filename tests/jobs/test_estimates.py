"""Check that samples, sketches and generated data stay within their expected error bounds."""

import math
from collections import Counter
from fractions import Fraction
from statistics import correlation, fmean

import pytest

from tests.job_runs import parametrize_jobs


@parametrize_jobs("approx_distinct_products", "typical")
def test_approx_distinct_counts_are_within_tolerance(outcome):
    exact_rows = outcome.sql(
        """SELECT country, [count(*), count(DISTINCT stock_code), count(DISTINCT customer_id)]
           FROM invoice_lines GROUP BY country"""
    )
    assert len(outcome.rows) == len(exact_rows)
    for country, n_lines, *estimates in outcome.rows:
        expected_lines, *exact_counts = dict(exact_rows)[country]
        assert n_lines == expected_lines
        assert all(
            abs(approx - exact) <= 0.4 * exact + 1
            for approx, exact in zip(estimates, exact_counts)
        )


@parametrize_jobs("approx_price_quantiles", "typical")
def test_approx_quantiles_are_within_rank_error(outcome):
    query = """SELECT country, list(unit_price) FROM invoice_lines
               WHERE unit_price IS NOT NULL GROUP BY country"""
    prices = dict(outcome.sql(query))
    assert len(outcome.rows) == 3 * len(prices)
    for country, percentile, n, price in outcome.rows:
        assert n == len(prices[country]) and price in prices[country]
        assert (
            sum(value < price for value in prices[country])
            <= (percentile / 100 + 0.05) * n + 1
        )
        assert (
            sum(value <= price for value in prices[country])
            >= (percentile / 100 - 0.05) * n - 1
        )


@parametrize_jobs("sampled_count_estimates", "typical")
def test_sampled_counts(outcome):
    sample_counts = Counter({row.origin: row.sampled for row in outcome.rows})
    for origin, n in outcome.sql(
        "SELECT origin, count(*) FROM flights GROUP BY origin"
    ):
        assert abs(sample_counts[origin] - 0.1 * n) <= 6 * math.sqrt(0.09 * n) + 3
    for row in outcome.rows:
        margin = 19.6 * math.sqrt(0.9 * row.sampled)
        assert row.estimate == 10 * row.sampled
        assert (row.low, row.high) == pytest.approx(
            (row.estimate - margin, row.estimate + margin)
        )


@parametrize_jobs("orders_sample_and_split", "typical")
def test_samples_have_expected_sizes_and_are_independent(outcome):
    rows, n = sorted(outcome.rows), len(outcome.rows)
    masks = {
        0.5: [int(row.in_sample) for row in rows],
        0.25: [int(row.split_name == "test") for row in rows],
        1000 / n: [int(row.in_exact_sample) for row in rows],
    }
    draw_counts = [row.draws for row in rows]
    assert sum(masks[1000 / n]) == 1000 and max(draw_counts) >= 2
    assert abs(sum(draw_counts) - 0.5 * n) <= 4 * math.sqrt(n)
    for fraction, mask in masks.items():
        assert abs(sum(mask) - fraction * n) <= 4 * math.sqrt(n)
        for other in (
            draw_counts,
            range(n),
            *(m for m in masks.values() if m is not mask),
        ):
            assert abs(correlation(mask, other)) < 4 / math.sqrt(n)


@parametrize_jobs("orders_stratified_sample", also_large=True)
def test_stratified_samples(outcome):
    fractions = {"F": Fraction(1, 10), "O": Fraction(1, 5), "P": Fraction(1, 2)}
    assert len(outcome.rows) == len(outcome.table("orders"))
    for status, n in Counter(row.o_orderstatus for row in outcome.rows).items():
        fraction = fractions.get(status, 0)
        rows = [row for row in outcome.rows if row.o_orderstatus == status]
        assert sum(row.in_exact_sample for row in rows) == math.ceil(n * fraction)
        tolerance = 6 * math.sqrt(n * fraction * (1 - fraction))
        assert abs(sum(row.in_sample for row in rows) - n * fraction) <= tolerance


@parametrize_jobs("star_fact_build", n_products=100)
def test_generated_fact_table(outcome):
    rows = outcome.rows
    n = len(outcome.table("lineitem"))
    assert sorted(row.transaction_id for row in rows) == list(range(n))
    assert all(
        (r.product_id, r.region_no) == (r.transaction_id % 100, r.transaction_id % 5)
        for r in rows
    )
    assert all(
        20190101 <= r.date_id <= 20230208 and 0 <= r.sales_amount < 500 for r in rows
    )
    assert {row.quantity for row in rows} == set(range(10))
    assert abs(fmean(row.quantity for row in rows) - 4.5) <= 18 / math.sqrt(n)
    assert abs(fmean(row.sales_amount for row in rows) - 250) <= 900 / math.sqrt(n)
