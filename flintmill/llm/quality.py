"""Score document quality with hierarchical empirical Bayes.

A classifier scores each document's text, and the other documents under the same path provide the
prior. The path mean is shrunk towards the host mean, and the host mean towards the corpus mean,
with stronger shrinkage for smaller groups. Between-host and between-path variances are estimated
from the corpus, so sites get no weight if they do not predict quality.
"""

import math
import operator
import string
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.functions.columns import alias_columns
from flintmill.functions.randomness import uniform
from flintmill.llm.documents import text_bytes
from flintmill.llm.tasks import per_text_udf
from flintmill.operators.joins import join_lookup, with_group_totals
from flintmill.session import ROWS_PER_BLOCK
from flintmill.workspace import materialize, materialize_with_metrics, store_table

# ASCII character classes whose frequencies are used as features: uppercase letters, digits,
# prose punctuation, and other symbols.
_CHARACTER_CLASSES = [
    list(characters.encode())
    for characters in (
        string.ascii_uppercase,
        string.digits,
        ".,;:?",
        "!#$%&*+/<=>@[\\]^_`{|}~",
    )
]
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.?!"。')
# Bounds on a prior's strength (a pseudo-count of documents) and on how close it can get to 0 or 1.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e12
_MIN_PRIOR = 1e-3


def _extract_text_features(text: bytes) -> list[float]:
    """Compute language-independent features from the full text."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_words = max(len(words), 1)
    n_bytes = max(sum(map(len, lines)), 1)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n_bigrams = max(len(words) - 1, 0)
    ratios = [
        *(byte_counts[char_class].sum() / n_bytes for char_class in _CHARACTER_CLASSES),
        sum(map(operator.eq, words, words[1:])) / n_words,
        (n_bigrams - len(set(zip(words, words[1:])))) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        sum(len(line) for line in lines if not line.endswith(_SENTENCE_ENDS)) / n_bytes,
    ]
    length_features = [math.log(n_words), n_words**-0.5, math.log(n_bytes / n_words)]
    return [*length_features, *ratios, *map(math.sqrt, ratios)]


def _logit(probability: Column) -> Column:
    clipped = F.least(F.greatest(probability, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))
    return F.log(clipped / (1 - clipped))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class TextClassifier:
    """A logistic regression model that predicts document quality from text features."""

    weights: tuple[float, ...]
    intercept: float
    # Prior log-odds of the positive (good) class in the training examples.
    base_log_odds: float

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_examples: int = 20_000, seed: int = 0
    ) -> Self:
        """Train on rows of `doc_id`, `text` and `label` (1 for good, 0 for bad).

        Other labels are ignored. Larger inputs are downsampled to about `max_examples` rows.
        If either class has no examples, every text gets the same score.
        """
        valid_df = labelled_df.filter(F.col("label").isin(0, 1))
        sampled_df = valid_df.filter(
            uniform(seed, "quality", "doc_id") * valid_df.count() < max_examples
        )
        features = array_to_vector(
            per_text_udf(_extract_text_features, "array<double>")(text_bytes())
        )
        train_df, class_counts = materialize_with_metrics(
            sampled_df.select(
                features.alias("features"), F.col("label").cast("double")
            ),
            good=F.count_if(F.col("label") == 1),
            bad=F.count_if(F.col("label") == 0),
        )
        base_log_odds = math.log((class_counts["good"] + 1) / (class_counts["bad"] + 1))
        if not all(class_counts.values()):
            return cls((), base_log_odds, base_log_odds)
        n_partitions = math.ceil(
            sum(class_counts.values()) / ROWS_PER_BLOCK.get(labelled_df.sparkSession)
        )
        model = LogisticRegression(regParam=1e-3, maxIter=40).fit(
            train_df.coalesce(n_partitions)
        )
        return cls(tuple(model.coefficients.tolist()), model.intercept, base_log_odds)

    def log_odds(self) -> Column:
        """Return the log-odds that a document is good given its full `text`, or null for blank text."""
        weights, intercept = self.weights, self.intercept

        def predict_log_odds(text: bytes) -> float | None:
            if not text.strip():
                return None
            return intercept + sum(
                map(operator.mul, weights, _extract_text_features(text))
            )

        return per_text_udf(predict_log_odds, "double")(text_bytes())


@dataclass(frozen=True)
class SitePrior:
    """The corpus mean quality and the prior strength at each level, as a pseudo-count of documents."""

    mean: float
    host_strength: float
    path_strength: float

    @classmethod
    def fit(cls, path_stats_df: DataFrame) -> Self:
        """Estimate the prior by nested ANOVA from each path's `n`, `total` and `squares`."""
        group_size = F.col("n").cast("double")
        fitted_sum_squares = F.col("total") ** 2 / F.col("n")
        host_terms = {
            "n": group_size,
            "total": "total",
            "squares": "squares",
            "n_paths": F.lit(1),
            "path_fit": fitted_sum_squares,
            "path_pairs": group_size**2,
        }
        corpus_terms = {name: name for name in host_terms} | {
            "n_hosts": F.lit(1),
            "host_fit": fitted_sum_squares,
            "host_pairs": group_size**2,
            "path_size": F.col("path_pairs") / group_size,
        }

        def sum_terms(terms: dict) -> list[Column]:
            return alias_columns({name: F.sum(term) for name, term in terms.items()})

        stats = (
            path_stats_df.groupBy("host")
            .agg(*sum_terms(host_terms))
            .agg(*sum_terms(corpus_terms))
            .first()
        )
        if not stats.n:
            return cls(0.5, _MAX_STRENGTH, _MAX_STRENGTH)

        def estimate_variance(sum_squares: float, weight: float) -> float:
            return max(sum_squares / weight, 0.0) if weight > 0.5 else 0.0

        residual_var = estimate_variance(
            stats.squares - stats.path_fit, stats.n - stats.n_paths
        )
        path_var = estimate_variance(
            stats.path_fit
            - stats.host_fit
            - (stats.n_paths - stats.n_hosts) * residual_var,
            stats.n - stats.path_size,
        )
        path_contribution = (stats.path_size - stats.path_pairs / stats.n) * path_var
        expected_sum_squares = (stats.n_hosts - 1) * residual_var + path_contribution
        host_var = estimate_variance(
            stats.host_fit - stats.total**2 / stats.n - expected_sum_squares,
            stats.n - stats.host_pairs / stats.n,
        )
        strengths = (
            (
                min(max(residual_var / group_var, _MIN_STRENGTH), _MAX_STRENGTH)
                if group_var
                else _MAX_STRENGTH
            )
            for group_var in (host_var, path_var)
        )
        return cls(stats.total / stats.n, *strengths)


def score_with_sites(
    predictions_df: DataFrame, base_log_odds: float, min_score: float = 0.5
) -> DataFrame:
    """Combine the `log_odds` of each `doc_id` with a prior based on its `host` and `path`.

    Returns `doc_id`, `score`, `keep`, `text_score`, `host`, `path`, `host_quality` and
    `path_quality`. Every document contributes to its site's statistics, using its `label` if that
    is 0 or 1 and its `text_score` otherwise. The statistics are leave-one-out, so a document's
    label doesn't leak into its own score.

    A null host or path is treated as a regular group. Null log-odds (e.g. from blank text) score 0.
    Duplicate rows are counted separately. Empty input returns an empty DataFrame.
    """
    text_score = F.coalesce(_sigmoid(F.col("log_odds")), F.lit(0.0))
    outcome = F.when(F.col("label").isin(0, 1), F.col("label")).otherwise(text_score)
    outcomes_df = store_table(
        predictions_df.select(
            "doc_id", "host", "path", "log_odds", outcome.alias("own")
        )
    )
    path_stats_df = materialize(
        outcomes_df.groupBy("host", "path").agg(
            F.count("*").alias("n"),
            F.sum("own").alias("total"),
            F.sum(F.col("own") ** 2).alias("squares"),
        )
    )
    prior = SitePrior.fit(path_stats_df)
    site_stats_df = with_group_totals(
        path_stats_df, ["host"], host_n=F.sum("n"), host_total=F.sum("total")
    )

    def posterior_mean(
        total_col: str, count_col: str, prior_mean: Column, strength: float
    ) -> Column:
        return (F.col(total_col) - F.col("own") + strength * prior_mean) / (
            F.col(count_col) - 1 + strength
        )

    host_quality = posterior_mean(
        "host_total", "host_n", F.lit(prior.mean), prior.host_strength
    )
    path_quality = posterior_mean("total", "n", host_quality, prior.path_strength)
    log_likelihood_ratio = F.col("log_odds") - base_log_odds
    score = F.coalesce(
        _sigmoid(log_likelihood_ratio + _logit(path_quality)), F.lit(0.0)
    )
    return join_lookup(
        outcomes_df, site_stats_df, ["host", "path"], null_safe=True
    ).select(
        "doc_id",
        score.alias("score"),
        (score >= min_score).alias("keep"),
        text_score.alias("text_score"),
        "host",
        "path",
        host_quality.alias("host_quality"),
        path_quality.alias("path_quality"),
    )
