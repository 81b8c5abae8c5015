"""Language identification, with support for mixed-language texts.

A word's script determines its candidate languages. A naive Bayes model over character n-grams
scores the candidates, and the Viterbi algorithm labels all words in a text jointly, with a penalty
for each language switch. Inference requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flintmill.functions.columns import case_when, all_not_null
from flintmill.functions.randomness import uniform
from flintmill.llm.arrays import lengths_to_offsets, build_struct_lists, find_run_bounds
from flintmill.llm.documents import valid_text, with_struct_fields
from flintmill.llm.scripts import (
    N_FEATURES,
    N_SCRIPTS,
    WordBatch,
    script_table,
    split_words,
)
from flintmill.llm.tasks import broadcast, sliced_arrow_udf, iter_slices

UNDETERMINED = "und"
# A model uses a megabyte per language, so this bounds the data collected and broadcast.
MAX_LANGUAGES = 256

# A language is a candidate for any script that accounts for more than this fraction of its words.
_MIN_SCRIPT_SHARE = 0.02
# How strongly a language's feature frequencies are smoothed towards the mean of all languages.
_SMOOTHING = 0.01
# A word's features overlap, so each counts as only part of an observation.
_LETTER_WEIGHT, _WORD_WEIGHT = 0.15, 0.6
# The per-word score floor, and the score for languages that the word's script rules out.
_WORST_SCORE, _RULED_OUT = -6.0, -1e4
# Budget for text bytes times languages per call, since a call holds a score for each combination.
_SLICE_BUDGET = 2**23
_LABELS_SCHEMA = """struct<
    lang_pred: string, score: double,
    spans: array<struct<start: bigint, end: bigint, lang: string, score: double>>>"""


def _count_features(
    batches: Iterator[pa.RecordBatch], scripts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count features by language. Per-script word counts are appended as extra features."""
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            texts = batch["text"].filter(languages == language)
            counts = np.zeros(N_FEATURES + N_SCRIPTS, np.int64)
            for row_slice in iter_slices(texts):
                words = split_words(texts[row_slice], scripts)
                word_counts = np.bincount(words.spelling)
                np.add.at(counts[N_FEATURES:], words.script, word_counts)
                np.add.at(counts, words.word_features, word_counts)
                for features in words.letter_features:
                    np.add.at(counts, features, np.repeat(word_counts, words.n_letters))
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(seen), language),
                    "feature": seen,
                    "n": counts[seen],
                }
            )


def _log_ratios(counts: np.ndarray) -> np.ndarray:
    """Return smoothed log ratios of per-language to mean feature frequency, or 0 if unseen."""
    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    means = frequencies.mean(axis=1, keepdims=True)
    ratios = np.divide(
        frequencies, means, out=np.ones_like(frequencies), where=means > 0
    )
    totals = counts.sum(axis=1, keepdims=True)
    return np.log((1 - _SMOOTHING) * ratios + _SMOOTHING) * totals / (totals + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A model that scores words by language. The last axis of each array aligns with `labels`."""

    # Languages by descending frequency, then `UNDETERMINED` for scripts that no language uses.
    labels: list[str]
    log_priors: np.ndarray
    feature_scores: np.ndarray
    script_candidates: np.ndarray
    scripts: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, examples_per_language: int = 5_000, seed: int = 0
    ) -> Self:
        """Train on the rows where both `text` and `lang` are non-null.

        Languages with more than `examples_per_language` rows are downsampled to about that many.
        """
        labelled = docs.filter(all_not_null("lang", "text"))
        ranked_langs = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
        doc_counts = dict(ranked_langs.take(MAX_LANGUAGES + 1))
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")

        scripts = script_table()
        counts = np.zeros((N_FEATURES + N_SCRIPTS, len(doc_counts) + 1), np.float32)
        if doc_counts:
            lang_id = case_when(
                (F.col("lang") == name, i) for i, name in enumerate(doc_counts)
            )
            rates = F.lit(
                [examples_per_language / n_docs for n_docs in doc_counts.values()]
            )
            count_features = partial(_count_features, scripts=scripts)
            feature_counts = (
                labelled.filter(
                    uniform(seed, "language", "doc_id", "text") < F.get(rates, lang_id)
                )
                .select(lang_id.alias("language"), valid_text().alias("text"))
                .mapInArrow(count_features, "language int, feature bigint, n bigint")
                .groupBy("feature", "language")
                .agg(F.sum("n"))
                .toArrow()
            )
            feature, language, n = (
                column.to_numpy() for column in feature_counts.columns
            )
            counts[feature, language] = n

        script_counts = counts[N_FEATURES:]
        candidates = script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
        candidates[:, -1] = ~candidates.any(axis=1)
        return cls(
            labels=[*doc_counts, UNDETERMINED],
            log_priors=np.log([*doc_counts.values(), 1], dtype=np.float32),
            feature_scores=_log_ratios(counts[:N_FEATURES]),
            script_candidates=candidates,
            scripts=scripts,
        )

    def score(self, words: WordBatch) -> np.ndarray:
        """Return each word's log-likelihood per language, relative to its most likely language."""
        by_letter = sum(
            self.feature_scores.take(ids, axis=0) for ids in words.letter_features
        )
        scores = _LETTER_WEIGHT * np.add.reduceat(
            by_letter, lengths_to_offsets(words.n_letters)[:-1]
        )
        scores += _WORD_WEIGHT * self.feature_scores.take(words.word_features, axis=0)
        is_candidate = self.script_candidates[words.script]
        scores -= scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
        clipped = np.where(is_candidate, np.maximum(scores, _WORST_SCORE), _RULED_OUT)
        return clipped.take(words.spelling, axis=0)


def viterbi(
    scores: np.ndarray, text_ids: np.ndarray, log_priors: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's state on the best path through its text. A state change costs `penalty`.

    Decoding is vectorized across texts, sorted longest first, so a step is a few array operations.
    """
    first, last = find_run_bounds(text_ids)
    longest_first = np.argsort(first - last, kind="stable")
    first = first[longest_first]
    last = last[longest_first]
    active_counts = len(first) - np.cumsum(np.bincount(last - first + 1))[:-1]

    # The score of the best path into each state, relative to the best path into any state.
    relative_scores = np.empty_like(scores)
    prev_scores = np.broadcast_to(log_priors, (len(first), len(log_priors)))
    for step, n_texts in enumerate(active_counts.tolist()):
        positions = first[:n_texts] + step
        path_scores = prev_scores[:n_texts] + scores.take(positions, axis=0)
        path_scores -= path_scores.max(axis=1, keepdims=True)
        relative_scores[positions] = path_scores
        prev_scores = np.maximum(path_scores, -penalty)

    # A path switches into a state when staying in it would trail the best by more than the penalty.
    is_start = np.roll(relative_scores < -penalty, 1, axis=0)
    is_start[first] = True
    run_starts = np.maximum.accumulate(
        is_start * np.arange(len(text_ids), dtype=np.int32)[:, None]
    )
    states = np.full(len(text_ids), -1)
    while len(last):
        state = relative_scores[last].argmax(axis=1)
        start = run_starts[last, state]
        states[start] = state
        first, last = first[start > first], start[start > first] - 1
    starts = np.flatnonzero(states >= 0)
    return np.repeat(states[starts], np.diff(starts, append=len(text_ids)))


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    words = split_words(texts, model.scripts)
    scores = model.score(words)
    states = viterbi(scores, words.text, model.log_priors, penalty)

    first, last = find_run_bounds(words.text, states)
    text_ids = words.text[first]
    span_states = states[first]
    logits = np.add.reduceat(scores, first).astype(float) + model.log_priors
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = odds[np.arange(len(first)), span_states] / odds.sum(axis=1)
    n_letters = np.add.reduceat(words.end - words.start, first)

    total_letters = np.bincount(text_ids, n_letters, len(texts))
    weighted_letters = np.zeros((len(texts), len(model.labels)))
    np.add.at(weighted_letters, (text_ids, span_states), n_letters * confidence)
    weighted_letters[:, -1] = 0
    predicted = np.where(
        total_letters > 0, weighted_letters.argmax(axis=1), len(model.labels) - 1
    )

    labels = pa.array(model.labels)
    spans = {
        "start": words.start[first],
        "end": words.end[last],
        "lang": labels.take(span_states),
        "score": confidence,
    }
    text_scores = weighted_letters.max(axis=1) / np.maximum(total_letters, 1)
    return pa.StructArray.from_arrays(
        [
            labels.take(predicted),
            text_scores,
            build_struct_lists(text_ids, len(texts), spans),
        ],
        ["lang_pred", "score", "spans"],
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, computed solely from each row's full `text`.

    A span has a `start` and an exclusive `end` in code points, a `lang`, and that language's
    probability as its `score`. `lang_pred` is the language with the highest letter count, weighted
    by span probability, and `score` is that count as a fraction of all letters. Ties go to the
    language that was more common in training.

    Words in a script that no language uses form `und` spans, so a text containing only such words
    gets the most common language with score 0. If a text has no letters, or the model had no
    training data, the result is `und` with score 0.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    predict_udf = sliced_arrow_udf(
        lambda texts: _predict_languages(texts, broadcast_model.value, switch_penalty),
        _LABELS_SCHEMA,
        _SLICE_BUDGET // max(len(model.labels), 4),
    )
    return with_struct_fields(docs, predict_udf(valid_text()))


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the documents that score at least `min_score` for a known language, unchanged."""
    nested_docs = docs.select(F.struct("*").alias("document"), "text")
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return (
        identify_languages(nested_docs, model)
        .filter(is_identified)
        .select("document.*")
    )
