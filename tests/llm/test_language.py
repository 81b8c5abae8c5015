"""Test language identification on synthetic languages, and Viterbi against brute-force search."""

import itertools
import random

import numpy as np
import pytest

from flintmill.llm.language import (
    LanguageModel,
    identify_languages,
    keep_identified,
    viterbi,
)
from tests.llm.corpora import create_df, make_edge_case_rows, with_conflicting_columns
from tests.support import get_physical_plan

# Synthetic languages, each defined by its syllables.
SYLLABLES = {
    "ka": ["ka", "ki", "ko", "ta", "ti", "to"],
    "mu": ["mul", "nur", "lum", "rün", "mel"],
    "zh": ["жа", "ши", "ду", "бо"],
    "de": ["कि", "मा", "नु", "रो"],
}


def generate_text(lang: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 10 + ["ka"]
    rows = [(i, generate_text(lang, 40, i), lang) for i, lang in enumerate(langs)]
    rows += [(100, None, "xx"), (101, "unlabelled", None)]
    return LanguageModel.fit(
        create_df(spark, rows, "doc_id long, text string, lang string")
    )


def label(spark, model, texts):
    predictions = identify_languages(
        create_df(spark, list(enumerate(texts))), model
    ).collect()
    return sorted(predictions, key=lambda row: row.doc_id)


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    doc_ids = np.repeat([0, 1, 3, 4, 7], [6, 1, 7, 2, 7])
    scores = rng.normal(0, 2, (len(doc_ids), 3))
    priors = rng.normal(0, 1, 3)
    states = viterbi(scores, doc_ids, priors, penalty=1.5)
    for doc_id in set(doc_ids):
        doc_scores = scores[doc_ids == doc_id]
        best_path = max(
            itertools.product(range(3), repeat=len(doc_scores)),
            key=lambda path, doc_scores=doc_scores: priors[path[0]]
            + doc_scores[range(len(doc_scores)), path].sum()
            - 1.5 * np.count_nonzero(np.diff(path)),
        )
        assert tuple(states[doc_ids == doc_id]) == best_path


def test_spans_split_mixed_text_at_language_boundaries(spark, model):
    parts = [
        (lang, generate_text(lang, n_words, 99))
        for lang, n_words in zip(SYLLABLES, [9, 30, 1, 4])
    ]
    text = "1. İ " + " -- ".join(part for _, part in parts)
    [row] = label(spark, model, [text])
    actual = [(span.lang, text[span.start : span.end]) for span in row.spans]
    assert actual == [("ka", f"İ {parts[0][1]}"), *parts[1:]]
    assert row.lang_pred == "mu" and 0.6 < row.score < 0.85


def test_single_foreign_word_in_same_script_does_not_start_span(spark, model):
    [row] = label(
        spark,
        model,
        [f"{generate_text('ka', 9)} {generate_text('mu', 1)} {generate_text('ka', 9)}"],
    )
    assert [span.lang for span in row.spans] == ["ka"]


def test_long_text_is_not_truncated(spark, model):
    [row] = label(
        spark, model, [f"{generate_text('ka', 10_000)} {generate_text('mu', 20_000)}"]
    )
    assert row.lang_pred == "mu"


def test_texts_without_letters_or_in_unknown_scripts(spark, model):
    rows = label(
        spark, model, [None, "", "12 + 3\N{COMBINING ACUTE ACCENT}", "αβγ δεζ"]
    )
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0)] * 3 + [
        ("ka", 0)
    ]
    assert [[span.lang for span in row.spans] for row in rows] == [[], [], [], ["und"]]


def test_edge_case_rows_are_labelled_without_a_shuffle(spark, model):
    result = identify_languages(
        with_conflicting_columns(create_df(spark, make_edge_case_rows())), model
    )
    rows = result.collect()
    assert len(rows) == len(
        make_edge_case_rows()
    ) and "Exchange" not in get_physical_plan(result)
    assert all(0 <= row.score <= 1 and row["_fields"] == "own" for row in rows)


def test_filter_keeps_identified_rows_unchanged(spark, model):
    texts = [
        None,
        generate_text("mu", 9),
        "αβγ",
        f"{generate_text('ka', 15)} {generate_text('mu', 10)}",
    ]
    docs = with_conflicting_columns(create_df(spark, list(enumerate(texts))))
    assert keep_identified(docs, model).collect() == docs.filter("doc_id = 1").collect()


def test_empty_tables(spark, model):
    empty_df = create_df(spark, [], "doc_id long, text string, lang string")
    assert identify_languages(empty_df, model).collect() == []
    [row] = label(spark, LanguageModel.fit(empty_df), ["some words"])
    assert (row.lang_pred, row.score) == ("und", 0)
