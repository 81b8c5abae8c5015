"""Test that each pipeline stage processes the output of the previous stage."""

import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from flintmill.workspace import store_table
from tests.llm.corpora import (
    create_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_previous_output(spark):
    rng = random.Random(10)
    bodies = {i: " ".join(generate_words(rng, 200)) for i in range(40)}
    rows = [
        (i, f"Shared footer\n{body}", "xx", "ab"[i % 2], 0)
        for i, body in bodies.items()
    ]
    rows += [(40, bodies[0].upper(), None, "a", None), (41, "12 34", "xx", "a", 5)]
    rows += [(42, "αβγ δεζ", None, "a", 7), (43, None, None, None, None), rows[1]]
    results = [with_conflicting_columns(create_df(spark, rows, SCHEMA))]
    for _, stage in STAGES:
        results.append(store_table(stage(spark, results[-1], "unused")))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, identified, cleaned, deduplicated, mixed, chunks = (
        result.collect() for result in results
    )

    assert sorted(row.doc_id for row in identified) == sorted([*range(41), 1])
    assert all(row.text.lower() == bodies[row.doc_id % 40] for row in cleaned)
    assert all(row.n_chars == len(row.text) and row.n_lines == "own" for row in cleaned)
    assert sorted(row.doc_id for row in deduplicated) == list(range(40))
    assert Counter(row.source for row in mixed) == {"a": 13, "b": 27}
    packed_counts = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    assert packed_counts == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    docs = create_df(spark, [(*row, "xx", None, None) for row in rows], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    chunks = run(spark, str(tmp_path)).collect()
    assert bool(chunks) == bool(rows)
    total_tokens = sum(chunk.doc_tokens for chunk in chunks if chunk.start == 0)
    assert sum(chunk.length for chunk in chunks) == total_tokens
