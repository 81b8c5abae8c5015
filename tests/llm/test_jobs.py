"""Test the corpus jobs on a representative dataset."""

import itertools
import os
import zlib

import pytest

from flintmill.llm import jobs
from flintmill.llm.__main__ import main
from flintmill.plans import equivalent_sql
from flintmill.session import map_concurrently
from tests.llm.corpora import create_df, make_edge_case_rows, with_conflicting_columns
from tests.llm.test_simhash import reference_clusters, reference_simhash
from tests.support import assert_same_rows, read_parquet_rows, run_sql, read_table_rows

DATA_DIR = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_column_by_id(table: str, column: str) -> dict:
    return {row["doc_id"]: row[column] for row in read_table_rows(DATA_DIR, table)}


@pytest.mark.parametrize(
    "job",
    [jobs.exact_copy_groups, jobs.common_line_removal, jobs.repeated_passage_removal],
)
def test_job_matches_equivalent_sql(spark, job):
    result = job(spark, DATA_DIR)
    columns, rows = run_sql(DATA_DIR, equivalent_sql(job))
    assert result.columns == columns
    assert_same_rows(result, rows)


@pytest.mark.parametrize("texts", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_jobs_preserve_row_count_on_edge_case_and_empty_input(spark, tmp_path, texts):
    metadata = itertools.cycle(
        [("xx", "a", 1, "http://a.test/7"), (None,) * 4, ("", "", 0, "://")]
    )
    rows = [
        (doc_id, doc_id, text, *meta, meta[2])
        for (doc_id, text), meta in zip(texts, metadata)
    ]
    schema = (
        "doc_id long, page_id long, text string, lang string, source string, "
        "quality int, url string, toxic int"
    )
    for name in ("documents", "pages", "labels"):
        df = with_conflicting_columns(create_df(spark, rows, schema))
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    def count_rows(job):
        result = job(spark, str(tmp_path))
        return len(
            (
                result.filter("start = 0") if job is jobs.packed_pieces else result
            ).collect()
        )

    assert map_concurrently(spark, count_rows, jobs.JOBS) == [len(texts)] * len(
        jobs.JOBS
    )


def test_language_identification_accuracy_on_held_out_data(spark):
    labels = read_column_by_id("documents", "lang")
    rows = jobs.document_languages(spark, DATA_DIR).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) / len(is_correct) > 0.98


def test_quality_classifier_recall_on_held_out_data(spark):
    labels = read_column_by_id("labels", "quality")
    rows = jobs.document_quality(spark, DATA_DIR).collect()
    held_out = [row for row in rows if row.held_out]
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_id("documents", "lang")
    )
    for label, min_recall in [(1, 0.97), (0, 0.8)]:
        is_correct = [
            row.keep == label for row in held_out if labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) / len(is_correct) >= min_recall


def test_near_duplicate_groups_match_brute_force(spark):
    simhashes = {
        i: reference_simhash(text)
        for i, text in read_column_by_id("documents", "text").items()
    }
    clusters = reference_clusters(set(simhashes.values()))
    min_ids = {clusters[simhashes[i]]: i for i in sorted(simhashes, reverse=True)}
    expected = [
        (i, f"{simhash:016x}", min_ids[clusters[simhash]])
        for i, simhash in simhashes.items()
    ]
    assert_same_rows(
        jobs.near_copy_groups(spark, DATA_DIR).drop("component_size"), expected
    )


def test_url_filter_classifies_every_page_and_applies_mined_rules(spark):
    rows = jobs.url_verdicts(spark, DATA_DIR).collect()
    assert len(rows) == len(read_table_rows(DATA_DIR, "pages"))
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert any(row.mined_rule for row in rows)
    assert not any(row.mined_rule and row.rule for row in rows)


def test_cli_writes_job_output(spark, tmp_path):
    main(["document_fingerprints", DATA_DIR, str(tmp_path / "result")])
    fingerprints = dict(read_parquet_rows(tmp_path / "result"))
    texts = read_column_by_id("documents", "text")
    assert len({(texts[i], fingerprints[i]) for i in texts}) == len(set(texts.values()))
