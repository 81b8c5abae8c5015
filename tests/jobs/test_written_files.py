"""Test the files, tables and reports that jobs write."""

import hashlib
import os
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

from tests.job_runs import parametrize_jobs
from tests.support import (
    assert_same_rows,
    read_parquet_rows,
    get_physical_plan,
    read_text_lines,
)


@parametrize_jobs("flight_partitioned_export", max_rows_per_file=10)
def test_export_respects_max_rows_per_file(outcome):
    expected = outcome.sql(
        """SELECT nullif(carrier, ''), nullif(origin, ''), count(*), sum(distance)
           FROM flights GROUP BY ALL"""
    )
    assert_same_rows([row[:4] for row in outcome.rows], expected)
    assert all(
        r.max_file_rows <= 10 and r.n_files * r.max_file_rows >= r.n_rows
        for r in outcome.rows
    )
    assert sum(row.n_files for row in outcome.rows) == len(
        list(outcome.folder.glob("json/*/*/*.json"))
    )


@parametrize_jobs("flight_monthly_compaction")
def test_compaction_writes_one_file_per_small_monthly_partition(outcome):
    expected = outcome.sql(
        """SELECT strftime(fl_date, '%Y%m'), sum(copies), count(*), sum(distance), 1
           FROM (SELECT *, count(*) AS copies FROM flights GROUP BY ALL) GROUP BY ALL"""
    )
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs("flight_bucketed_join", n_buckets=os.cpu_count())
def test_bucketed_tables_join_without_a_shuffle(outcome):
    assert "Exchange" not in get_physical_plan(outcome.result)


@parametrize_jobs("flight_bucketed_join")
def test_low_bucket_count_does_not_limit_parallelism(outcome):
    parallelism = outcome.result.sparkSession.sparkContext.defaultParallelism
    assert outcome.result.rdd.getNumPartitions() >= parallelism


@parametrize_jobs("ratings_writer_export", n_partitions=3)
def test_exports_all_ratings_with_one_file_per_partition(outcome):
    expected = outcome.sql("SELECT user_id, movie_id, rating, rated_at FROM ratings")
    assert_same_rows([row[:4] for row in outcome.rows], expected)
    file_names = sorted(path.name for path in outcome.folder.glob("ratings/*"))
    assert (
        sorted({row.file_name for row in outcome.rows}) == file_names
        and len(file_names) == 3
    )


@parametrize_jobs(["ratings_writer_export", "repo_event_schema_discovery"], "empty")
def test_empty_input_returns_no_rows(outcome):
    assert outcome.rows == []


@parametrize_jobs("repo_event_schema_discovery", "typical")
def test_schema_discovery_finds_nested_event_fields(outcome):
    fields = {row.field_path: row for row in outcome.rows}
    commits = fields["payload.commits[]"]
    messages = fields["payload.commits[].message"]
    assert (commits.data_type, messages.data_type) == ("struct", "string")
    assert commits.n_values > commits.n_lines > 0


@parametrize_jobs("star_warehouse_load")
def test_date_dimension_has_no_gaps(outcome):
    days = sorted(row[1] for row in read_parquet_rows(outcome.folder / "dim_date"))
    assert {later - earlier for earlier, later in pairwise(days)} == {timedelta(days=1)}
    assert list(
        outcome.folder.glob("fact_sales/region_id=*/sale_year=*/sale_month=*/*.parquet")
    )


@parametrize_jobs("orders_sorted_numbering", also_large=True)
def test_sorted_files_have_consecutive_row_numbers(outcome):
    paths = sorted(outcome.folder.glob("orders/*.parquet"))
    row_numbers = [row[1] for path in paths for row in read_parquet_rows(path)]
    assert row_numbers == list(range(1, len(outcome.table("orders")) + 1))
    assert len(read_text_lines(outcome.folder / "files")) == len(paths)


@parametrize_jobs("product_merge_upsert")
def test_upsert_preserves_previous_table_version(outcome):
    actions = [row.merge_action for row in outcome.rows]
    assert outcome.report()["inserted"] == actions.count("inserted") > 0
    assert outcome.report()["updated"] == actions.count("updated")
    previous_rows = read_parquet_rows(outcome.folder / "products" / "version=0")
    assert len(previous_rows) == len(actions) - actions.count("inserted")


@parametrize_jobs("trade_checked_load")
def test_rejected_trades_are_quarantined_with_raw_lines(outcome):
    raw_lines = {
        row["line_id"]: row["raw_line"] for row in outcome.table("topic_lines")
    }
    rejected = [
        (row.line_id, raw_lines[row.line_id])
        for row in outcome.rows
        if not row.is_valid
    ]
    quarantined = read_parquet_rows(outcome.folder / "trades" / "outcome=rejected")
    assert_same_rows([row[:2] for row in quarantined], rejected)
    n_read = len(outcome.rows)
    assert outcome.report() == {
        "read": n_read,
        "accepted": n_read - len(rejected),
        "rejected": len(rejected),
    }


@parametrize_jobs("trade_reject_salvage")
def test_recovers_parseable_fields_from_rejected_trades(outcome):
    fields = {row[1:] for row in outcome.rows}
    assert {("2024-02-30 10:00:00", 1, 7, "é"), (None, None, None, None)} <= fields
    assert ("2024-03-04 10:00:00", 1, 7, "é") not in fields


@parametrize_jobs("customer_purchase_stats")
def test_purchase_stats_are_written_with_two_decimals(outcome):
    lines = [line.split("#") for line in read_text_lines(outcome.folder / "figures")]
    expected = [
        [str(r.customer_id), f"{r.min_price:.2f}", f"{r.max_price:.2f}"]
        for r in outcome.rows
    ]
    assert_same_rows([fields[:3] for fields in lines], expected)


@parametrize_jobs("sequence_file_inventory")
def test_restored_files_match_source_names_sizes_and_checksums(outcome):
    contents = defaultdict(bytes)
    for row in sorted(outcome.table("sequence_lines"), key=lambda row: row["line_no"]):
        contents[row["file_name"]] += row["raw_line"].encode() + b"\n"
    expected = [
        (name, len(content), hashlib.md5(content).hexdigest())
        for name, content in contents.items()
        if name.endswith(".fasta")
    ]
    assert_same_rows([row[:3] for row in outcome.rows], expected)
    assert all(row.modified_at for row in outcome.rows)


@parametrize_jobs("external_store_transfer")
def test_employees_round_trip_through_every_store(outcome):
    spark = outcome.result.sparkSession
    employees = spark.read.parquet(f"{outcome.data_dir}/employees.parquet").collect()
    for store in ("objects", "documents", "flat_records"):
        actual = {
            row.employee_id: row[1:] for row in outcome.rows if row.store == store
        }
        assert actual == {row.employee_id: tuple(row) for row in employees}
    assert len(outcome.rows) == 3 * len(employees)


@parametrize_jobs("stream_broker_relay")
def test_relay_delivers_each_message_exactly_once(outcome):
    expected = outcome.sql("SELECT msg_key, raw_line FROM topic_lines")
    assert_same_rows([row[:2] for row in outcome.rows], expected)
    assert all(row.ingested_at for row in outcome.rows)


@parametrize_jobs("stream_customer_daily_spend")
def test_running_totals_can_be_queried_by_name(outcome):
    assert_same_rows(
        outcome.result.sparkSession.table("customer_daily_spend"), outcome.rows
    )
    assert len(list(outcome.folder.glob("totals/changes/batch=*"))) >= 3
