"""Check that job results are reproducible across reruns, cluster sizes and file layouts."""

import math
import shutil

import pytest

from flintmill.plans import all_jobs
from flintmill.session import ROWS_PER_BATCH_TASK, map_concurrently
from flintmill.sources.files import write_files
from tests.support import assert_same_rows

CATALOG_JOBS = (
    "flight_bucketed_join",
    "flight_partition_overwrite",
    "top_products_per_day",
)


def test_catalog_jobs_overwrite_orphaned_tables(spark, data_dirs, tmp_path):
    def assert_idempotent(name):
        def run_job(output_dir):
            job = all_jobs()[name]
            return job(
                spark.newSession(), data_dirs["odd"], output_dir=str(output_dir)
            ).collect()

        expected = run_job(tmp_path / name)
        # The copied tables aren't registered in the catalog, which simulates a process restart.
        copied_dir = shutil.copytree(tmp_path / name, tmp_path / f"{name}-next-night")
        assert_same_rows(run_job(copied_dir), expected)
        assert_same_rows(run_job(copied_dir), expected)

    map_concurrently(spark, assert_idempotent, CATALOG_JOBS)


@pytest.mark.parametrize(
    "name", ["stream_activity_counts_restart", "stream_customer_daily_spend"]
)
def test_restart_is_idempotent_and_rejects_different_input(
    spark, data_dirs, tmp_path, name
):
    def run_job(dataset):
        return all_jobs()[name](
            spark, data_dirs[dataset], output_dir=str(tmp_path)
        ).collect()

    assert_same_rows(run_job("odd"), run_job("odd"))
    with pytest.raises(ValueError, match="other input"):
        run_job("typical")


@pytest.mark.parametrize("name", ["stream_deduplicate", "stream_sliding_counts"])
def test_late_data_handling_is_independent_of_cluster_size(spark, data_dirs, name):
    def run_job(rows_per_task):
        session = spark.newSession()
        session.conf.set(ROWS_PER_BATCH_TASK.key, rows_per_task)
        return all_jobs()[name](session, data_dirs["odd"]).collect()

    assert_same_rows(*map_concurrently(spark, run_job, [10, 1_000_000]))


def test_same_named_files_across_partitions_are_sampled_independently(spark, tmp_path):
    flights_df = spark.range(20_000).selectExpr(
        "id % 200 AS day", "string(id DIV 200) AS origin"
    )
    write_files(
        flights_df.coalesce(1), f"{tmp_path}/flights.parquet", partition_by=["day"]
    )
    estimates = all_jobs()["sampled_count_estimates"](spark, str(tmp_path)).collect()
    assert len(estimates) == 100
    assert all(
        abs(row.sampled - 20) <= 6 * math.sqrt(0.09 * 200) + 3 for row in estimates
    )
