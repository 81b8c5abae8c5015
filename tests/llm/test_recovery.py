"""Tests that jobs return the same rows after all executor state is lost."""

import os

from pyspark.sql import SparkSession

import corpus_pipeline
from flintmill.llm.jobs import JOBS
from flintmill.session import map_concurrently
from tests.support import assert_same_rows

DATA_DIR = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks, as Spark does when their executor is lost."""
    context = spark.sparkContext._jsc
    environment = context.sc().env()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for rdd_id in context.getPersistentRDDs():
        environment.blockManager().master().removeRdd(rdd_id, True)


def test_results_are_recomputed_from_shared_storage_after_executor_loss(spark):
    def run_job(job):
        result = job(spark, DATA_DIR)
        return result, result.collect()

    job_results = map_concurrently(spark, run_job, [corpus_pipeline.run, *JOBS])
    simulate_executor_loss(spark)
    for result, rows in job_results:
        assert rows
        assert_same_rows(result, rows)
