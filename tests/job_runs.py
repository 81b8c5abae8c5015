"""Helpers for defining job runs and parametrizing tests with their outcomes."""

import inspect
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from flintmill.plans import all_jobs
from flintmill.session import BYTES_PER_BATCH_TASK, HOT_KEY_MIN_ROWS, ROWS_PER_BLOCK
from flintmill.sources.reports import read_report
from tests.support import get_physical_plan, fetch_sql_rows, read_table_rows

# Results must not depend on the session time zone (here one with DST and a half-hour offset)
# or on micro-batch boundaries (here one batch per file).
ADVERSARIAL_SETTINGS = {
    "spark.sql.session.timeZone": "America/St_Johns",
    BYTES_PER_BATCH_TASK.key: 1,
}
# Force small inputs through the large-scale code paths: salting, sorted blocks, no broadcasts.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_MIN_ROWS.key: 3,
    ROWS_PER_BLOCK.key: 10,
    "spark.sql.shuffle.partitions": 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df: DataFrame) -> None:
    """Assert the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = get_physical_plan(df)
    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]


@dataclass(frozen=True)
class JobOutcome:
    job: str
    result: DataFrame
    rows: list[Row]
    data_dir: str
    folder: Path

    def __repr__(self) -> str:
        return f"Outcome({self.job}, {len(self.rows)} rows)"

    def table(self, name: str) -> list[dict]:
        return read_table_rows(self.data_dir, name)

    def sql(self, query: str) -> list[tuple]:
        return fetch_sql_rows(self.data_dir, query)

    def report(self) -> dict:
        return read_report(self.result.sparkSession, str(self.folder))


@dataclass(frozen=True)
class JobRun:
    job: str
    tables: str = "odd"
    as_if_large: bool = False
    parameters: tuple = ()

    def __str__(self) -> str:
        return f"{self.job}-{self.tables}" + ("-large" if self.as_if_large else "")

    def execute(
        self, spark: SparkSession, data_dir: str, output_dir: Path
    ) -> JobOutcome:
        """Run the job in an isolated session and assert that its plan is scalable."""
        session = spark.newSession()
        job = all_jobs()[self.job]
        parameters = dict(self.parameters)
        for key, value in (
            ADVERSARIAL_SETTINGS | (LARGE_SCALE_SETTINGS if self.as_if_large else {})
        ).items():
            session.conf.set(key, str(value))
        if "output_dir" in inspect.signature(job).parameters:
            parameters["output_dir"] = str(output_dir)
        result_df = job(session, data_dir, **parameters)
        rows = result_df.collect()
        assert_scalable(result_df)
        return JobOutcome(self.job, result_df, rows, data_dir, output_dir)


def parametrize_jobs(
    jobs: str | Iterable[str],
    dataset: str = "odd",
    also_large: bool = False,
    **parameters,
):
    """Parametrize the decorated test with the `outcome` of each given job."""
    job_runs = [
        JobRun(job, dataset, large_scale, tuple(parameters.items()))
        for job in ([jobs] if isinstance(jobs, str) else jobs)
        for large_scale in ([False, True] if also_large else [False])
    ]
    return pytest.mark.parametrize("outcome", job_runs, ids=str, indirect=True)
