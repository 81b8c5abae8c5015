"""Shared fixtures for the Spark session, test data directories and job runs."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from flintmill.session import overridden, start_session
from tests.job_runs import LARGE_SCALE_SETTINGS, JobOutcome, JobRun, assert_scalable
from tests.odd_tables import write_empty_tables, write_edge_case_tables

MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="session")
def stored_steps_are_checked() -> Iterator[None]:
    """Check plan scalability at every checkpoint and write, since both truncate lineage."""

    def with_plan_check(method: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            assert_scalable(df)
            return method(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", with_plan_check(DataFrame.checkpoint))
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        yield


@pytest.fixture(scope="session")
def spark(
    tmp_path_factory: pytest.TempPathFactory, stored_steps_are_checked: None
) -> SparkSession:
    settings = {
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("flintmill-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the typical, small edge-case ("odd") and empty datasets."""
    smallest_data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return {
        "typical": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": write_edge_case_tables(
            smallest_data_dir, tmp_path_factory.mktemp("odd")
        ),
        "empty": write_empty_tables(
            smallest_data_dir, tmp_path_factory.mktemp("empty")
        ),
    }


@pytest.fixture(scope="session")
def started_runs(
    request, spark, data_dirs, tmp_path_factory
) -> Iterator[dict[JobRun, Future]]:
    """Submit the job runs of all selected tests concurrently, since small jobs mostly wait."""
    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    runs = dict.fromkeys(
        spec.params["outcome"]
        for spec in callspecs
        if spec and "outcome" in spec.params
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        run: pool.submit(
            run.execute, spark, data_dirs[run.tables], tmp_path_factory.mktemp("run")
        )
        for run in runs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(
    request: pytest.FixtureRequest, started_runs: dict[JobRun, Future]
) -> JobOutcome:
    """Return the outcome of the run requested through `tests.job_runs.parametrize_jobs`."""
    return started_runs[request.param].result()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with default settings and with large-scale settings."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
