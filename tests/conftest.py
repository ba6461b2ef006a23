import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from touchline.operators.groups import MAX_BROADCAST_ROWS, MIN_SLICE_ROWS
from touchline.session import build_session

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def small_sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def tight_spark(spark):
    """Return a session that forces large-data code paths (slicing, no broadcast) on small inputs."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS, "16")
    session.conf.set(MAX_BROADCAST_ROWS, "0")
    return session


@pytest.fixture(scope="module")
def _background():
    pool = ThreadPoolExecutor(5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, _background, job):
    """Provide a callable that returns ``run_job(job)`` in a test parametrized by job.

    Small jobs leave most cores idle, so the test's first case submits the jobs for all its selected
    cases to a thread pool. Streaming jobs run synchronously in their own cases.
    """
    pool, futures_by_test = _background

    def get_result(run_job):
        if request.function not in futures_by_test:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            job_names = (case.callspec.params["job"] for case in cases)
            futures_by_test[request.function] = {
                name: pool.submit(run_job, name)
                for name in job_names
                if not name.startswith("stream_")
            }
        future = futures_by_test[request.function].pop(job, None)
        return future.result() if future else run_job(job)

    return get_result
