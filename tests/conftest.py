"""Spark session and test data fixtures shared by all tests."""

import os
import sys
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from carestrata.catalog import get_queries
from carestrata.session import build_session, configure
from carestrata.settings import SLICE_ROWS, WORK_FOLDER
from carestrata.sources.tables import Table, Version
from tests.compare import collect_rows
from tests.records import write_edge_case_feed, write_feed

# Tests run many tiny jobs, so the JVM is tuned for fast startup rather than peak throughput.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


class Result(NamedTuple):
    name: str
    data_dir: str
    columns: list[str]
    rows: list[dict]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            WORK_FOLDER: str(tmp_path_factory.mktemp("work")),
        }
    )


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session with tiny timeline slices, tiny Arrow batches and a non-UTC time zone."""
    session = configure(spark.newSession())
    session.conf.set(SLICE_ROWS, "8")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture
def stop_before_publishing(tmp_path):
    """Simulate a job failure after a table's files are written but before they are committed."""
    original_publish = Table._publish

    @contextmanager
    def inject_failure(table_name: str):
        def publish_or_fail(table: Table, version: Version) -> None:
            is_target = table.path.startswith(str(tmp_path)) and table.path.endswith(
                table_name
            )
            if is_target and version.folders:
                raise RuntimeError("the job was stopped")
            original_publish(table, version)

        with patch.object(Table, "_publish", publish_or_fail):
            with pytest.raises(Exception, match="the job was stopped"):
                yield

    return inject_failure


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", autouse=True)
def pending_results(request, tmp_path_factory):
    """Submit the jobs that the selected tests need, so they run concurrently with other tests."""
    tests = (item for item in request.session.items if "result" in item.fixturenames)
    required_cases = dict.fromkeys(test.callspec.params["result"] for test in tests)
    if not required_cases:
        yield {}
        return
    spark, strained, test_data = map(
        request.getfixturevalue, ("spark", "strained", "test_data")
    )
    feeds = {
        "sample": (spark, str(test_data / "sf0.01")),
        "large": (spark, str(test_data / "sf0.1")),
        "odd": (spark, str(test_data / "odd")),
        "awkward": (strained, write_edge_case_feed(tmp_path_factory.mktemp("awkward"))),
        "empty": (spark, write_feed(tmp_path_factory.mktemp("empty"), {}, [])),
    }
    queries = get_queries()

    def run_job(name: str, feed: str) -> Result:
        session, data_dir = feeds[feed]
        if not Path(data_dir).exists() and feed == "odd":
            pytest.skip("the test data have no odd copy")
        df = queries[name](session, data_dir)
        return Result(name, data_dir, df.columns, collect_rows(df))

    # Otherwise each JVM call waits 5 ms for the GIL while a test is busy comparing rows.
    sys.setswitchinterval(0.0002)
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in required_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, pending_results) -> Result:
    """Return the result for the job and feed selected by ``parametrize_job_results``."""
    return pending_results[request.param].result()
