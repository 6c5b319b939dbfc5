"""Shared fixtures for the Spark session and the small test datasets."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from termloom import start_session
from termloom.plans import scratch
from tests.small_tables import write_tables
from tests.support import FORCE_LARGE_INPUT_SETTINGS, physical_plan, settings


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--thorough",
        action="store_true",
        help="compare every job with its SQL on every kind of input",
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = start_session(
        "termloom tests",
        {
            "spark.master": "local[*,2]",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs that finish too quickly to benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Without its native library, Hadoop forks a process for every file, checksum and marker that it writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            # Results must not depend on the time zone, so the tests run in an unusual one.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, FORCE_LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture
def stored_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of each scratch table written during the test."""
    plans = []
    original_write_table = scratch.write_table

    def write_table_spy(df: DataFrame, path: str) -> DataFrame:
        plans.append(physical_plan(df))
        return original_write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", write_table_spy)
    return plans


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)
