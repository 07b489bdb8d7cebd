"""Shared test fixtures: the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from runsieve.session import build_session
from tests import awkward
from tests.support import run, settings, write_run_file

# Lower the thresholds so a few hundred rows exercise the code paths meant for billions.
FORCE_SPLIT_CONFIG = {
    "spark.runsieve.minSplitRows": "8",
    "spark.runsieve.maxBroadcastBytes": "0",
    "spark.runsieve.maxSegmentRows": "120",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Skip the optimising JIT compiler, as short-lived generated code does not benefit from it.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def split_everything(spark):
    with settings(spark, FORCE_SPLIT_CONFIG):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_folder(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def landing(tmp_path) -> str:
    """Create a landing directory with two CSV files: 30 normal runs and one cost outlier."""
    write_run_file(tmp_path / "landing/file_id=1.csv", map(run, range(30)))
    write_run_file(
        tmp_path / "landing/file_id=2.csv", [run(30, cost_usd=4000.0, accuracy=0.6)]
    )
    return str(tmp_path / "landing")
