"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger.jobs.quarantine import Quarantine
from skyledger.operators.groups import MAX_GROUP_ROWS_SETTING
from skyledger.sources.parquet import ParquetTable
from tests.odd_data import write_edge_case_dataset
from tests.support import settings

# Jobs on tiny inputs finish before the optimising JIT compiler would pay off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Create a session with a time zone far from UTC, since no result may depend on it."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.maxMetadataStringLength", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_data() -> str:
    """Return the path to a sample dataset large enough to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write a small dataset with many nulls, duplicates, invalid values and one skewed location."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture
def small_groups(spark):
    """Lower the threshold for splitting groups so that small inputs exercise both code paths."""
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "100"}):
        yield


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    """Return a weather table that does not exist on disk yet."""
    return ParquetTable(spark, str(tmp_path / "weather"))


@pytest.fixture
def quarantine(spark, tmp_path) -> Quarantine:
    """Return a quarantine that does not exist on disk yet."""
    return Quarantine(spark, str(tmp_path / "quarantine"))
