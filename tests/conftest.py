import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.rows import store, model_version_rows
from txrisk.schemas import MODEL_VERSION_SCHEMA
from txrisk.session import session_defaults

# Force small inputs through the large-data code paths: hot keys are split, tables that grow with
# the input are never broadcast, and shuffle partitions are not coalesced.
LARGE_DATA_CONF = {
    "spark.txrisk.busyRows": "20",
    "spark.txrisk.broadcastRows": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Test inputs are too small to benefit from the optimising JIT compiler.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # A half-hour offset with daylight saving exposes code that assumes a UTC session.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> Path:
    return awkward.write_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark):
    with session_defaults(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def registry(tmp_path) -> str:
    """Write a model registry containing `MODEL_VERSIONS` and return its path."""
    return store(tmp_path / "registry", model_version_rows(), MODEL_VERSION_SCHEMA)
