import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import made_up


def pytest_configure() -> None:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Local SparkSession in a time zone with DST. Results must not depend on the time zone."""
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Small batches force Python tasks to carry state across batches.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "700",
        # The remaining settings only reduce the fixed overhead of hundreds of tiny queries.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    # Retry failed tasks, as a cluster would.
    session = SparkSession.builder.master("local[*,2]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session config for the duration of a test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample exchange dataset, with about 45,000 trades."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to a small exchange dataset of edge cases."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to an exchange dataset with empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
