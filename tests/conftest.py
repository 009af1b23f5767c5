from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession
from cubbyhouse.session import build_session
from cubbyhouse.sources.warehouse import Warehouse
from tests.odd_register import generate_edge_case_feeds
from tests.support import write_feeds
from tests.village import make_sample_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with DST, far from the host's, because no result may depend on the time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_source() -> str:
    """Return the path to the smallest sample dataset."""
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def larger_source() -> str:
    """Return the path to a sample dataset large enough for model training."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small edge-case dataset with ties, duplicates, nulls and extreme values."""
    return write_feeds(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def village_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset small enough to compute expected results by hand."""
    return write_feeds(tmp_path_factory.mktemp("village"), **make_sample_feeds())


@pytest.fixture
def make_source(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given rows for each feed to a new source directory."""
    return lambda **feeds: write_feeds(tmp_path_factory.mktemp("source"), **feeds)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def configure(spark: SparkSession):
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable AQE partition coalescing so that tiny inputs span several partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def rows_shuffled(spark: SparkSession) -> Callable[[Callable[[], object]], int]:
    """Return a function that runs an action and counts the shuffle records it writes."""
    executor_metrics = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = executor_metrics.metricRegistry().counter("shuffleRecordsWritten")

    def count_shuffle_records(action: Callable[[], object]) -> int:
        initial_count = counter.getCount()
        action()
        return counter.getCount() - initial_count

    return count_shuffle_records
