"""Fixtures shared by all tests."""

import os
import threading
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from lexitally.session import get_session
from tests.support import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large, fractional-hour UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        # With the default page size, each of the many tiny tasks zeroes tens of megabytes before reading a row.
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = get_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample datasets")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory) -> str:
    return datasets.write_dataset(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory) -> str:
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def new_scratch_folders(spark) -> Callable[[], set[Path]]:
    """Return a function that lists the scratch directories created during the test that still exist."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("lexitally-*/*"))
    return lambda: set(checkpoint_dir.glob("lexitally-*/*")) - existing_dirs


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate executor loss by repeatedly unregistering all completed shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        delay = 0.1
        # Back off exponentially so the job can finish even on a slow machine.
        while not stop_event.wait(delay):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay *= 1.15

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()
