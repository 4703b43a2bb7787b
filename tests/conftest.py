import os
import threading
from pathlib import Path

import hypothesis
import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.store import TableStore
from tests.awkward_tables import build_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, INPUT_TABLES, write_tables

hypothesis.settings.register_profile(
    "repeatable",
    derandomize=True,
    database=None,
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Some tests deliberately drop shuffle output, forcing repeated stage retries.
        "spark.stage.maxConsecutiveAttempts": "1000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def sample_dir():
    return str(get_data_folder("sf0.01"))


@pytest.fixture(scope="session")
def odd_dir():
    """Return the path of the sample with nulls, duplicate rows and duplicate keys, or None if absent."""
    return str(folder) if (folder := get_data_folder("odd")).is_dir() else None


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(get_data_folder("sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_TABLES, [])
    )


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle output at increasing intervals."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()
    host = spark_env.blockManager().blockManagerId().host()

    def drop_shuffle_output():
        interval_seconds = 0.3
        while not stop_event.wait(interval_seconds):
            spark_env.mapOutputTracker().removeOutputsOnHost(host)
            interval_seconds *= 1.05

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Run a test on the sample tables, then on the edge-case tables with large-data settings."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
