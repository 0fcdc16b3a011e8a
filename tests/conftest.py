import os

import pytest

from tagtide import files
from tagtide.session import build_session, temporary_settings
from tagtide.sources.tables import BATCH_BYTES_CONFIG_KEY, table_path
from tagtide.streaming.runner import StreamOptions
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone with a half-hour offset and DST, to expose any reliance on UTC."""
    session = build_session(
        "local[*]",
        "tagtide-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, spark):
    """Yield the sample or edge-case data directory. Edge-case rows are streamed out of order in multiple batches."""
    dataset_dir = request.getfixturevalue(f"{request.param}_dir")
    half_topic_bytes = (
        files.size_in_bytes(spark, table_path(dataset_dir, "json_messages")) // 2
    )
    settings = (
        {BATCH_BYTES_CONFIG_KEY: str(half_topic_bytes)}
        if request.param == "awkward"
        else {}
    )
    with temporary_settings(spark, settings):
        yield dataset_dir


@pytest.fixture
def options(tmp_path):
    return StreamOptions(
        str(tmp_path / "checkpoint"), state_partitions=2, count_state=True
    )
