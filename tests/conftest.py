import os
from pathlib import Path

import pytest

from tests.support.odd_tables import write_empty_tables, write_edge_case_tables
from topicmill.session import session_builder
from topicmill.sources.pretrained import load_encoder

AWKWARD, EMPTY = "awkward", "empty"


def pytest_generate_tests(metafunc):
    """Parametrize tests that use ``data_dir`` over the datasets listed in ``TEST_TABLES``."""
    if "data_dir" in metafunc.fixturenames:
        dataset_names = os.environ.get("TEST_TABLES", f"sf0.001,{AWKWARD}").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = (
        session_builder("topicmill-tests")
        .master("local[4, 2]")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set the environment variable TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp(AWKWARD))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp(EMPTY))


@pytest.fixture(scope="session")
def encoder(spark, awkward_dir):
    return load_encoder(spark, awkward_dir)


@pytest.fixture
def data_dir(request, sample_root) -> str:
    if request.param in (AWKWARD, EMPTY):
        return request.getfixturevalue(f"{request.param}_dir")
    return str(sample_root / request.param)
