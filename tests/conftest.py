import os

import pytest

from fieldcheck.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[8]",
        app_name="fieldcheck-tests",
        shuffle_partitions=8,
        checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")),
        extra_conf={"spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
