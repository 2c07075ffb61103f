import os
import tempfile

import pytest

from replylake.session import build_session

TABLES = ["topic_records", "raw_archive", "processed_rsvps", "feed_lines"]


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and ``odd``)."""
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="replylake-tests",
        **{"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", "spark.sql.shuffle.partitions": "8",
           "spark.default.parallelism": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="replylake-tests-"))
    yield session


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="replylake-case-")
