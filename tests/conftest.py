"""Fixtures shared by all tests."""

import os

import pytest

from patronage.operators.ordering import MAX_GROUP_ROWS_KEY
from patronage.session import get_session
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose results that depend on the session zone.
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xms2g"
            ),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory with the edge-case settings and models and all other tables empty."""
    populated_tables = ("run_settings", "saved_scorers", "saved_trees")
    tables = {
        name: table if name in populated_tables else table[:0]
        for name, table in awkward.build_tables().items()
    }
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def sliced(spark):
    """Treat every group of more than 30 rows as too large for one task."""
    spark.conf.set(MAX_GROUP_ROWS_KEY, "30")
    yield
    spark.conf.unset(MAX_GROUP_ROWS_KEY)
