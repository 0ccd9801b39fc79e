"""Shared fixtures for the Spark session and the test data directories."""

import os

import pytest

from ledgersift.operators import lanes, lineage
from ledgersift.session import get_spark_session
from tests import odd_tables
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark():
    session = get_spark_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # This zone has a DST change in the test data's first week, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "3g",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """The smallest realistic dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_dir():
    """A realistic dataset with enough review verdicts and rows to measure accuracy."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A small edge-case dataset with nulls, duplicates, ties and boundary values."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A dataset in which every table is empty."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def split_busy_keys(spark):
    """Lower the hot key threshold to 100 rows so that small tables exercise both key strategies."""
    with settings(
        spark, {lanes.HOT_KEY_ROWS_SETTING: 100, lineage.SMALL_INPUT_SETTING: 0}
    ):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Parametrize over the sample and edge-case datasets, splitting hot keys in the latter."""
    if request.param == "odd":
        request.getfixturevalue("split_busy_keys")
    return request.getfixturevalue(f"{request.param}_dir")
