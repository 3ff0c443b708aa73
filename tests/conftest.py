"""Shared pytest fixtures for the Spark session and sample datasets."""

import os

import pytest

from tests import awkward_shop
from tests.support import create_local_session, write_history
from tillhouse.operators.timeline import SLICE_ROWS_SETTING
from tillhouse.session import configured


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_history(tmp_path_factory.mktemp("awkward"), **awkward_shop.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_history(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths and use a session time zone other than the warehouse's."""
    conf = {
        SLICE_ROWS_SETTING: "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with configured(spark, conf):
        yield
