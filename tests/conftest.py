import os

import pytest

from classpulse import build_session
from classpulse.operators.sequences import MIN_HOT_KEY_ROWS_CONF
from classpulse.schemas import DATASETS
from classpulse.session import default_settings
from tests.awkward import generate_edge_case_inputs
from tests.rows import write_inputs


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def slicing(spark):
    """Lower the hot-key threshold and disable partition coalescing to keep key slices separate."""
    settings = {
        MIN_HOT_KEY_ROWS_CONF: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, settings):
        yield


def _sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 1
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def tiny_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_inputs(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in DATASETS}
    )
