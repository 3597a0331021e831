import os
from pathlib import Path

import pytest

from forkcast import build_session
from tests import odd_site
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def supplied():
    """Return a function that maps a scale factor, such as 0.01, to its test data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"]) / f"sf{scale}")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small dataset of edge-case rows and return its directory."""
    return write_inputs(tmp_path_factory.mktemp("odd"), **odd_site.make_tables())
