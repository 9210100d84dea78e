import os

import pytest

from priceloom import create_session
from tests.market import write_random_dataset


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset so that code that depends on the session time zone fails.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = create_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory containing the supplied sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def market_dir(tmp_path_factory) -> str:
    """Directory containing a small synthetic dataset of all tables, with deliberately dirty data."""
    return write_random_dataset(tmp_path_factory.mktemp("market"), seed=1)
