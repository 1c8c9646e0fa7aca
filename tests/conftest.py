import os
from pathlib import Path

import pytest

from ordermart.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="ordermart-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
