import os
from pathlib import Path

import pytest

from crosstally import Warehouse
from crosstally.session import get_session
from tests.support.messy import write_messy_feeds
from tests.support.rows import FeedDataFrameFactory, write_feeds


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.ui.explainMode": "simple",
        # Results must not depend on the time zone, so use one with a DST change in the sample data.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample feeds, in the sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_messy_feeds(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, messy and empty feed directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def rows(spark) -> FeedDataFrameFactory:
    return FeedDataFrameFactory(spark)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
