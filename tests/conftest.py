"""Shared fixtures.

By default, the job tests run on a small synthetic town. `--tables sf0.01` runs the same comparisons on
one of the datasets under TEST_DATA_DIR instead.
"""

import os
from pathlib import Path

import pytest

from fallreach import session
from tests.support.city import City
from tests.support.town import write_town


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="a folder of input tables, relative to TEST_DATA_DIR"
    )
    parser.addoption("--town", type=int, default=1, help="the seed of the made-up town")
    parser.addoption(
        "--scaled-out",
        action="store_true",
        help="use the large-data paths in all tests",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        session.CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark_session = session.build_session("local[*]", settings)
    spark_session.sparkContext.setLogLevel("OFF")
    return spark_session


@pytest.fixture
def scaled_out(spark):
    """Force the large-data code paths on small inputs: no broadcasts, salted keys, many blocks."""
    settings = {
        session.BROADCAST_BYTES_SETTING: "0",
        session.ROWS_PER_KEY_SETTING: "6",
        session.ROWS_PER_BLOCK_SETTING: "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(autouse=True)
def _scale_out_on_request(request):
    if request.config.getoption("--scaled-out"):
        request.getfixturevalue("scaled_out")


@pytest.fixture(params=["spark", "scaled_out"])
def any_scale(request):
    """Return the Spark session, parametrized over the default and scaled-out configurations."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def city(request, tmp_path_factory) -> City:
    tables_dir = request.config.getoption("--tables")
    if tables_dir:
        return City.read(request.getfixturevalue("data_dir") / tables_dir)
    return City.read(
        write_town(tmp_path_factory.mktemp("town"), request.config.getoption("--town"))
    )


@pytest.fixture
def run(spark, city):
    """Return a function that runs a built-in job on the city's tables and collects the result."""
    return lambda job: job(spark, str(city.folder)).collect()
