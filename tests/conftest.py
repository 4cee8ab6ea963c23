"""Shared Spark session and database fixtures."""

import functools

import pytest

from polypin import settings
from polypin.session import local_session
from polypin.workspace import checkpoint
from tests.support.model import Model
from tests.support.samples import sample_database
from tests.support.sql import assert_agrees_with_sql
from tests.support.world import write_test_database

HANDMADE = "handmade"

# Thresholds low enough to force even the smallest tables through the large-data code paths.
LARGE_DATA_SETTINGS = {
    settings.BROADCAST_BYTES_KEY: "-1",
    settings.TASK_ROWS_KEY: "500",
}


def pytest_addoption(parser):
    parser.addoption(
        "--database",
        action="append",
        help="test the jobs on this folder of TEST_DATA_DIR instead of the hand-made tables",
    )
    parser.addoption(
        "--as-if-huge", action="store_true", help="never broadcast; use tiny blocks"
    )


def pytest_generate_tests(metafunc):
    if "database_name" in metafunc.fixturenames:
        defaults = [HANDMADE, *getattr(metafunc.module, "ALSO_ON", [])]
        metafunc.parametrize(
            "database_name", metafunc.config.getoption("database") or defaults
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    spark_conf = {
        # Retry failed tasks once to mimic a cluster.
        "spark.master": "local[4, 2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        **(LARGE_DATA_SETTINGS if pytestconfig.getoption("as_if_huge") else {}),
    }
    session = local_session(4, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["small", "huge"])
def either_size(request, configure):
    """Run a test twice: with the session defaults and with the large-data code paths forced."""
    if request.param == "huge":
        for name, value in LARGE_DATA_SETTINGS.items():
            configure(name, value)


@pytest.fixture(scope="session")
def handmade(tmp_path_factory):
    return write_test_database(tmp_path_factory.mktemp(HANDMADE))


@pytest.fixture
def database(database_name, handmade, configure):
    """Return the handmade or a sample database; an ``-as-if-huge`` suffix forces large-data mode."""
    name = database_name.removesuffix("-as-if-huge")
    if name != database_name:
        for setting, value in LARGE_DATA_SETTINGS.items():
            configure(setting, value)
    return handmade if name == HANDMADE else sample_database(name)


_get_cached_model = functools.cache(Model)


@pytest.fixture
def model(database):
    """Return a pure-Python reference model of the database for computing expected results."""
    return _get_cached_model(database)


@pytest.fixture
def run(spark, database):
    """Return a function that runs a job and checks the result against its SQL version, if any."""

    def run_job(job, *args):
        result = checkpoint(job(spark, database, *args))
        assert_agrees_with_sql(result, job, database)
        return result

    return run_job
