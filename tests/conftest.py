import os
from contextlib import ExitStack
from functools import partial
from pathlib import Path

import pytest

from tests import awkward_tables
from tests.support import InputTables, write_tables
from tillhouse.session import build_session, session_setting
from tillhouse.warehouse.catalog import Warehouse, generate_unique_prefix


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward,sf0.001",
        help="input sets to run every job on: 'awkward', 'empty' or folders of TEST_DATA_DIR, separated by commas",
    )
    parser.addoption(
        "--cores", type=int, default=8, help="the cores of the local Spark session"
    )
    parser.addoption(
        "--spark-conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an extra Spark setting",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    settings |= dict(
        setting.split("=", 1) for setting in pytestconfig.getoption("spark_conf")
    )
    session = build_session(
        local_cores=pytestconfig.getoption("cores"), settings=settings
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    """Return a complete set of input tables."""
    builtin_datasets = {"awkward": awkward_tables.TABLES, "empty": {}}
    if request.param in builtin_datasets:
        return write_tables(
            tmp_path_factory.mktemp(request.param), builtin_datasets[request.param]
        )
    return InputTables(Path(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture(scope="session")
def sample_tables():
    """Return input tables with enough rows to evaluate estimates and models."""
    return InputTables(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def warehouse(spark):
    return Warehouse.open(spark)


@pytest.fixture
def location(tmp_path_factory, monkeypatch):
    """Return a persistent warehouse location for a job, with a unique database prefix for test isolation."""
    monkeypatch.setattr(
        Warehouse, "open", partial(Warehouse.open, prefix=generate_unique_prefix())
    )
    return str(tmp_path_factory.mktemp("location"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            session_setting(spark, name, value)
        )
