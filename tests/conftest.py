"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tallyfit.session import build_session
from tallyfit.sources.tables import SCHEMAS
from tests import awkward_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Keep small inputs in multiple partitions so that cross-partition merging is tested.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Use a time zone with daylight saving time to expose unintended time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tallyfit-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture(params=["tables", "awkward_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)
