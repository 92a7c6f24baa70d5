"""Shared fixtures for the Spark session and the test data directories."""

from functools import partial

import pytest

from lidowatch.session import build_session, temporary_settings
from tests.building import make_table, write_tables
from tests.comparing import data_dir
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny stages, where the JVM's optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Europe/Brussels",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def quick_plans(spark):
    """Reduce planning and codegen overhead, which dominates tests that run a job many times on a few rows."""
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.codegen.wholeStage": False,
        "spark.sql.constraintPropagation.enabled": False,
        "spark.sql.shuffle.partitions": 2,
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a named input table from dictionaries; omitted columns are null."""
    return partial(make_table, spark)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["sf0.01", "odd rows"])
def any_dir(request):
    """Parametrize over the shared dataset and a small one with ties, boundary values and malformed records."""
    return (
        request.getfixturevalue("odd_dir")
        if request.param == "odd rows"
        else data_dir(request.param)
    )
