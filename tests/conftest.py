"""Shared fixtures for the Spark session and the standard test tables."""

import os
import pickle
from contextlib import ExitStack

import pytest
from pyspark import RDD
from pyspark.sql import SparkSession

from redloom.session import RECOMMENDED_SETTINGS
from tests.odd_tables import write_edge_case_tables
from tests.running import changed_settings, huge_data_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = RECOMMENDED_SETTINGS | {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Timestamps are timezone-naive, so results must not depend on this time zone or its DST transitions.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow one retry per task, since tasks can also fail and be retried on a cluster.
    session = (
        SparkSession.builder.master("local[*, 2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    """Return the path to tables with a few hundred rows each."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    """Return the path to tables with enough labelled rows for training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory, small_tables):
    """Write small tables consisting mostly of edge cases and return their path."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), small_tables)


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_huge(spark):
    """Force the large-data code paths for the duration of a test."""
    with huge_data_paths(spark):
        yield


@pytest.fixture
def collected_bytes(monkeypatch):
    """Record the pickled size of each RDD result collected to the driver during the test."""

    def collect_and_record_size(rdd):
        result = original_collect(rdd)
        sizes.append(len(pickle.dumps(result)))
        return result

    original_collect, sizes = RDD.collect, []
    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


@pytest.fixture(params=["small_tables", "odd_tables"])
def any_tables(request):
    """Parametrize a test over the standard small tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
