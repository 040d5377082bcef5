"""Test helpers for running queries concurrently and overriding the Spark configuration."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark import inheritable_thread_target

from redloom.operators import densities, joins, ordering


def run_queries_concurrently(spark, folder, queries):
    """Run queries in a thread pool, since small ones are latency-bound. Return a function mapping a query to its result."""

    def collect_result(query):
        return query(spark, folder).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(inheritable_thread_target(spark)(collect_result), query)
            for query in queries
        }
    return lambda query: futures[query].result()


@contextmanager
def changed_settings(spark, settings):
    """Temporarily override the session configuration, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def huge_data_paths(spark):
    """Force small inputs through the large-data code paths: no broadcasts, salted keys, and many blocks and batches."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with pytest.MonkeyPatch.context() as patch, changed_settings(spark, settings):
        patch.setattr(joins, "BROADCAST_BYTES", 0)
        patch.setattr(joins, "ROWS_PER_TASK", 3)
        patch.setattr(ordering, "BLOCK_BITS", 1)
        patch.setattr(densities, "FEW_GRIDS_BYTES", 0)
        yield
