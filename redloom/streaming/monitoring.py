"""Monitor running jobs through their logs and output directories.

Rows may arrive out of order and arbitrarily late, so these queries use no watermark and keep a small
amount of state per task or file. Use the RocksDB state store if the state outgrows the executor heap.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from redloom.operators.batch_logs import task_states
from redloom.operators.runs import aggregate_hourly_output
from redloom.sources.keyed_table import KeyedTable
from redloom.streaming.feeds import Feed


def start_task_state_stream(
    spark: SparkSession, log_feed: Feed, table: KeyedTable
) -> StreamingQuery:
    """Upsert each task's state and duration into a table keyed by ``run_id, log_file, task_id``."""
    return log_feed.upsert(task_states(log_feed.read(spark)), table)


def start_hourly_output_stream(
    spark: SparkSession, listing_feed: Feed, table: KeyedTable
) -> StreamingQuery:
    """Upsert hourly totals of completed files, bytes and objects into a table keyed by ``run_id, hour_start``."""
    return listing_feed.upsert(aggregate_hourly_output(listing_feed.read(spark)), table)
