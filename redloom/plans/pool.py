"""Queries on the event logs of the pool scheduler."""

from pyspark.sql import DataFrame, SparkSession

from redloom.jobs import reports
from redloom.operators.pool_logs import PoolHistory
from redloom.operators.profiles import compute_approx_percentiles
from redloom.plans.runs import RECORD, create_run_table
from redloom.plans.tables import table
from redloom.session import scratch_path

# The year in which the standard pool logs were written; their timestamps omit it.
LOG_YEAR = 2024


def _load_history(spark: SparkSession, folder: str) -> PoolHistory:
    return PoolHistory.parse(table(spark, folder, "pool_logs"), LOG_YEAR)


def _load_validated_history(spark: SparkSession, folder: str) -> PoolHistory:
    return reports.build_validated_pool_history(
        table(spark, folder, "pool_logs"), LOG_YEAR, scratch_path(spark, "report")
    )


def pool_task_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the host, start time, end time and duration of every finished task."""
    return _load_history(spark, folder).task_intervals()


def pool_host_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the hosts in each log by their fastest task, with task counts and minimum and maximum durations."""
    return _load_history(spark, folder).ranked_hosts()


def approx_task_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate task duration percentiles per host across all logs, to identify slow hosts and long tails."""
    return compute_approx_percentiles(
        pool_task_intervals(spark, folder),
        ["host"],
        "duration_seconds",
        (50, 90, 99),
        rank_error=0.005,
        count="tasks",
    )


def pool_incomplete_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Return logs with unmatched start or finish events, whose load metrics are therefore unreliable."""
    return _load_history(spark, folder).unbalanced_logs()


def pool_concurrency_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running task count after each event, overall and on its host, and the time until the next event."""
    return _load_history(spark, folder).concurrency_timeline()


def pool_peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak task concurrency of each log, overall and per host."""
    return _load_history(spark, folder).stored().peaks()


def pool_host_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each host's running task count over time, as intervals of constant load."""
    return _load_validated_history(spark, folder).host_allocation()


def pool_idle_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each log's idle slot count over time, including queueing time."""
    return _load_validated_history(spark, folder).idle_timeline()


def pool_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the first start and last finish time of each run's pool log into the run records and return them."""
    merged_df = reports.upsert_pool_times(
        create_run_table(spark, folder), table(spark, folder, "pool_logs"), LOG_YEAR
    )
    return merged_df.select(*RECORD, "started_at", "finished_at", "duration_seconds")
