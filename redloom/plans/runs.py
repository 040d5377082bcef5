"""Queries on runs, their folders and their batch logs."""

from pyspark.sql import DataFrame, SparkSession

from redloom.functions.logs import LogPatterns
from redloom.jobs import reports
from redloom.operators import batch_logs, runs
from redloom.operators.batch_logs import LOG_KEY
from redloom.plans.tables import table
from redloom.session import scratch_path
from redloom.sources.keyed_table import KeyedTable

RECORD = ["run_id", "process_name", "user_name", "algorithm", "remark"]

# Patterns for parsing task and failure events from the per-task error logs.
ERROR_LOG_WORDING = LogPatterns(
    log_pattern=r"log/.*\.err",
    task_pattern=r"run estimate input/(.*) output/.* id=(\d{1,18})",
    failure_pattern=r"([^:]+): OOM handler ended task (\d{1,18})",
    failure_groups="host task_id",
)


def create_run_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Copy the run records into a scratch keyed table that reports can be upserted into."""
    run_table = KeyedTable(spark, scratch_path(spark, "runs"), ["run_id"])
    run_table.upsert(table(spark, folder, "runs"))
    return run_table


def count_dataset_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the header row count of every listed HDF5 file, with the total for its folder."""
    return runs.compute_dataset_row_counts(table(spark, folder, "run_files"))


def run_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's input and output file counts, completion ratio and output size."""
    return runs.compute_progress(table(spark, folder, "run_files")).select(
        "run_id",
        "input_files",
        "output_files",
        "leftovers",
        "inputs_done",
        "share_done",
        "output_bytes",
    )


def pending_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the input files that each run would score if resubmitted now, with the reason for each."""
    return runs.find_pending_inputs(
        table(spark, folder, "run_files"), table(spark, folder, "runs")
    )


def validate_run_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every input has an output with one density per object, and report the reason for any failure."""
    return runs.validate_outputs(table(spark, folder, "run_files"))


def abnormal_output_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Find outputs with less than half or more than twice their run's median bytes per object, a sign of crashes."""
    return runs.find_size_outliers(table(spark, folder, "run_files"))


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the status and metrics of each run's latest submission into the run records and return them."""
    logs_df = table(spark, folder, "run_logs")
    listing_df = table(spark, folder, "run_files")
    merged_df = reports.upsert_batch_statistics(
        create_run_table(spark, folder), logs_df, listing_df
    )
    return merged_df.select(
        *RECORD, "log_file", "status", *runs.COMPLETION_METRIC_COLUMNS
    )


def algorithm_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each algorithm's throughput in objects per second per slot, for sizing future runs."""
    return runs.compute_throughput(
        *(table(spark, folder, name) for name in ("runs", "run_logs", "run_files"))
    )


def parse_stage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parse timestamped start and finish events from the unstructured text of all logs."""
    return batch_logs.stage_events(table(spark, folder, "run_logs"))


def task_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start time, end time and duration of every finished estimation task."""
    return reports.task_profile(
        table(spark, folder, "run_logs"), scratch_path(spark, "report")
    )


def sum_execution_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the execution time of each logged job and the total across all logs."""
    return reports.report_execution_times(
        table(spark, folder, "run_logs"), scratch_path(spark, "report")
    )


def main_log_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status and elapsed time of every submission, flagging the latest one per run."""
    return batch_logs.submissions(table(spark, folder, "run_logs")).select(
        *LOG_KEY,
        "job_number",
        "is_latest",
        "starts",
        "finishes",
        "started_at",
        "finished_at",
        "duration_us",
        "status"
    )


def file_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attempt and failure counts of each input file, and whether any attempt finished."""
    return batch_logs.attempts_per_file(table(spark, folder, "run_logs"))


def task_states_by_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state and duration of each task's latest attempt, parsed from the per-task error logs."""
    return batch_logs.latest_attempts(
        table(spark, folder, "run_logs"), ERROR_LOG_WORDING
    )


def task_failures_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Count task failures by host and exit status across all runs, to identify faulty hosts and OOM kills."""
    return batch_logs.failures_per_host(table(spark, folder, "run_logs"))


def batch_slot_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the slot utilization of each submission, counting only successful work."""
    return batch_logs.slot_usage(table(spark, folder, "run_logs"))


def logs_with_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logs that mention an error, a warning, a traceback or a memory problem."""
    return batch_logs.problem_logs(table(spark, folder, "run_logs"))


def distinct_error_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated, sorted lines of each run's error logs."""
    return batch_logs.distinct_lines(table(spark, folder, "run_logs"))
