"""Jobs that analyse logs, report invalid records and keep the run table up to date."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation

from redloom.functions.expressions import named
from redloom.functions.logs import LogPatterns
from redloom.jobs.configured import RUN_RECORD_FILE, read_yaml
from redloom.operators import batch_logs, pool_logs, runs
from redloom.operators.profiles import add_grand_total
from redloom.session import materialize
from redloom.sources.keyed_table import KeyedTable
from redloom.sources.listing import list_run
from redloom.sources.storage import resolve_location
from redloom.sources.text_logs import read_logs

log = logging.getLogger(__name__)

_NEW_RUN_SCHEMA = "run_id bigint, process_name string, user_name string, algorithm string, remark string"


def report(findings_df: DataFrame, folder: str, description: str) -> int:
    """Write the findings to a new Parquet folder, log a warning if there are any, and return the row count."""
    observation = Observation()
    findings_df.observe(observation, *named(findings="count(*)")).write.parquet(folder)
    if count := observation.get["findings"]:
        log.warning("Found %d %s; they are listed in %s", count, description, folder)
    return count


def task_profile(
    logs: DataFrame, report_folder: str, wording: LogPatterns = LogPatterns()
) -> DataFrame:
    """The start, end and duration of every finished task. Finishes without a start are reported instead."""
    finishes_df = materialize(batch_logs.task_finishes(logs, wording))
    unmatched_df = finishes_df.filter("started_at IS NULL").drop(
        "started_at", "duration_us"
    )
    report(
        unmatched_df,
        f"{report_folder}/finishes_without_start",
        "task finishes without a start",
    )
    return finishes_df.filter("started_at IS NOT NULL")


def report_execution_times(logs: DataFrame, report_folder: str) -> DataFrame:
    """Return each logged job's duration and the total. Finished jobs with a non-positive duration are also reported."""
    spans_df = materialize(batch_logs.job_spans(logs))
    invalid_df = spans_df.filter("finished AND duration_us <= 0").drop("finished")
    report(
        invalid_df,
        f"{report_folder}/finishes_not_after_start",
        "logs whose job does not finish after it starts",
    )
    return add_grand_total(spans_df.drop("finished"), "duration_us", "total_us")


def build_validated_pool_history(
    logs: DataFrame, year: int, report_folder: str, follow_years: bool = False
) -> pool_logs.PoolHistory:
    """Parse pool logs into a history for the load analyses, and report the unbalanced logs that they exclude."""
    history = pool_logs.PoolHistory.parse(logs, year, follow_years).stored()
    report(
        history.unbalanced_logs(),
        f"{report_folder}/unbalanced_logs",
        "logs that are not balanced",
    )
    return history


def upsert_batch_statistics(
    run_table: KeyedTable,
    logs: DataFrame,
    listing_df: DataFrame,
    wording: LogPatterns = LogPatterns(),
) -> DataFrame:
    """Merge the status, times and output of each run's latest submission into the run table, and return the table."""
    run_table.update(
        runs.compute_batch_statistics(run_table.read(), logs, listing_df, wording)
    )
    return run_table.read()


def upsert_run_from_folder(
    run_table: KeyedTable,
    folder: str,
    run_id: int,
    wording: LogPatterns = LogPatterns(),
    log_files: Sequence[str] = (),
) -> DataFrame:
    """Upsert a run into the run table from its folder's run record, main logs and file listing, and return its row.

    ``log_files`` are glob patterns for the files to search for main logs; the default is ``*.out``.
    """
    spark = run_table.spark
    run_filter = f"run_id = {int(run_id)}"
    if not run_table.exists() or run_table.read().filter(run_filter).isEmpty():
        run_record = read_yaml(resolve_location(spark, folder) / RUN_RECORD_FILE)
        row = [
            run_id,
            *(
                run_record.get(name)
                for name in ("process_name", "user", "algorithm", "comment")
            ),
        ]
        run_table.upsert(spark.createDataFrame([row], _NEW_RUN_SCHEMA))
    logs = read_logs(spark, folder, log_files or ["*.out"], run_id)
    listing_df = list_run(spark, folder, run_id)
    run_table.update(
        runs.compute_batch_statistics(
            run_table.read().filter(run_filter), logs, listing_df, wording
        )
    )
    return run_table.read().filter(run_filter)


def upsert_pool_times(
    run_table: KeyedTable,
    logs: DataFrame,
    year: int,
    log_file: str = "pool.log",
    follow_years: bool = False,
) -> DataFrame:
    """Merge the earliest start and latest finish in each run's pool log into the run table, and return the table."""
    spans_df = pool_logs.log_spans(
        pool_logs.parse_pool_events(
            logs.filter(logs.log_file == log_file), year, follow_years
        )
    )
    run_table.update(spans_df.drop("log_file"))
    return run_table.read()
