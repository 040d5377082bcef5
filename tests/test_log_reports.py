"""Worked examples of log analysis, and what the jobs report about bad logs. All log lines are made up for the tests."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from redloom.cli import BATCH_ANALYSES, main
from redloom.functions.logs import LogPatterns
from redloom.jobs import reports
from redloom.operators import batch_logs
from redloom.operators.runs import compute_batch_statistics
from redloom.plans.runs import create_run_table
from redloom.plans.tables import SCHEMAS, table
from tests.files import write

POOL_LOG = """\
000 (42.000.000) 03/01 10:00:00 Job submitted from host: <192.0.2.9:9618>
001 (42.000.000) 03/01 10:00:05 Job executing on host: <192.0.2.1:9618>
001 (42.001.000) 03/01 10:00:05 Job executing on host: <192.0.2.2:9618>
005 (42.000.000) 03/01 10:00:15 Job terminated.
001 (42.002.000) 03/01 10:00:15 Job executing on host: <192.0.2.1:9618>
005 (42.001.000) 03/01 10:00:25 Job terminated.
005 (42.002.000) 03/01 10:00:45 Job terminated.
"""
BATCH_LOG = """\
2023-05-01 10:00:00.25: Starting: batch
2023-05-01 10:00:01.123456789: Starting: estimate a.h5 id=1
2023-05-01 10:00:02: Finished: estimate lost.h5 id=7
Error: task failed: ret=0, signal=9, id=2, host=n1, slot=0.
2023-05-01 10:00:03: Finished: estimate a.h5 id=1
2023-05-01 09:59:59: Finished: batch
"""
CUSTOM_FORMAT_LOG = """\
2023-05-01 10:00:00: Starting: scorer in/a.h5 #01
node7 gave up on 1 with status 3
2023-05-01 10:00:05: Starting: scorer in/b.h5 #1
2023-05-01 10:00:06: Finished: scorer in/c.h5 #2
2023-05-01 10:00:07: Starting: scorer in/c.h5 #2
node8 gave up on 2 with status 4
2023-05-01 10:00:09: Finished: scorer in/b.h5 #1
"""
CUSTOM_LOG_FORMAT = LogPatterns(
    r"jobs?-(\d+)\.txt",
    r"scorer in/(.*) #(\d+)",
    r"(\w+) gave up on (\d+) with status (\d+)",
    "host task_id exit_code",
)


def make_log_df(spark, log_file, text, run_id=1):
    return spark.createDataFrame(
        [(run_id, log_file, *line) for line in enumerate(text.splitlines())],
        SCHEMAS["run_logs"],
    )


@pytest.mark.parametrize(
    "analysis, columns, expected",
    [
        ("tasks", ["task_id", "duration_seconds"], [(0, 10), (1, 20), (2, 30)]),
        (
            "hosts",
            ["host_rank", "host", "tasks", "max_seconds"],
            [(1, "192.0.2.1", 2, 30), (2, "192.0.2.2", 1, 20)],
        ),
        (
            "span",
            ["started_at", "duration_seconds"],
            [(datetime(2021, 3, 1, 10, 0, 5), 40)],
        ),
        ("peaks", ["host_peak", "log_peak"], [(1, 2), (1, 2)]),
        (
            "allocation",
            ["offset_seconds", "duration_seconds", "active"],
            [(5, 20, 1), (5, 40, 1)],
        ),
        (
            "idle",
            ["offset_seconds", "duration_seconds", "idle"],
            [(0, 5, 2), (5, 20, 0), (25, 20, 1)],
        ),
    ],
)
def test_cli_analyses_pool_log_file(spark, tmp_path, analysis, columns, expected):
    (tmp_path / "pool.log").write_text(POOL_LOG)
    assert (
        main(
            f"pool-logs {tmp_path}/pool.log {analysis} --year 2021 --save {tmp_path}/result".split()
        )
        == 0
    )
    assert (
        sorted(spark.read.parquet(f"{tmp_path}/result").select(columns).collect())
        == expected
    )


@pytest.mark.parametrize("analysis", BATCH_ANALYSES)
def test_cli_analyses_batch_log_files(spark, tmp_path, analysis):
    (tmp_path / "slurm-1.out").write_text(BATCH_LOG)
    (tmp_path / "task.err").write_text("same line\nsame line\n")
    assert (
        main(
            f"batch-logs {tmp_path} {analysis} --pattern *.{{out,err}} --save {tmp_path}/result".split()
        )
        == 0
    )
    assert pq.read_table(tmp_path / "result").num_rows == (
        3 if analysis == "states" else 1
    )


def test_reports_finish_event_without_matching_start(spark, tmp_path, caplog):
    (task,) = reports.task_profile(
        make_log_df(spark, "slurm-1.out", BATCH_LOG), str(tmp_path)
    ).collect()
    assert (task.rel_path, task.duration_us) == ("a.h5", 1_876_544)
    assert pq.read_table(tmp_path / "finishes_without_start")[
        "rel_path"
    ].to_pylist() == ["lost.h5"]
    assert "Found 1 task finishes without a start" in caplog.text


def test_reports_negative_job_duration_but_not_unfinished_job(spark, tmp_path):
    logs_df = make_log_df(spark, "whole.out", BATCH_LOG).union(
        make_log_df(spark, "cut.out", BATCH_LOG.splitlines()[0])
    )
    durations_df = reports.report_execution_times(logs_df, str(tmp_path)).select(
        "log_file", "duration_us", "total_us"
    )
    assert sorted(durations_df.collect()) == [
        ("cut.out", 0, -1_250_000),
        ("whole.out", -1_250_000, -1_250_000),
    ]
    assert pq.read_table(tmp_path / "finishes_not_after_start")[
        "log_file"
    ].to_pylist() == ["whole.out"]


def test_reports_unbalanced_log(spark, tmp_path):
    logs_df = make_log_df(spark, "whole.log", POOL_LOG).union(
        make_log_df(spark, "cut.log", POOL_LOG[:-10])
    )
    reports.build_validated_pool_history(logs_df, 2024, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/unbalanced_logs").collect() == [
        (1, "cut.log", 3, 2, 0, 1)
    ]


def test_finished_run_without_listed_files_has_zero_counts(spark):
    files_df = spark.createDataFrame([], SCHEMAS["run_files"])
    runs_df = spark.range(1, 3).toDF("run_id")
    stats_df = compute_batch_statistics(
        runs_df, make_log_df(spark, "slurm-1.out", BATCH_LOG), files_df
    ).orderBy("run_id")
    actual = stats_df.select(
        "status", "input_files", "output_files", "output_bytes", "objects"
    ).collect()
    assert actual == [("finished", 0, 0, 0, 0), ("no_log", None, None, None, None)]


def test_run_upsert_is_idempotent_and_preserves_other_columns(spark, small_tables):
    run_table = create_run_table(spark, small_tables)
    runs_df = table(spark, small_tables, "runs")
    inputs = table(spark, small_tables, "run_logs"), table(
        spark, small_tables, "run_files"
    )
    first_result, second_result = (
        sorted(reports.upsert_batch_statistics(run_table, *inputs).collect())
        for _ in range(2)
    )
    assert first_result == second_result

    merged_df = reports.upsert_pool_times(
        run_table,
        make_log_df(spark, "pool.log", POOL_LOG, first_result[0].run_id),
        2024,
    )
    assert sorted(merged_df.select(runs_df.columns).collect()) == sorted(
        runs_df.collect()
    )
    start_times = [row.started_at for row in sorted(merged_df.collect())]
    assert start_times == [
        datetime(2024, 3, 1, 10, 0, 5),
        *(row.started_at for row in first_result[1:]),
    ]


def test_parses_tasks_failures_and_status_from_custom_log_format(spark, tmp_path):
    logs_df = make_log_df(spark, "job-12.txt", CUSTOM_FORMAT_LOG)
    runs_df = spark.sql("SELECT 1L AS run_id")
    empty_files_df = spark.createDataFrame([], SCHEMAS["run_files"])
    assert (
        compute_batch_statistics(runs_df, logs_df, empty_files_df).first().status
        == "no_log"
    )
    assert compute_batch_statistics(
        runs_df, logs_df, empty_files_df, CUSTOM_LOG_FORMAT
    ).first()[1:3] == ("job-12.txt", "finished")
    tasks_df = reports.task_profile(logs_df, str(tmp_path), CUSTOM_LOG_FORMAT)
    assert tasks_df.select("task_id", "rel_path", "duration_us").collect() == [
        (1, "b.h5", 4_000_000)
    ]
    failures_df = batch_logs.failures_per_host(logs_df, CUSTOM_LOG_FORMAT).select(
        "host", "exit_code", "signal_no"
    )
    assert sorted(failures_df.collect()) == [("node7", 3, None), ("node8", 4, None)]


def test_cli_reports_latest_task_attempts_from_custom_log_format(spark, tmp_path):
    (tmp_path / "job-12.txt").write_text(CUSTOM_FORMAT_LOG)
    options = [
        f"--{name.replace('_', '-')}={value}"
        for name, value in vars(CUSTOM_LOG_FORMAT).items()
    ]
    assert (
        main(
            [
                "batch-logs",
                f"{tmp_path}/job-12.txt",
                "states",
                f"--save={tmp_path}/result",
                *options,
            ]
        )
        == 0
    )
    states_df = spark.read.parquet(f"{tmp_path}/result").select(
        "task_id", "starts", "rel_path", "host", "state"
    )
    assert sorted(states_df.collect()) == [
        (1, 2, "b.h5", None, "finished"),
        (2, 1, "c.h5", "node8", "failed"),
    ]
    with pytest.raises(ValueError, match="must have task_id"):
        LogPatterns(failure_groups="host")
