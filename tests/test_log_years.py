"""Pool logs that run over New Year. All log lines here are made up for the tests."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from redloom import cli
from redloom.jobs import reports
from redloom.operators.pool_logs import PoolHistory, parse_pool_events
from redloom.plans import pool_sql
from redloom.plans.runs import create_run_table
from redloom.plans.tables import table
from tests.comparing import assert_same_rows, run_duckdb_query

START = "Job executing on host: <10.0.0.1:9618>"
FINISH = "Job terminated."
# (timestamp, task ID, message, expected year if the log starts in 2024)
LINES = [
    ("12/31 23:50:00", 1, START, 2024),
    ("12/31 23:55:00", 2, START, 2024),
    ("01/01 00:10:00", 1, FINISH, 2025),
    ("12/31 23:59:00", 2, FINISH, 2024),
    ("06/31 00:00:00", 3, START, None),
    ("01/02 00:00:00", 3, START, 2025),
    ("02/29 00:00:00", 4, "Job was held.", None),
    ("08/01 00:00:00", 4, "Job was held.", 2025),
    ("02/01 00:00:00", 4, "Job was held.", 2025),
    ("03/09 02:30:00", 4, "Job was held.", 2025),
    ("09/01 00:00:00", 4, "Job was held.", 2025),
    ("01/02 00:00:00", 3, FINISH, 2026),
]


def line(timestamp, task_id, message, *_):
    return f"001 (7.{task_id:03d}.000) {timestamp} {message}"


@pytest.fixture(params=["one task per log", "blocks"])
def logs(request, spark, tmp_path):
    """Build two logs from LINES, with line number gaps, every row duplicated and non-event lines interleaved."""
    if request.param == "blocks":
        request.getfixturevalue("as_if_huge")
    line_texts = [text for entry in LINES for text in (line(*entry), "...", None)]
    rows = [
        {
            "run_id": run_id,
            "log_file": "pool.log",
            "line_no": run_id * index,
            "line_text": text,
        }
        for run_id in (1, 2)
        for index, text in enumerate(line_texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows[::-1] * 2), tmp_path / "pool_logs.parquet")
    return table(spark, str(tmp_path), "pool_logs")


def test_infers_event_year_from_previous_event(logs):
    expected = [
        datetime.strptime(f"{year}/{timestamp}", "%Y/%m/%d %H:%M:%S")
        for timestamp, *_, year in LINES
        if year
    ]
    events = (
        parse_pool_events(logs, 2024, follow_years=True)
        .toPandas()
        .sort_values(["run_id", "line_no"])
    )
    assert events.event_time.tolist() == expected * 2
    assert (
        datetime(2024, 2, 29)
        in parse_pool_events(logs, 2023, follow_years=True)
        .toPandas()
        .event_time.tolist()
    )


def test_task_duration_across_year_boundary_requires_follow_years(logs, tmp_path):
    intervals_df = PoolHistory.parse(logs, 2024, follow_years=True).task_intervals()
    expected = run_duckdb_query(str(tmp_path), pool_sql.TASK_INTERVALS_FOLLOWING_YEARS)
    assert_same_rows(intervals_df, expected)
    assert set(expected["duration_seconds"].to_pylist()) == {1200, 240, 365 * 86_400}
    assert (
        PoolHistory.parse(logs, 2024)
        .task_intervals()
        .where("task_id = 1")
        .first()
        .duration_seconds
        == -31_621_200
    )


def test_reports_support_follow_years_including_multi_partition_text_files(
    spark, small_tables, tmp_path, session_settings
):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "pool.log").write_text(
        "\n...\n".join(line(*entry) for entry in LINES[:4])
    )
    run_table = create_run_table(spark, small_tables)
    log_rows = [
        (
            table(spark, small_tables, "runs").first().run_id,
            "pool.log",
            k,
            line(*LINES[k]),
        )
        for k in range(4)
    ]
    merged_df = reports.upsert_pool_times(
        run_table,
        spark.createDataFrame(log_rows, table(spark, small_tables, "pool_logs").schema),
        2024,
        follow_years=True,
    )
    assert merged_df.toPandas().duration_seconds.dropna().tolist() == [1200]

    session_settings({"spark.sql.files.maxPartitionBytes": "100"})
    for analysis, column, expected in [
        ("hosts", "max_seconds", [1200]),
        ("idle", "duration_seconds", [240, 300, 660]),
    ]:
        options = [
            "--year",
            "2024",
            "--follow-years",
            "--save",
            str(tmp_path / analysis),
        ]
        assert cli.main(["pool-logs", str(tmp_path / "logs"), analysis, *options]) == 0
        assert (
            sorted(pq.read_table(tmp_path / analysis)[column].to_pylist()) == expected
        )
