"""Job and task metrics parsed from the text logs of batch runs.

``logs`` has the columns ``run_id, log_file, line_no, line_text`` and may contain duplicate lines.
Operators parse before they deduplicate, so irrelevant lines are never shuffled.
Task-level operators take the log ``patterns``, which also identify the *main logs*.
"""

from pyspark.sql import DataFrame

from redloom.functions import logs as formats
from redloom.functions.expressions import with_columns, with_columns_no_pushdown, named
from redloom.functions.logs import (
    LogPatterns,
    substring_after,
    parse_timestamp,
    extract_group,
    microseconds_between,
)
from redloom.operators.joins import size_aware_join
from redloom.operators.ordering import (
    OrderedRows,
    max_running_total,
    exceeds_block_size,
)
from redloom.session import materialize

LOG_KEY = ["run_id", "log_file"]
TASK_KEY = [*LOG_KEY, "task_id"]

DURATION = microseconds_between("started_at", "finished_at")

# A submission stops retrying an input file after this many failed attempts.
MAX_TASK_FAILURES = 4

_SPAN_AGGREGATES = {
    "started_at": "min(if(kind = 'start', event_time, NULL))",
    "finished_at": "max(if(kind = 'finish', event_time, NULL))",
}


def stage_events(logs: DataFrame, patterns: LogPatterns = LogPatterns()) -> DataFrame:
    """Return one row per stage 'start' or 'finish' line that has a valid timestamp.

    ``task_id`` and ``rel_path`` are set for main log lines that report the estimation of a file.
    """
    return _with_task_columns(
        _parse_stage_lines(logs).distinct(), patterns, patterns.is_log("log_file")
    )


def task_events(logs: DataFrame, patterns: LogPatterns = LogPatterns()) -> DataFrame:
    """Return the deduplicated start and finish events of estimation tasks."""
    return _parse_task_lines(logs, patterns).distinct()


def failures(logs: DataFrame, patterns: LogPatterns = LogPatterns()) -> DataFrame:
    """Return one row per task failure line in a main log, with its host and exit status."""
    return _parse_failure_lines(logs, patterns).distinct()


def task_finishes(logs: DataFrame, patterns: LogPatterns = LogPatterns()) -> DataFrame:
    """Pair each finish event with the latest preceding start of the same task and log, by line number.

    ``started_at`` and ``duration_us`` are null if there is no preceding start.
    """
    events = OrderedRows.by_number(
        task_events(logs, patterns),
        TASK_KEY,
        "line_no",
        split=exceeds_block_size(logs, "line_no"),
    )
    paired = events.carry_forward(
        "if(kind = 'start', event_time, NULL)", "started_at"
    ).rows
    finishes = paired.filter("kind = 'finish'").withColumnRenamed(
        "event_time", "finished_at"
    )
    time_columns = ["started_at", "finished_at", *named(duration_us=DURATION)]
    return finishes.select(*LOG_KEY, "line_no", "task_id", "rel_path", *time_columns)


def successful_tasks(
    logs: DataFrame, patterns: LogPatterns = LogPatterns()
) -> DataFrame:
    """Return each task's first start-to-finish interval, if its duration is positive."""
    intervals = task_finishes(logs, patterns).filter("started_at IS NOT NULL")
    first_interval = (
        "min_by(struct(rel_path, started_at, finished_at, duration_us), line_no)"
    )
    return (
        intervals.groupBy(*TASK_KEY)
        .agg(*named(first=first_interval))
        .select(*TASK_KEY, "first.*")
        .filter("duration_us > 0")
    )


def slot_usage(logs: DataFrame, patterns: LogPatterns = LogPatterns()) -> DataFrame:
    """Compute each log's slot utilisation from its successful tasks: busy time / (peak concurrency * elapsed time)."""
    tasks = materialize(successful_tasks(logs, patterns).drop("rel_path"))
    totals = tasks.groupBy(*LOG_KEY).agg(
        *named(
            tasks="count(*)",
            busy_us="sum(duration_us)",
            span_us=microseconds_between("min(started_at)", "max(finished_at)"),
        )
    )
    deltas = tasks.selectExpr(
        *LOG_KEY, "stack(2, started_at, 1, finished_at, -1) AS (moment, change)"
    )
    net_deltas = deltas.groupBy(*LOG_KEY, "moment").agg(*named(change="sum(change)"))
    usage = totals.join(
        max_running_total(net_deltas, LOG_KEY, ["moment"], "change", "peak"), LOG_KEY
    )
    return with_columns(usage, utilisation="busy_us / (double(peak) * span_us)")


def job_spans(logs: DataFrame) -> DataFrame:
    """Return the interval from each log's first start to the last subsequent finish with the same description.

    An unfinished job has ``finished`` set to false and a duration of zero.
    """
    events = _parse_stage_lines(logs)
    first_start = (
        "min(struct(line_no AS start_line, description, event_time AS started_at))"
    )
    starts = (
        events.filter("kind = 'start'")
        .groupBy(*LOG_KEY)
        .agg(*named(first=first_start))
        .select(*LOG_KEY, "first.*")
    )
    finishes = events.filter("kind = 'finish'").groupBy(*LOG_KEY, "description")
    finishes = finishes.agg(
        *named(finish_line="max(line_no)", finished_at="max_by(event_time, line_no)")
    )
    spans = starts.join(finishes, [*LOG_KEY, "description"], "left")
    spans = with_columns(spans, finished="coalesce(finish_line > start_line, false)")
    spans = with_columns(spans, finished_at="if(finished, finished_at, started_at)")
    return spans.select(
        *LOG_KEY,
        "description",
        "started_at",
        "finished_at",
        *named(duration_us=DURATION),
        "finished",
    )


def submissions(logs: DataFrame, patterns: LogPatterns = LogPatterns()) -> DataFrame:
    """Return the job number, task counts, time span and ``status`` of each main log, even one with no events.

    ``is_latest`` marks the log with the highest job number in each run. Ties go to the file name that sorts first.
    """
    main_logs = logs.filter(patterns.is_log("log_file")).select(*LOG_KEY).distinct()
    job_number = patterns.job_number("log_file")
    latest_aggs = named(
        log_file=f"min(struct(-{job_number}, log_file)).log_file", is_latest="true"
    )
    event_aggs = named(
        starts="count_if(kind = 'start')",
        finishes="count_if(kind = 'finish')",
        **_SPAN_AGGREGATES,
    )
    per_log = (
        task_events(logs, patterns)
        .unionByName(main_logs, allowMissingColumns=True)
        .groupBy(*LOG_KEY)
        .agg(*event_aggs)
    )
    return with_columns(
        per_log.join(main_logs.groupBy("run_id").agg(*latest_aggs), LOG_KEY, "left"),
        job_number=job_number,
        is_latest="is_latest IS NOT NULL",
        duration_us=DURATION,
        status="CASE WHEN starts = 0 THEN 'failed' WHEN finishes = 0 THEN 'running' ELSE 'finished' END",
    )


def task_states(logs: DataFrame, patterns: LogPatterns = LogPatterns()) -> DataFrame:
    """Return the current ``state`` and time span of every task in a main log.

    The aggregation is insensitive to duplicates and line order, so it also runs on a stream.
    """
    failed_task_id = f"if({patterns.is_failure('line_text')}, {patterns.failure('line_text')['task_id']}, NULL)"
    lines = with_columns(
        _with_task_columns(
            _with_stage_columns(logs.filter(patterns.is_log("log_file"))), patterns
        ),
        _failed=failed_task_id,
    )
    events = lines.selectExpr(
        *LOG_KEY,
        "stack(2, if(event_time IS NULL, NULL, task_id), kind, event_time, _failed, 'failure', NULL) "
        "AS (task_id, kind, event_time)",
    )
    task_aggs = named(**_SPAN_AGGREGATES, failed="bool_or(kind = 'failure')")
    tasks = events.filter("task_id IS NOT NULL").groupBy(*TASK_KEY).agg(*task_aggs)
    state = "CASE WHEN finished_at IS NOT NULL THEN 'finished' WHEN failed THEN 'failed' ELSE 'running' END"
    return tasks.select(
        *TASK_KEY,
        *named(state=state),
        "started_at",
        "finished_at",
        *named(duration_us=DURATION),
    )


def latest_attempts(
    logs: DataFrame, patterns: LogPatterns = LogPatterns()
) -> DataFrame:
    """Return each main log task's number of ``starts``, and the ``state`` and time span of its latest attempt.

    Finishes and failures logged before the latest start are ignored. Of the rest, the last finish gives
    ``finished_at`` and the last failure ``host``. One aggregation finds all three lines, avoiding a per-log sort.
    """
    failure_events = _parse_failure_lines(logs, patterns).selectExpr(
        *TASK_KEY, "line_no", "host", "'failure' AS kind"
    )
    events = (
        _parse_task_lines(logs, patterns)
        .unionByName(failure_events, allowMissingColumns=True)
        .distinct()
    )
    fields_by_kind = {
        "start": "event_time, rel_path",
        "finish": "event_time",
        "failure": "host",
    }
    latest_aggs = {
        kind: f"max(if(kind = '{kind}', struct(line_no, {fields}), NULL))"
        for kind, fields in fields_by_kind.items()
    }
    tasks = events.groupBy(*TASK_KEY).agg(
        *named(starts="count_if(kind = 'start')", **latest_aggs)
    )
    since_last_start = {
        kind: f"if({kind}.line_no < start.line_no, NULL, {kind})"
        for kind in ("finish", "failure")
    }
    tasks = with_columns(
        with_columns(tasks, **since_last_start),
        started_at="start.event_time",
        finished_at="finish.event_time",
    )
    state = "CASE WHEN finish IS NOT NULL THEN 'finished' WHEN failure IS NOT NULL THEN 'failed' ELSE 'running' END"
    time_columns = ["started_at", "finished_at", *named(duration_us=DURATION)]
    return tasks.select(
        *TASK_KEY,
        "starts",
        "start.rel_path",
        *time_columns,
        "failure.host",
        *named(state=state),
    )


def attempts_per_file(
    logs: DataFrame, patterns: LogPatterns = LogPatterns()
) -> DataFrame:
    """Return the attempt count, failure count and outcome for each run and input file."""
    failure_events = _parse_failure_lines(logs, patterns).selectExpr(
        *TASK_KEY, "'failure' AS kind"
    )
    events_by_task = (
        _parse_task_lines(logs, patterns)
        .unionByName(failure_events, allowMissingColumns=True)
        .groupBy(*TASK_KEY)
    )
    attempts = events_by_task.agg(
        *named(
            rel_path="min_by(rel_path, if(kind = 'start', line_no, NULL))",
            failed="bool_or(kind = 'failure')",
            succeeded="bool_or(kind = 'finish')",
        )
    ).filter("rel_path IS NOT NULL")
    per_log = attempts.groupBy(*LOG_KEY, "rel_path")
    per_log = per_log.agg(
        *named(
            tried="count(*)", failed="count_if(failed)", succeeded="bool_or(succeeded)"
        )
    )
    return per_log.groupBy("run_id", "rel_path").agg(
        *named(
            attempts="sum(tried)",
            failures="sum(failed)",
            submissions="count(*)",
            finished="bool_or(succeeded)",
            gave_up=f"max(failed) >= {MAX_TASK_FAILURES}",
        )
    )


def failures_per_host(
    logs: DataFrame, patterns: LogPatterns = LogPatterns()
) -> DataFrame:
    """Count failures and affected runs by host and exit status, and add each host's total failures."""
    counts = failures(logs, patterns).groupBy("host", "exit_code", "signal_no")
    counts = counts.agg(*named(failures="count(*)", n_runs="count(DISTINCT run_id)"))
    return size_aware_join(
        counts,
        counts.groupBy("host").agg(*named(host_failures="sum(failures)")),
        ["host"],
    )


def problem_logs(logs: DataFrame) -> DataFrame:
    """Return the logs that contain error keywords, with the count of matching lines and the first line number."""
    lowercased = with_columns_no_pushdown(
        logs, line_text=formats.ascii_lower("line_text")
    )
    error_lines = (
        lowercased.filter(formats.has_error_keyword("line_text"))
        .select(*LOG_KEY, "line_no")
        .distinct()
    )
    return error_lines.groupBy(*LOG_KEY).agg(
        *named(problem_lines="count(*)", first_line_no="min(line_no)")
    )


def distinct_lines(logs: DataFrame, suffix: str = ".err") -> DataFrame:
    """Return the distinct lines of each run's logs ending in ``suffix``, ranked as ``sort_no`` in code point order."""
    lines = (
        logs.filter(logs.log_file.endswith(suffix))
        .filter("line_text IS NOT NULL")
        .select("run_id", "line_text")
    )
    ranked = (
        OrderedRows.by_range(lines.distinct(), ["run_id"], ["line_text"])
        .rank("sort_no")
        .rows
    )
    return ranked.select("run_id", "sort_no", "line_text")


def _parse_stage_lines(logs: DataFrame) -> DataFrame:
    candidates = logs.filter(
        "contains(line_text, ': Starting: ') OR contains(line_text, ': Finished: ')"
    )
    events = _with_stage_columns(candidates).filter("event_time IS NOT NULL")
    return events.select(*LOG_KEY, "line_no", "event_time", "kind", "description")


def _with_stage_columns(lines: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        with_columns(
            lines, _head=extract_group("line_text", formats.STAGE_EVENT_PATTERN, 0)
        ),
        event_time=parse_timestamp("substring_index(_head, ': ', 1)"),
        kind="if(endswith(_head, 'Starting: '), 'start', 'finish')",
        description=substring_after("line_text", "_head"),
    )


def _with_task_columns(
    events: DataFrame, patterns: LogPatterns, condition: str = "true"
) -> DataFrame:
    with_task_id = with_columns_no_pushdown(
        events, task_id=f"if({condition}, {patterns.task_id('description')}, NULL)"
    )
    return with_columns(
        with_task_id,
        rel_path=f"if(task_id IS NULL, NULL, {patterns.task_path('description')})",
    )


def _parse_task_lines(logs: DataFrame, patterns: LogPatterns) -> DataFrame:
    events = _with_task_columns(
        _parse_stage_lines(logs.filter(patterns.is_log("log_file"))), patterns
    )
    return events.filter("task_id IS NOT NULL").drop("description")


def _parse_failure_lines(logs: DataFrame, patterns: LogPatterns) -> DataFrame:
    lines = logs.filter(patterns.is_failure("line_text")).filter(
        patterns.is_log("log_file")
    )
    return lines.select(*LOG_KEY, "line_no", *named(**patterns.failure("line_text")))
