"""What the event logs of a pool scheduler say about tasks, hosts and idle slots."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from redloom.functions import logs as formats
from redloom.functions.expressions import (
    with_columns,
    with_columns_no_pushdown,
    named,
    text,
)
from redloom.functions.logs import (
    substring_after,
    parse_timestamp,
    contains_pattern,
    seconds_between,
)
from redloom.operators.joins import salted_join
from redloom.operators.ordering import (
    OrderedRows,
    max_running_total,
    exceeds_block_size,
)
from redloom.session import materialize

LOG_KEY = ["run_id", "log_file"]
HOST_KEY = [*LOG_KEY, "host"]

# Many events share a second. This order settles them, with a task's start before its finish.
EVENT_ORDER = ["event_time", "task_id", "host", "is_finish", "line_no"]
CONCURRENCY_DELTA = "if(is_finish, -1, 1)"
# A year in which every day of any year exists.
LEAP_YEAR = 2000


def parse_pool_events(
    logs: DataFrame, year: int, follow_years: bool = False
) -> DataFrame:
    """One row per event line: ``task_id``, ``event_time``, ``kind`` and, for a start, its ``host``.

    ``logs`` has ``run_id, log_file, line_no, line_text``. The lines carry no year. Copies of a line stay copies.

    With ``follow_years``, copies count once and ``year`` is only that of each log's first event. A later event has the
    year of the one before it: plus one if its month is more than six lower, minus one if it is more than six higher.
    So a log may run over New Year, and a December line that is written late keeps the old year.
    """
    return (
        _apply_year_rollover(_parse_event_lines(logs, LEAP_YEAR).distinct(), year)
        if follow_years
        else _parse_event_lines(logs, year)
    )


def _parse_event_lines(logs: DataFrame, year: int) -> DataFrame:
    # After the job id in brackets come "MM/dd HH:mm:ss " and the message, in which a start has "<host:".
    lines = with_columns(
        logs.filter(contains_pattern("line_text", formats.POOL_EVENT_PATTERN)),
        _rest=substring_after("line_text", "') '"),
    )
    lines = with_columns(
        lines, _message="substring(_rest, 16)", _address=substring_after("_rest", "'<'")
    )
    starts = (
        f"startswith(_message, {text(formats.POOL_START)}) AND contains(_address, ':')"
    )
    finishes = f"startswith(_message, {text(formats.POOL_FINISH)})"
    events = with_columns_no_pushdown(
        lines,
        task_id="bigint(substring_index(substring_index(line_text, '.', 2), '.', -1))",
        event_time=parse_timestamp(
            f"concat('{int(year):04d}-', left(_rest, 2), '-', substring(_rest, 4, 11))"
        ),
        kind=f"CASE WHEN {starts} THEN 'start' WHEN {finishes} THEN 'finish' ELSE 'other' END",
        host=f"if({starts}, substring_index(_address, ':', 1), NULL)",
    )
    return events.filter("event_time IS NOT NULL").select(
        *LOG_KEY, "line_no", "task_id", "event_time", "kind", "host"
    )


def _apply_year_rollover(events: DataFrame, first_year: int) -> DataFrame:
    """Move events into their own years. One on a 29 February that its year does not have is no event."""
    split = exceeds_block_size(events := materialize(events), "line_no")
    months = (
        OrderedRows.by_number(events, LOG_KEY, "line_no", split)
        .previous_value("month(event_time)", "_before")
        .rows
    )
    turn = "CASE WHEN _before - month(event_time) > 6 THEN 1 WHEN month(event_time) - _before > 6 THEN -1 ELSE 0 END"
    turned = (
        OrderedRows.by_number(months, LOG_KEY, "line_no", split)
        .running_total(turn, "_turns")
        .rows
    )
    in_own_year = f"concat(format_string('%04d', {int(first_year)} + _turns), substring(string(event_time), 5))"
    dated = with_columns_no_pushdown(
        turned, _dated=parse_timestamp(in_own_year)
    ).filter("_dated IS NOT NULL")
    return with_columns(dated, event_time="_dated").select(*events.columns)


def log_spans(events: DataFrame) -> DataFrame:
    """Per log, its first start, its last finish and the seconds between them."""
    spans = events.groupBy(*LOG_KEY).agg(
        *named(
            started_at="min(if(kind = 'start', event_time, NULL))",
            finished_at="max(if(kind = 'finish', event_time, NULL))",
        )
    )
    return with_columns(
        spans, duration_seconds=seconds_between("started_at", "finished_at")
    )


@dataclass(frozen=True)
class PoolHistory:
    """The events of pool logs with every finish matched to its start, and the analyses that follow from that.

    ``paired`` has every start and finish once, with the ``host`` and ``started_at`` of its task's last
    start up to that line. A finish without an earlier start is an *orphan*; its host is null.
    ``split`` says that some log is too long for one task, so that the analyses work on blocks.
    """

    events: DataFrame
    paired: DataFrame
    split: bool

    @classmethod
    def parse(cls, logs: DataFrame, year: int, follow_years: bool = False) -> Self:
        """The history in a table of log lines, in which a line may be repeated. Years are as in ``pool_events``."""
        split = exceeds_block_size(logs, "line_no")
        mentions = logs.line_text.contains
        events = steps = parse_pool_events(logs, year, follow_years)
        if not follow_years:
            # Other events then say nothing about these, and need not be parsed for them.
            steps = parse_pool_events(
                logs.filter(
                    mentions(formats.POOL_START) | mentions(formats.POOL_FINISH)
                ),
                year,
            )
        steps = (
            with_columns(steps.filter("kind != 'other'"), is_finish="kind = 'finish'")
            .drop("kind")
            .distinct()
        )
        tasks = OrderedRows.by_number(
            steps if split else steps.repartition(*LOG_KEY),
            [*LOG_KEY, "task_id"],
            "line_no",
            split,
        )
        paired = tasks.carry_forward(
            "if(is_finish, NULL, struct(host, event_time))", "start"
        ).rows
        paired = with_columns(
            paired, host="start.host", started_at="start.event_time"
        ).select(*steps.columns, "started_at")
        return cls(events, paired, split)

    def stored(self) -> Self:
        """The same history with its pairing computed once, for the analyses that read it several times."""
        return replace(self, paired=materialize(self.paired))

    def task_intervals(self) -> DataFrame:
        """One row per finish that has a start, with its host and ``duration_seconds``."""
        finishes = (
            self._hosted()
            .filter("is_finish")
            .withColumnRenamed("event_time", "finished_at")
        )
        duration = named(duration_seconds=seconds_between("started_at", "finished_at"))
        return finishes.select(
            *LOG_KEY,
            "line_no",
            "task_id",
            "host",
            "started_at",
            "finished_at",
            *duration,
        )

    def ranked_hosts(self) -> DataFrame:
        """Each host's task count and extreme durations, with its ``host_rank`` in the log by its fastest task."""
        figures = named(
            tasks="count(*)",
            min_seconds="min(duration_seconds)",
            max_seconds="max(duration_seconds)",
        )
        hosts = self.task_intervals().groupBy(*HOST_KEY).agg(*figures)
        ranked = (
            OrderedRows.by_range(hosts, LOG_KEY, ["min_seconds", "host"], self.split)
            .rank("place")
            .rows
        )
        return ranked.selectExpr(*hosts.columns, "int(place) AS host_rank")

    def unbalanced_logs(self) -> DataFrame:
        """The logs with an orphan, or with a host whose starts and finishes differ in number."""
        per_host = named(
            started="count_if(NOT is_finish)", finished="count_if(is_finish)"
        )
        per_log = named(
            starts="sum(started)",
            finishes="sum(finished)",
            orphans="sum(if(host IS NULL, finished, 0))",
            unbalanced_hosts="count_if(host IS NOT NULL AND started != finished)",
        )
        counts = (
            self.paired.groupBy(*HOST_KEY)
            .agg(*per_host)
            .groupBy(*LOG_KEY)
            .agg(*per_log)
        )
        return counts.filter("orphans > 0 OR unbalanced_hosts > 0")

    def concurrency_timeline(self) -> DataFrame:
        """After each start and paired finish: the running tasks of the log and of the host, and how long that lasts."""
        ordered = OrderedRows.by_range(
            self._hosted().drop("started_at"), LOG_KEY, EVENT_ORDER, self.split
        )
        ordered = ordered.running_total(CONCURRENCY_DELTA, "active").next_value(
            "next_time"
        )
        timeline = with_columns(
            ordered.running_total(CONCURRENCY_DELTA, "host_active", per=["host"]).rows,
            kind="if(is_finish, 'finish', 'start')",
            seconds_to_next=seconds_between("event_time", "next_time"),
        )
        return timeline.select(
            *LOG_KEY,
            "line_no",
            "event_time",
            "task_id",
            "host",
            "kind",
            "active",
            "host_active",
            "seconds_to_next",
        )

    def peaks(self) -> DataFrame:
        """The most tasks that ran at once, even if only within a second: ``host_peak`` beside ``log_peak``."""
        hosts = self._peak(HOST_KEY, "host_peak")
        return self._with_log_values(
            materialize(hosts) if self.split else hosts, self._peak(LOG_KEY, "log_peak")
        )

    def host_allocation(self) -> DataFrame:
        """For every host of a balanced log, the longest stretches in which it ran the same number of tasks."""
        changes = self._balanced_changes()
        hosts = changes.groupBy(*HOST_KEY).agg(
            *named(first="min(second)", last="max(second)")
        )
        ends = hosts.selectExpr(
            *HOST_KEY, "stack(2, first, 0L, last, 0L) AS (second, change)"
        )
        return self._stretches(changes, ends, HOST_KEY, "active")

    def idle_timeline(self) -> DataFrame:
        """For every balanced log, the longest stretches in which equally many of its peak's slots stood idle.

        Time counts from the log's first event of any kind, so waiting in the queue is idle time.
        """
        changes = self._balanced_changes().selectExpr(
            *LOG_KEY, "second", "-change AS change"
        )
        logs = (
            changes.groupBy(*LOG_KEY)
            .agg(*named(last="max(second)"))
            .join(self._peak(LOG_KEY, "peak"), LOG_KEY)
        )
        ends = logs.selectExpr(
            *LOG_KEY, "stack(2, 0L, peak, last, 0L) AS (second, change)"
        )
        return self._stretches(changes, ends, LOG_KEY, "idle")

    def _hosted(self) -> DataFrame:
        return self.paired.filter("host IS NOT NULL")

    def _peak(self, group: Sequence[str], name: str) -> DataFrame:
        order = [column for column in EVENT_ORDER if column not in group]
        return max_running_total(
            self._hosted(), group, order, CONCURRENCY_DELTA, name, self.split
        )

    def _with_log_values(self, rows: DataFrame, per_log: DataFrame) -> DataFrame:
        return (
            salted_join(rows, per_log, LOG_KEY)
            if self.split
            else rows.join(per_log, LOG_KEY)
        )

    def _balanced_changes(self) -> DataFrame:
        """The net ``change`` of each host's load in each ``second`` since the first event of its balanced log."""
        origins = self.events.groupBy(*LOG_KEY).agg(*named(origin="min(event_time)"))
        timed = self._with_log_values(
            self.paired, origins.join(self.unbalanced_logs(), LOG_KEY, "left_anti")
        )
        timed = with_columns(timed, second=seconds_between("origin", "event_time"))
        return materialize(
            timed.groupBy(*HOST_KEY, "second").agg(
                *named(change=f"sum({CONCURRENCY_DELTA})")
            )
        )

    def _stretches(
        self, changes: DataFrame, ends: DataFrame, group: Sequence[str], level: str
    ) -> DataFrame:
        """A stretch begins at the first of a group's two ends, and wherever the changes of a second do not cancel."""
        marked = with_columns(changes, is_end="false").unionByName(
            with_columns(ends, is_end="true")
        )
        steps = marked.groupBy(*group, "second").agg(
            *named(change="sum(change)", is_end="bool_or(is_end)")
        )
        ordered = OrderedRows.by_number(
            steps.filter("change != 0 OR is_end"), group, "second", self.split
        )
        bounded = (
            ordered.running_total("change", level)
            .next_value("until")
            .rows.filter("until IS NOT NULL")
        )
        return bounded.selectExpr(
            *group,
            "second AS offset_seconds",
            "until - second AS duration_seconds",
            level,
        )
