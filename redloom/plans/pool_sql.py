"""DuckDB reference SQL for the pool log queries, run against views of the standard tables."""

EVENTS = r"""
WITH found AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, log_file ORDER BY line_no) AS line_index,
        regexp_extract(line_text, '(?s)^\d{3} \(\d+\.(\d{1,18})\.\d+\) (\d\d/\d\d \d\d:\d\d:\d\d) (.*)$',
            ['task', 'time', 'message']) AS part
    FROM (SELECT DISTINCT * FROM pool_logs))
SELECT run_id, log_file, line_no, line_index, try_cast(part.task AS BIGINT) AS task_id,
    try_strptime('2024/' || part.time, '%Y/%m/%d %H:%M:%S') AS event_time,
    CASE WHEN regexp_matches(part.message, '^Job executing[^<]*<[^:]*:') THEN 'start'
        WHEN part.message LIKE 'Job terminated%' THEN 'finish' ELSE 'other' END AS kind,
    CASE WHEN kind = 'start' THEN regexp_extract(part.message, '<([^:]*):', 1) END AS host
FROM found WHERE event_time IS NOT NULL"""

EVENTS_FOLLOWING_YEARS = f"""
WITH stepped AS (
    SELECT *, month(event_time) - lag(month(event_time)) OVER (PARTITION BY run_id, log_file ORDER BY line_no) AS months
    FROM ({EVENTS})),
dated AS (
    SELECT *, 2024 + count(*) FILTER (months < -6) OVER so_far - count(*) FILTER (months > 6) OVER so_far AS own_year
    FROM stepped WINDOW so_far AS (PARTITION BY run_id, log_file ORDER BY line_no))
SELECT * EXCLUDE (months, own_year, moved) REPLACE (moved AS event_time)
FROM (SELECT *, try_cast(own_year || strftime(event_time, '-%m-%d %H:%M:%S') AS TIMESTAMP) AS moved FROM dated)
WHERE moved IS NOT NULL"""


def paired(events_sql: str) -> str:
    """Build SQL that as-of joins each start and finish event to the host and time of its task's latest start."""
    return f"""
    WITH events AS ({events_sql})
    SELECT e.* EXCLUDE (host), s.host, s.event_time AS started_at, if(e.kind = 'start', 1, -1) AS step
    FROM (FROM events WHERE kind != 'other') e ASOF LEFT JOIN (FROM events WHERE kind = 'start') s
        ON e.run_id = s.run_id AND e.log_file = s.log_file AND e.task_id = s.task_id AND e.line_no >= s.line_no"""


def task_intervals_sql(events_sql: str) -> str:
    """Build SQL that returns one task interval per finish event with a matching start."""
    return f"""
    SELECT run_id, log_file, line_no, task_id, host, started_at, event_time AS finished_at,
        date_diff('second', started_at, event_time) AS duration_seconds
    FROM ({paired(events_sql)}) WHERE kind = 'finish' AND host IS NOT NULL"""


_PAIRED = paired(EVENTS)

POOL_TASK_INTERVALS = task_intervals_sql(EVENTS)

TASK_INTERVALS_FOLLOWING_YEARS = task_intervals_sql(EVENTS_FOLLOWING_YEARS)

POOL_HOST_PERFORMANCE = f"""
SELECT run_id, log_file, host, count(*) AS tasks, min(duration_seconds) AS min_seconds,
    max(duration_seconds) AS max_seconds,
    (row_number() OVER (PARTITION BY run_id, log_file ORDER BY min_seconds, host))::INTEGER AS host_rank
FROM ({POOL_TASK_INTERVALS}) GROUP BY run_id, log_file, host"""

POOL_RUN_REPORT = f"""
SELECT run_id, process_name, user_name, algorithm, remark, min(event_time) FILTER (kind = 'start') AS started_at,
    max(event_time) FILTER (kind = 'finish') AS finished_at,
    date_diff('second', started_at, finished_at) AS duration_seconds
FROM runs LEFT JOIN (FROM ({EVENTS}) WHERE log_file = 'pool.log') USING (run_id) GROUP BY 1, 2, 3, 4, 5"""

POOL_INCOMPLETE_LOGS = f"""
SELECT run_id, log_file, count(*) FILTER (kind = 'start') AS starts, count(*) FILTER (kind = 'finish') AS finishes,
    count(*) FILTER (host IS NULL) AS orphans, count(DISTINCT host) FILTER (net != 0) AS unbalanced_hosts
FROM (SELECT *, sum(step) OVER (PARTITION BY run_id, log_file, host) AS net FROM ({_PAIRED}))
GROUP BY run_id, log_file HAVING orphans + unbalanced_hosts > 0"""

_ORDER = "ORDER BY event_time, task_id, host, step DESC, line_no"

POOL_CONCURRENCY_TIMELINE = f"""
SELECT run_id, log_file, line_no, event_time, task_id, host, kind, (sum(step) OVER in_log)::BIGINT AS active,
    (sum(step) OVER (PARTITION BY run_id, log_file, host {_ORDER}))::BIGINT AS host_active,
    date_diff('second', event_time, lead(event_time) OVER in_log) AS seconds_to_next
FROM ({_PAIRED}) WHERE host IS NOT NULL WINDOW in_log AS (PARTITION BY run_id, log_file {_ORDER})"""

POOL_PEAK_CONCURRENCY = f"""
SELECT run_id, log_file, host, greatest(max(host_active), 0) AS host_peak,
    greatest(max(max(active)) OVER (PARTITION BY run_id, log_file), 0) AS log_peak
FROM ({POOL_CONCURRENCY_TIMELINE}) GROUP BY run_id, log_file, host"""

_BALANCED_STEPS = f"""
SELECT run_id, log_file, host, date_diff('second', origin, event_time) AS moment, step
FROM ({_PAIRED}) ANTI JOIN ({POOL_INCOMPLETE_LOGS}) USING (run_id, log_file)
    JOIN (SELECT run_id, log_file, min(event_time) AS origin FROM ({EVENTS}) GROUP BY ALL) USING (run_id, log_file)"""


def constant_level_intervals_sql(deltas_sql: str, keys: str, name: str) -> str:
    """Build gaps-and-islands SQL that merges consecutive segments with the same running total into intervals."""
    return f"""
    WITH segments AS (
        SELECT {keys}, moment, sum(sum(step)) OVER in_order AS level, lead(moment) OVER in_order - moment AS seconds
        FROM ({deltas_sql}) GROUP BY {keys}, moment WINDOW in_order AS (PARTITION BY {keys} ORDER BY moment)),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY moment)
            - row_number() OVER (PARTITION BY {keys}, level ORDER BY moment) AS island
        FROM segments WHERE seconds IS NOT NULL)
    SELECT {keys}, min(moment) AS offset_seconds, sum(seconds)::BIGINT AS duration_seconds, level::BIGINT AS {name}
    FROM islands GROUP BY {keys}, level, island"""


POOL_HOST_ALLOCATION = constant_level_intervals_sql(
    _BALANCED_STEPS, "run_id, log_file, host", "active"
)

_IDLE_STEPS = f"""
WITH steps AS ({_BALANCED_STEPS})
SELECT run_id, log_file, moment, -step AS step FROM steps
UNION ALL
SELECT DISTINCT run_id, log_file, 0, log_peak FROM ({POOL_PEAK_CONCURRENCY}) SEMI JOIN steps USING (run_id, log_file)"""

POOL_IDLE_TIMELINE = constant_level_intervals_sql(
    _IDLE_STEPS, "run_id, log_file", "idle"
)
