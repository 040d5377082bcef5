"""DuckDB SQL definitions of the run and batch log queries, written against views of the standard tables."""

FILES = r"""
SELECT *, folder = 'output' AND regexp_matches(rel_path, '(^|/)inprogress_[^/]*$') AS leftover,
    folder = 'output' AND NOT leftover AS finished,
    list_max([d.n_rows FOR d IN datasets IF d.dataset_name NOT LIKE 'meta/%']) AS objects
FROM (SELECT DISTINCT * FROM run_files)"""

INPUTS = f"SELECT * FROM ({FILES}) WHERE folder = 'input'"
OUTPUTS = f"SELECT * FROM ({FILES}) WHERE finished"

_LINES = r"SELECT DISTINCT *, regexp_full_match(log_file, 'slurm-\d{1,18}\.out') AS is_main FROM run_logs"

PARSE_STAGE_EVENTS = rf"""
WITH found AS (
    SELECT *, regexp_extract(line_text, '(?s)(\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d)(?:\.(\d+))?: (Starting|Finished): (.*)',
        ['second', 'fraction', 'word', 'description']) AS part
    FROM ({_LINES})),
events AS (
    SELECT *, part.description AS description,
        try_strptime(part.second, '%Y-%m-%d %H:%M:%S')
            + to_microseconds(rpad(left(part.fraction, 6), 6, '0')::BIGINT) AS event_time,
        is_main AND regexp_full_match(part.description, '(?s)estimate .* id=\d{{1,18}}') AS is_task
    FROM found WHERE part.second NOT LIKE '0000%')
SELECT run_id, log_file, line_no, event_time, if(part.word = 'Starting', 'start', 'finish') AS kind, description,
    CASE WHEN is_task THEN regexp_extract(description, '\d+$')::BIGINT END AS task_id,
    CASE WHEN is_task THEN regexp_extract(description, '(?s)estimate (.*) id=', 1) END AS rel_path
FROM events WHERE event_time IS NOT NULL"""

TASK_EVENTS = f"SELECT * FROM ({PARSE_STAGE_EVENTS}) WHERE task_id IS NOT NULL"

FAILURES = rf"""
SELECT run_id, log_file, part.ret::INTEGER AS exit_code, part.signal::INTEGER AS signal_no,
    part.id::BIGINT AS task_id, part.host AS host
FROM (
    SELECT *, regexp_extract(line_text,
        '^Error: task failed: ret=(\d{{1,9}}), signal=(\d{{1,9}}), id=(\d{{1,18}}), host=([^,]+), slot=\d+\.$',
        ['ret', 'signal', 'id', 'host']) AS part
    FROM ({_LINES}) WHERE is_main)
WHERE part.host != ''"""

COUNT_DATASET_ROWS = f"""
SELECT *, coalesce(sum(n_rows) OVER (PARTITION BY run_id, folder), 0)::BIGINT AS folder_rows
FROM (
    SELECT run_id, folder, rel_path,
        CASE WHEN datasets IS NOT NULL THEN coalesce(list_max([d.n_rows FOR d IN datasets]), 0) END AS n_rows
    FROM ({FILES}))"""

RUN_PROGRESS = f"""
SELECT run_id, count(*) FILTER (folder = 'input') AS input_files, count(*) FILTER (finished) AS output_files,
    count(*) FILTER (leftover) AS leftovers, count(*) FILTER (folder = 'input' AND done) AS inputs_done,
    inputs_done / nullif(input_files, 0) AS share_done,
    coalesce(sum(size_bytes) FILTER (folder = 'output'), 0)::BIGINT AS output_bytes
FROM ({FILES}) LEFT JOIN (SELECT run_id, rel_path, true AS done FROM ({OUTPUTS})) USING (run_id, rel_path)
GROUP BY run_id"""

PENDING_INPUTS = rf"""
WITH inputs AS (
    SELECT run_id, rel_path, arguments IS NOT NULL AND arguments IS NOT DISTINCT FROM old_arguments AS resumes,
        regexp_replace(rel_path, '([^/]*)$', 'inprogress_\1') AS draft
    FROM ({INPUTS}) LEFT JOIN runs USING (run_id))
SELECT run_id, rel_path, if(resumes, 'no_output', 'new_execution') AS reason,
    EXISTS (FROM run_files f WHERE f.run_id = i.run_id AND f.folder = 'output' AND f.rel_path = i.draft) AS has_leftover
FROM inputs i
WHERE NOT resumes OR NOT EXISTS (FROM ({OUTPUTS}) o WHERE o.run_id = i.run_id AND o.rel_path = i.rel_path)"""

VALIDATE_RUN_OUTPUTS = f"""
SELECT run_id, rel_path, i.objects AS input_objects, o.objects AS output_objects,
    CASE WHEN o.folder IS NULL THEN 'no_output' WHEN i.folder IS NULL THEN 'no_input'
        WHEN i.objects IS NULL OR o.objects IS NULL THEN 'unreadable'
        WHEN len([d FOR d IN o.datasets IF d.dataset_name LIKE 'data/%']) = 0 THEN 'no_density'
        WHEN i.objects != o.objects THEN 'count_mismatch' ELSE 'ok' END AS verdict
FROM ({INPUTS}) i FULL JOIN ({OUTPUTS}) o USING (run_id, rel_path)"""

ABNORMAL_OUTPUT_SIZES = f"""
SELECT *, median(bytes_per_object) OVER (PARTITION BY run_id) AS run_median
FROM (
    SELECT run_id, rel_path, o.size_bytes, o.size_bytes / i.objects AS bytes_per_object
    FROM ({OUTPUTS}) o JOIN ({INPUTS}) i USING (run_id, rel_path) WHERE o.size_bytes IS NOT NULL AND i.objects > 0)
QUALIFY bytes_per_object < run_median / 2 OR bytes_per_object > run_median * 2"""

TASK_TIME_PROFILE = f"""
WITH events AS ({TASK_EVENTS})
SELECT f.run_id, f.log_file, f.line_no, f.task_id, f.rel_path, s.event_time AS started_at, f.event_time AS finished_at,
    epoch_us(f.event_time) - epoch_us(s.event_time) AS duration_us
FROM (FROM events WHERE kind = 'finish') f ASOF JOIN (FROM events WHERE kind = 'start') s
    ON f.run_id = s.run_id AND f.log_file = s.log_file AND f.task_id = s.task_id AND f.line_no > s.line_no"""

SUM_EXECUTION_TIME = f"""
WITH events AS ({PARSE_STAGE_EVENTS}),
firsts AS (FROM events WHERE kind = 'start' QUALIFY line_no = min(line_no) OVER (PARTITION BY run_id, log_file)),
spans AS (
    SELECT s.run_id, s.log_file, s.description, s.event_time AS started_at,
        coalesce(arg_max(f.event_time, f.line_no), s.event_time) AS finished_at
    FROM firsts s LEFT JOIN events f ON f.run_id = s.run_id AND f.log_file = s.log_file
        AND f.description = s.description AND f.kind = 'finish' AND f.line_no > s.line_no
    GROUP BY 1, 2, 3, 4)
SELECT *, epoch_us(finished_at) - epoch_us(started_at) AS duration_us, (sum(duration_us) OVER ())::BIGINT AS total_us
FROM spans"""

MAIN_LOG_STATUS = rf"""
SELECT run_id, log_file, regexp_extract(log_file, '\d+')::BIGINT AS job_number,
    row_number() OVER (PARTITION BY run_id ORDER BY job_number DESC, log_file) = 1 AS is_latest,
    count(*) FILTER (kind = 'start') AS starts, count(*) FILTER (kind = 'finish') AS finishes,
    min(event_time) FILTER (kind = 'start') AS started_at, max(event_time) FILTER (kind = 'finish') AS finished_at,
    epoch_us(finished_at) - epoch_us(started_at) AS duration_us,
    CASE WHEN starts = 0 THEN 'failed' WHEN finishes = 0 THEN 'running' ELSE 'finished' END AS status
FROM (SELECT DISTINCT run_id, log_file FROM ({_LINES}) WHERE is_main) LEFT JOIN ({TASK_EVENTS}) USING (run_id, log_file)
GROUP BY run_id, log_file"""

RUN_REPORT = f"""
WITH latest AS (FROM ({MAIN_LOG_STATUS}) WHERE is_latest),
figures AS (
    SELECT run_id, started_at, finished_at, duration_us, coalesce(input_files, 0) AS input_files,
        coalesce(output_files, 0) AS output_files, coalesce(output_bytes, 0) AS output_bytes,
        coalesce(objects, 0)::BIGINT AS objects
    FROM latest LEFT JOIN ({RUN_PROGRESS}) USING (run_id)
        LEFT JOIN (SELECT run_id, sum(objects) AS objects FROM ({OUTPUTS}) GROUP BY 1) USING (run_id)
    WHERE status = 'finished')
SELECT run_id, process_name, user_name, algorithm, remark, log_file, coalesce(status, 'no_log') AS status,
    figures.* EXCLUDE (run_id)
FROM runs LEFT JOIN latest USING (run_id) LEFT JOIN figures USING (run_id)"""

FILE_ATTEMPTS = f"""
WITH events AS ({TASK_EVENTS}),
attempts AS (
    SELECT run_id, log_file, rel_path,
        (run_id, log_file, task_id) IN (SELECT (run_id, log_file, task_id) FROM ({FAILURES})) AS failed,
        (run_id, log_file, task_id) IN (SELECT (run_id, log_file, task_id) FROM events WHERE kind = 'finish') AS done
    FROM events WHERE kind = 'start' QUALIFY line_no = min(line_no) OVER (PARTITION BY run_id, log_file, task_id))
SELECT run_id, rel_path, count(*) AS attempts, count(*) FILTER (failed) AS failures,
    count(DISTINCT log_file) AS submissions, bool_or(done) AS finished, max(failed_in_log) >= 4 AS gave_up
FROM (SELECT *, count(*) FILTER (failed) OVER (PARTITION BY run_id, log_file, rel_path) AS failed_in_log FROM attempts)
GROUP BY run_id, rel_path"""

TASK_FAILURES_BY_HOST = f"""
SELECT host, exit_code, signal_no, count(*) AS failures, count(DISTINCT run_id) AS n_runs,
    (sum(count(*)) OVER (PARTITION BY host))::BIGINT AS host_failures
FROM ({FAILURES}) GROUP BY host, exit_code, signal_no"""

_SUCCESSES = f"""
FROM (FROM ({TASK_TIME_PROFILE}) QUALIFY line_no = min(line_no) OVER (PARTITION BY run_id, log_file, task_id))
WHERE duration_us > 0"""

BATCH_SLOT_USAGE = f"""
WITH tasks AS ({_SUCCESSES}),
edges AS (SELECT run_id, log_file, unnest([started_at, finished_at]) AS moment, unnest([1, -1]) AS step FROM tasks),
levels AS (SELECT *, sum(step) OVER (PARTITION BY run_id, log_file ORDER BY moment) AS level FROM edges)
SELECT run_id, log_file, count(*) AS tasks, sum(duration_us)::BIGINT AS busy_us,
    epoch_us(max(finished_at)) - epoch_us(min(started_at)) AS span_us, peak, busy_us / (peak * span_us) AS utilisation
FROM tasks JOIN (SELECT run_id, log_file, max(level)::BIGINT AS peak FROM levels GROUP BY ALL) USING (run_id, log_file)
GROUP BY run_id, log_file, peak"""

ALGORITHM_THROUGHPUT = f"""
SELECT algorithm, count(DISTINCT run_id) AS n_runs, count(*) AS tasks, sum(objects)::BIGINT AS objects,
    sum(duration_us) / 1e6 AS task_seconds, sum(objects) / task_seconds AS objects_per_second
FROM ({_SUCCESSES}) JOIN ({INPUTS}) USING (run_id, rel_path) JOIN runs USING (run_id)
WHERE objects IS NOT NULL GROUP BY algorithm"""

LOGS_WITH_PROBLEMS = f"""
SELECT run_id, log_file, count(*) AS problem_lines, min(line_no) AS first_line_no
FROM ({_LINES})
WHERE regexp_matches(translate(line_text, 'ABCEKMNORTWY', 'abcekmnortwy'), 'error|warn|traceback|oom|memory')
GROUP BY ALL"""

DISTINCT_ERROR_LINES = """
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY line_text) AS sort_no, line_text
FROM (SELECT DISTINCT run_id, line_text FROM run_logs WHERE log_file LIKE '%.err' AND line_text IS NOT NULL)"""

TASK_STATES_BY_PATTERNS = rf"""
WITH mentions AS (
    SELECT * FROM (
        SELECT run_id, log_file, line_no, kind, event_time, regexp_extract(description,
            '(?s)^run estimate input/(.*) output/.* id=(\d{{1,18}})$', ['name', 'id']) AS part
        FROM ({PARSE_STAGE_EVENTS})
        UNION ALL
        SELECT run_id, log_file, line_no, 'failure', NULL, regexp_extract(line_text,
            '^([^:]+): OOM handler ended task (\d{{1,18}})$', ['name', 'id'])
        FROM ({_LINES}))
    WHERE part.id != '' AND regexp_full_match(log_file, '(?s)log/.*\.err')),
remaining AS (
    SELECT *, part.id::BIGINT AS task_id, count(*) FILTER (kind = 'start') OVER task AS starts
    FROM mentions WINDOW task AS (PARTITION BY run_id, log_file, part.id::BIGINT)
    QUALIFY coalesce(line_no >= max(line_no) FILTER (kind = 'start') OVER task, true))
SELECT run_id, log_file, task_id, starts, max(part.name) FILTER (kind = 'start') AS rel_path,
    max(event_time) FILTER (kind = 'start') AS started_at,
    arg_max(event_time, line_no) FILTER (kind = 'finish') AS finished_at,
    epoch_us(finished_at) - epoch_us(started_at) AS duration_us,
    arg_max(part.name, line_no) FILTER (kind = 'failure') AS host,
    CASE WHEN finished_at IS NOT NULL THEN 'finished' WHEN host IS NOT NULL THEN 'failed' ELSE 'running' END AS state
FROM remaining GROUP BY run_id, log_file, task_id, starts"""
