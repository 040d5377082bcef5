"""Derive the status of estimation runs from their file listings, run records and logs.

A listing has ``run_id, folder, rel_path, size_bytes, modified_at, datasets`` and may contain duplicate rows.
An output has the same relative path as its input. Outputs prefixed with ``inprogress_`` are *in-progress*
files left by unfinished tasks (the ``leftover`` columns); all other outputs are *finished*.
"""

from pyspark.sql import DataFrame

from redloom.functions.expressions import with_columns, named, text, total
from redloom.functions.logs import LogPatterns
from redloom.functions.paths import file_name, parent_prefix
from redloom.operators import batch_logs
from redloom.operators.joins import size_aware_join
from redloom.operators.ordering import exact_median, has_large_group
from redloom.session import materialize

FILE_KEY_COLUMNS = ["run_id", "rel_path"]
IN_PROGRESS_PREFIX = "inprogress_"

IS_INPUT = "folder = 'input'"
IS_IN_PROGRESS = f"(folder = 'output' AND startswith({file_name('rel_path')}, {text(IN_PROGRESS_PREFIX)}))"
IS_FINISHED = f"(folder = 'output' AND NOT {IS_IN_PROGRESS})"

# A file's object count is the largest row count among its datasets outside the "meta" group.
OBJECT_COUNT = (
    "array_max(filter(datasets, d -> NOT startswith(d.dataset_name, 'meta/')).n_rows)"
)

# Columns of a run record that are populated only after the run finishes.
COMPLETION_METRIC_COLUMNS = [
    "started_at",
    "finished_at",
    "duration_us",
    "input_files",
    "output_files",
    "output_bytes",
    "objects",
]


def compute_dataset_row_counts(listing_df: DataFrame) -> DataFrame:
    """Return each file's ``n_rows`` (the row count of its largest dataset in any group) and its folder's total."""
    max_rows_expr = (
        "if(datasets IS NULL, NULL, coalesce(array_max(datasets.n_rows), 0))"
    )
    folder_keys = ["run_id", "folder"]
    files_df = (
        listing_df.dropna(subset=folder_keys)
        .select(*folder_keys, "rel_path", *named(n_rows=max_rows_expr))
        .distinct()
    )
    return size_aware_join(
        files_df,
        files_df.groupBy(*folder_keys).agg(*named(folder_rows=total("n_rows"))),
        folder_keys,
    )


def paths(listing_df: DataFrame) -> DataFrame:
    """Return one row per run and path, combining its input, finished output and in-progress output.

    A single aggregation deduplicates rows and matches outputs to inputs, avoiding a join.
    """
    unprefixed_path = f"concat({parent_prefix('rel_path')}, substring({file_name('rel_path')}, {len(IN_PROGRESS_PREFIX) + 1}))"
    files_df = with_columns(
        listing_df.filter("folder IN ('input', 'output')"),
        rel_path=f"if({IS_IN_PROGRESS}, {unprefixed_path}, rel_path)",
        is_input=IS_INPUT,
        is_output=IS_FINISHED,
        is_leftover=IS_IN_PROGRESS,
        objects=OBJECT_COUNT,
    )
    return files_df.groupBy(*FILE_KEY_COLUMNS).agg(
        *named(
            has_input="bool_or(is_input)",
            has_output="bool_or(is_output)",
            has_leftover="bool_or(is_leftover)",
            input_objects="max(if(is_input, objects, NULL))",
            output_objects="max(if(is_output, objects, NULL))",
            size_bytes="max(if(is_output, size_bytes, NULL))",
            leftover_bytes="max(if(is_leftover, size_bytes, NULL))",
            has_density="bool_or(is_output AND exists(datasets, d -> startswith(d.dataset_name, 'data/')) IS TRUE)",
        )
    )


def compute_progress(listing_df: DataFrame) -> DataFrame:
    """Return each run's file counts, fraction of inputs with an output, and output size."""
    all_runs_df = paths(listing_df).unionByName(
        listing_df.select("run_id").distinct(), allowMissingColumns=True
    )
    counts_df = all_runs_df.groupBy("run_id").agg(
        *named(
            input_files="count_if(has_input)",
            output_files="count_if(has_output)",
            leftovers="count_if(has_leftover)",
            inputs_done="count_if(has_input AND has_output)",
            output_bytes=f"{total('size_bytes')} + {total('leftover_bytes')}",
            objects=total("output_objects"),
        )
    )
    return with_columns(counts_df, share_done="try_divide(inputs_done, input_files)")


def aggregate_hourly_output(listing_df: DataFrame) -> DataFrame:
    """Aggregate file, byte and object counts of finished outputs by run and clock hour. Supports streaming input."""
    hour_start = "CAST(to_date(modified_at) AS timestamp_ntz) + make_dt_interval(0, hour(modified_at))"
    derived_exprs = named(hour_start=hour_start, objects=OBJECT_COUNT)
    outputs_df = listing_df.filter(IS_FINISHED).select(
        *FILE_KEY_COLUMNS, "size_bytes", *derived_exprs
    )
    agg_exprs = named(
        n_files="count(*)", output_bytes=total("size_bytes"), objects=total("objects")
    )
    return (
        outputs_df.dropDuplicates(FILE_KEY_COLUMNS)
        .groupBy("run_id", "hour_start")
        .agg(*agg_exprs)
    )


def find_pending_inputs(listing_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the inputs a new submission would score: those without output if its arguments are unchanged, otherwise all."""
    resumable_df = runs_df.filter("arguments = old_arguments").selectExpr(
        "run_id", "true AS resumes"
    )
    inputs_df = (
        paths(listing_df)
        .filter("has_input")
        .select(*FILE_KEY_COLUMNS, "has_output", "has_leftover")
    )
    pending_df = size_aware_join(inputs_df, resumable_df, ["run_id"], "left").filter(
        "resumes IS NULL OR NOT has_output"
    )
    return pending_df.selectExpr(
        *FILE_KEY_COLUMNS,
        "if(resumes, 'no_output', 'new_execution') AS reason",
        "has_leftover",
    )


def validate_outputs(listing_df: DataFrame) -> DataFrame:
    """Return a ``verdict`` for each path with an input or finished output: 'ok' or the first failed check."""
    verdict_expr = """CASE
        WHEN NOT has_output THEN 'no_output'
        WHEN NOT has_input THEN 'no_input'
        WHEN input_objects IS NULL OR output_objects IS NULL THEN 'unreadable'
        WHEN NOT has_density THEN 'no_density'
        WHEN input_objects != output_objects THEN 'count_mismatch'
        ELSE 'ok' END"""
    pairs_df = paths(listing_df).filter("has_input OR has_output")
    return pairs_df.select(
        *FILE_KEY_COLUMNS,
        "input_objects",
        "output_objects",
        *named(verdict=verdict_expr),
    )


def find_size_outliers(listing_df: DataFrame, factor: int = 2) -> DataFrame:
    """Return finished outputs whose bytes per input object differ from the run's median by more than a factor of ``factor``."""
    sizes_df = paths(listing_df).filter("size_bytes IS NOT NULL AND input_objects > 0")
    sizes_df = materialize(
        sizes_df.selectExpr(
            *FILE_KEY_COLUMNS,
            "size_bytes",
            "size_bytes / input_objects AS bytes_per_object",
        )
    )
    split = has_large_group(sizes_df, ["run_id"])
    medians_df = exact_median(
        sizes_df, ["run_id"], "bytes_per_object", "run_median", split
    )
    joined_df = (
        size_aware_join(sizes_df, medians_df, ["run_id"])
        if split
        else sizes_df.join(medians_df, "run_id")
    )
    return joined_df.filter(
        f"bytes_per_object < run_median / {factor} OR bytes_per_object > run_median * {factor}"
    )


def compute_batch_statistics(
    runs_df: DataFrame,
    logs_df: DataFrame,
    listing_df: DataFrame,
    patterns: LogPatterns = LogPatterns(),
) -> DataFrame:
    """Return the ``status`` of each recorded run's latest submission, with timing and output metrics if it finished."""
    latest_df = batch_logs.submissions(logs_df, patterns).filter("is_latest")
    joined_df = (
        runs_df.select("run_id")
        .join(latest_df, "run_id", "left")
        .join(compute_progress(listing_df), "run_id", "left")
    )
    completion_exprs = {
        name: f"if(status = 'finished', {name}, NULL)"
        for name in COMPLETION_METRIC_COLUMNS
    }
    return joined_df.fillna(0).select(
        "run_id",
        "log_file",
        *named(status="coalesce(status, 'no_log')", **completion_exprs),
    )


def compute_throughput(
    runs_df: DataFrame,
    logs_df: DataFrame,
    listing_df: DataFrame,
    patterns: LogPatterns = LogPatterns(),
) -> DataFrame:
    """Return each algorithm's throughput in objects per second per slot, over successful tasks with a known input size."""
    inputs_df = (
        listing_df.filter(IS_INPUT)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(*named(objects=f"max({OBJECT_COUNT})"))
    )
    tasks_df = batch_logs.successful_tasks(logs_df, patterns)
    per_file = tasks_df.groupBy(*FILE_KEY_COLUMNS).agg(
        *named(tasks="count(*)", busy_us="sum(duration_us)")
    )
    per_run = per_file.join(
        inputs_df.filter("objects IS NOT NULL"), FILE_KEY_COLUMNS
    ).groupBy("run_id")
    per_run = per_run.agg(
        *named(
            tasks="sum(tasks)",
            objects="sum(tasks * objects)",
            busy_us="sum(double(busy_us))",
        )
    )
    per_algorithm = per_run.join(
        runs_df.select("run_id", "algorithm"), "run_id"
    ).groupBy("algorithm")
    agg_exprs = named(
        n_runs="count(*)",
        tasks="sum(tasks)",
        objects="sum(objects)",
        task_seconds="sum(busy_us) / 1e6",
    )
    return with_columns(
        per_algorithm.agg(*agg_exprs), objects_per_second="objects / task_seconds"
    )
