"""Read text logs into DataFrames of numbered lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from redloom.functions.expressions import with_columns, named
from redloom.functions.paths import strip_top_folder, top_folder
from redloom.session import materialize
from redloom.sources.storage import scan_tree, resolve_input_root


def read_lines(
    spark: SparkSession, path: str, patterns: Sequence[str] = ()
) -> DataFrame:
    """Read the text files under a path as one row per line: ``log_file``, 1-based ``line_no`` and ``line_text``.

    Large files are split across tasks as usual. Each task numbers its own lines, which are then
    offset by the line counts of the preceding splits to give line numbers within the file.
    ``line_text`` is null for lines that are not valid UTF-8.
    """
    root, patterns = resolve_input_root(spark, path, patterns)
    lines_df = materialize(
        scan_tree(spark, root, patterns, format="text", lineSep="\n").select(
            *named(
                file="_metadata.file_path",
                split="_metadata.file_block_start",
                serial="monotonically_increasing_id()",
                line_text="try_validate_utf8(value)",
            )
        )
    )
    splits_df = lines_df.groupBy("file", "split").agg(
        *named(lines="count(*)", first_serial="min(serial)")
    )
    preceding_lines_expr = "sum(lines) OVER (PARTITION BY file ORDER BY split) - lines"
    splits_df = with_columns(
        splits_df,
        log_file=root.relative_path("file"),
        shift=f"{preceding_lines_expr} - first_serial + 1",
    )
    return lines_df.join(splits_df, ["file", "split"]).selectExpr(
        "log_file", "serial + shift AS line_no", "line_text"
    )


def read_logs(
    spark: SparkSession,
    path: str,
    patterns: Sequence[str] = (),
    run_id: int | None = None,
) -> DataFrame:
    """Read text logs in the schema that the log operators expect: ``run_id``, ``log_file``, ``line_no``, ``line_text``.

    If ``run_id`` is given, ``path`` is that run's folder. Otherwise it contains one subfolder per run, named by run ID.
    """
    lines_df = read_lines(spark, path, patterns)
    if run_id is not None:
        return lines_df.selectExpr(f"bigint({int(run_id)}) AS run_id", "*")
    log_key_columns = named(
        run_id=f"bigint({top_folder('log_file')})",
        log_file=strip_top_folder("log_file"),
    )
    return lines_df.select(*log_key_columns, "line_no", "line_text")
