"""Resumable corpus pipelines: a rerun executes only the stages that are incomplete or stale.

Each stage writes a new table to the output folder and is then recorded in ``_stages.json`` with a
fingerprint of its inputs. Tables are never overwritten or deleted: one that is not listed in the file
is incomplete or superseded, and is never read again.
"""

import inspect
import json
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from redloom.plans.tables import table_path
from redloom.session import scratch_path, materialize_at
from redloom.sources.listing import compute_fingerprint, list_files
from redloom.sources.storage import resolve_location, resolve_input_root

log = logging.getLogger(__name__)

PROGRESS_FILE = "_stages.json"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class CompletedStage:
    """The output path and row counts of a completed stage.

    ``fingerprint`` identifies the stage's inputs, and ``stamp`` identifies its output files at the time of writing.
    """

    name: str
    path: str
    rows_in: int
    rows_out: int
    seconds: float
    fingerprint: str
    stamp: int | None


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    folder: str,
    output_folder: str,
    other_inputs: Mapping[str, object] | None = None,
) -> list[CompletedStage]:
    """Run named stages in order on the folder's ``documents`` table, each reading the previous stage's output.

    A stage is skipped if its output is intact and none of its inputs have changed: its input table, the
    source code of its function, and its entry in ``other_inputs``. That entry is any JSON value that
    identifies its other dependencies, such as a ``table_stamp``. Changes to code that the function calls
    are not detected, so a new version of the library requires a new output folder.
    """
    root = resolve_location(spark, output_folder)
    previous_by_fingerprint = {
        stage.fingerprint: stage
        for stage in list_completed_stages(spark, output_folder)
    }
    input_path = table_path(folder, "documents")
    completed = []
    input_stamp = table_stamp(spark, input_path)

    def save_progress() -> None:
        (root / PROGRESS_FILE).write_bytes(
            json.dumps(list(map(asdict, completed)), indent=2).encode()
        )

    for name, stage in stages:
        dependencies = (other_inputs or {}).get(name)
        fingerprint = compute_fingerprint(
            {
                "name": name,
                "code": inspect.getsource(stage),
                "input": input_stamp,
                "others": dependencies,
            }
        )
        cached = previous_by_fingerprint.get(fingerprint)
        if cached and cached.stamp == table_stamp(spark, cached.path):
            log.info("%s is up to date", name)
            completed.append(cached)
        else:
            start_time = time.monotonic()
            docs = spark.read.parquet(input_path)
            output_path = scratch_path(spark, name, root.uri)
            row_counts = (
                docs.count(),
                materialize_at(stage(spark, docs, folder), output_path).count(),
            )
            seconds = round(time.monotonic() - start_time, 1)
            log.info("%s turned %d rows into %d", name, *row_counts)
            completed.append(
                CompletedStage(
                    name,
                    output_path,
                    *row_counts,
                    seconds,
                    fingerprint,
                    table_stamp(spark, output_path)
                )
            )
            save_progress()
        input_path = completed[-1].path
        input_stamp = completed[-1].stamp
    save_progress()
    return completed


def list_completed_stages(
    spark: SparkSession, output_folder: str
) -> list[CompletedStage]:
    """Return the stages completed by the latest run in the output folder, in execution order."""
    progress_file = resolve_location(spark, output_folder) / PROGRESS_FILE
    return (
        [CompletedStage(**entry) for entry in json.loads(progress_file.read_bytes())]
        if progress_file.is_file()
        else []
    )


def table_stamp(spark: SparkSession, path: str) -> int | None:
    """Return a checksum that changes when a table's files are added, modified or removed, or None if it is missing."""
    try:
        root, patterns = resolve_input_root(spark, path)
    except FileNotFoundError:
        return None
    return list_files(spark, root, patterns).selectExpr("bit_xor(stamp)").first()[0]
