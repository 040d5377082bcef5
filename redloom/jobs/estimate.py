"""Resumable batch scoring of a dataset, producing one ensemble per input file.

Each output records the fingerprint of the job arguments and the stamp of its input file, and is
only renamed to its final path once complete. The output folder therefore acts as the checkpoint:
an input is done if its output has the current fingerprint, the current stamp and the same row count.
Otherwise, its output is overwritten.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from redloom.catalog import IN_ORDER_COLUMN, Catalog
from redloom.estimators.base import RedshiftModel
from redloom.estimators.settings import ID_COLUMNS
from redloom.functions.expressions import named
from redloom.operators.preprocess import ROW_KEY
from redloom.sources import sink
from redloom.sources.ensembles import DENSITIES_PER_TASK
from redloom.sources.listing import compute_fingerprint, output_files
from redloom.sources.storage import resolve_location

log = logging.getLogger(__name__)

ARGUMENTS_FILE = "_arguments.json"

# Lower bound on the partition size when a small dataset is distributed evenly across the cores.
MIN_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class EstimationResult:
    """Summary of one attempt. Attempt numbers start at 1 and reset when the arguments change.

    ``files_stale`` counts outputs from earlier attempts that no longer match any input file.
    """

    attempt: int
    files_scored: int
    files_skipped: int
    files_stale: int
    objects: int
    schema: StructType


def estimate_catalog(
    catalog: Catalog,
    model: RedshiftModel,
    output_folder: str,
    keep: Sequence[str] = ID_COLUMNS,
    output_format: str | None = None,
    rows_per_task: int = DENSITIES_PER_TASK,
) -> EstimationResult:
    """Score each input file, regardless of size, and write one output file at the same relative path.

    The output format defaults to the input format; if it differs, its extension is appended to the path.
    Outputs contain one entry per input row in input order, the ``keep`` columns that exist, and the grid.
    Parquet outputs also include the row key. If the folder was last used with the same arguments and
    input, completed files are skipped without reading their inputs; otherwise all outputs are overwritten.

    Rows are scored in the task that writes them, so any shuffle only moves narrow input rows,
    and densities are written directly from the scorer without passing through the JVM.
    """
    output_format = output_format or catalog.file_format
    _validate_input(catalog, model, output_folder, output_format)
    spark = catalog.rows.sparkSession
    passthrough_columns = model.settings.find_all(catalog.rows.schema, keep)
    arguments = {
        "algorithm": model.algorithm,
        "settings": asdict(model.settings),
        "model": model.fingerprint(),
        "input": catalog.root,
        "patterns": catalog.patterns,
        "keep": list(passthrough_columns),
        "output_format": output_format,
    }
    is_rerun = (resolve_location(spark, output_folder) / ARGUMENTS_FILE).is_file()
    fingerprint, attempt = _begin_attempt(spark, output_folder, arguments)
    pending = catalog
    if attempt > 1:
        outputs_df = output_files(spark, output_folder).filter(
            f"fingerprint = '{fingerprint}'"
        )
        pending = catalog.without(
            catalog.files.join(
                outputs_df, ["source_file", "n_rows", "stamp"], "left_semi"
            )
        )

    columns = {
        name: name for name in ROW_KEY if output_format == "parquet"
    } | passthrough_columns
    schema = StructType(
        [
            *catalog.rows.select(*named(**columns)).schema,
            *StructType.fromDDL(model.results),
        ]
    )
    suffix = "" if output_format == catalog.file_format else f".{output_format}"
    properties = model.file_properties() | {
        "fingerprint": fingerprint,
        "attempt": str(attempt),
    }
    properties |= {"suffix": suffix} if suffix else {}
    scoring = model.scoring(catalog.rows.schema)
    n_objects = 0

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            batch.select(list(columns)).columns + scoring.columns(batch).flatten(),
            schema.names,
        )

    if n_pending := pending.extent.n_files:
        rows_per_core = max(
            pending.extent.n_rows // spark.sparkContext.defaultParallelism,
            MIN_ROWS_PER_TASK,
        )
        # Repartition a file that exceeds the per-core row count, even if a single task reads it.
        has_large_file = rows_per_core < min(rows_per_task, pending.extent.largest_file)
        input_df = (
            pending.rows.drop(IN_ORDER_COLUMN)
            if has_large_file or model.joins_tables
            else pending.rows
        )
        input_df = sink.add_input_stamp(model.looked_up(input_df), pending)
        partitioned_df = sink.partition_by_input_file(
            input_df, pending, min(rows_per_task, rows_per_core)
        )
        df = sink.select_data_columns(
            partitioned_df, *named(**columns, **scoring.inputs)
        )
        encoder = sink.ENSEMBLE_ENCODERS[output_format]
        n_objects = sink.write_files(
            df,
            output_folder,
            encoder,
            lambda path: path + suffix,
            properties,
            score_batch,
        ).rows

    n_skipped = catalog.extent.n_files - n_pending
    log.info(
        "Attempt %d scored %d objects in %d files and skipped %d files",
        attempt,
        n_objects,
        n_pending,
        n_skipped,
    )
    if n_stale := (
        output_files(spark, output_folder).count() - catalog.extent.n_files
        if is_rerun
        else 0
    ):
        log.warning(
            "%s also holds %d files that belong to no present input",
            output_folder,
            n_stale,
        )
    return EstimationResult(attempt, n_pending, n_skipped, n_stale, n_objects, schema)


def _validate_input(
    catalog: Catalog, model: RedshiftModel, output_folder: str, output_format: str
) -> None:
    if output_format not in sink.ENSEMBLE_ENCODERS:
        raise ValueError(f"Unknown output format {output_format!r}")
    sink.check_output_not_input_folder(catalog, output_folder)
    for layout in catalog.layouts:
        if layout.n_rows:
            model.settings.photometry(layout.schema, layout.example)


def _begin_attempt(
    spark: SparkSession, output_folder: str, arguments: dict
) -> tuple[str, int]:
    """Compare the arguments with the saved ones, save them, and return their fingerprint and the attempt number."""
    fingerprint = compute_fingerprint(arguments)
    arguments_file = resolve_location(spark, output_folder) / ARGUMENTS_FILE
    previous = (
        json.loads(arguments_file.read_bytes()) if arguments_file.is_file() else {}
    )
    attempt = (
        previous["attempt"] + 1 if previous.get("fingerprint") == fingerprint else 1
    )
    if previous and attempt == 1:
        log.warning(
            "The arguments differ from those saved in %s, so all outputs are replaced",
            output_folder,
        )
    record = {"fingerprint": fingerprint, "attempt": attempt, "arguments": arguments}
    arguments_file.write_bytes(json.dumps(record, indent=2).encode())
    return fingerprint, attempt
