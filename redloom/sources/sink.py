"""File sink that writes each row to the output path given in its control columns.

Outputs mirror the folder tree of their inputs, which Spark's built-in writers cannot do because they
generate the file names. Instead, rows are partitioned by output file and each task streams its own files.
A file is renamed into place only once it is complete, and its name is the same in every attempt, so a
lost executor or a restarted job leaves neither partial files nor duplicate rows.

A file that is too large for one task is computed in row ranges, which are staged in the shared
folder. A final step merges them into a single file, so the output layout does not depend on size.

Rows carry the following control columns alongside the data. Only ``_path`` is required:

* ``_path``: the file's path relative to the output folder.
* ``_part``: a part number that splits the rows of one path into several files.
* ``_range``: a range number that splits the rows of one file across several tasks, or ``WHOLE``.
* ``_keep``: false for a placeholder row that only ensures its file is created.
* ``_omit``: a JSON array of the column names to exclude from this file.
* ``_grid``: a value that identifies the redshift grid to store with the file.
* ``_stamp``: the stamp of the input file that this file is derived from.
"""

import csv
import io
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from redloom.batches import iter_key_ranges
from redloom.catalog import (
    METADATA_COLUMNS,
    FILE_ROWS_COLUMN,
    IN_ORDER_COLUMN,
    LAYOUT_COLUMN,
    POSITION_COLUMN,
    Catalog,
)
from redloom.functions.expressions import with_columns, named, text, total
from redloom.operators.pieces import assign_file_splits
from redloom.schemas import find_field
from redloom.session import shared_folder
from redloom.sources import hdf5
from redloom.sources.spool import Spool, spooled, write_spool_file
from redloom.sources.storage import Location, resolve_location

PATH, PART, RANGE, KEEP, OMIT, GRID, STAMP = CONTROL = (
    "_path",
    "_part",
    "_range",
    "_keep",
    "_omit",
    "_grid",
    "_stamp",
)
WHOLE = -1
ROW_GROUP_BYTES = 64 * 2**20
# Cap the batch size passed to a transform, since transforms such as scoring can make rows much wider.
ROWS_PER_TRANSFORM = 1_536

Encoder = Callable[[BinaryIO, Iterable[pa.RecordBatch], Mapping[str, str]], None]
# Builds a file's relative path from ``_path`` and, if present, ``_part``.
FileNamer = Callable[..., str]

# Schema of the commit message that a task emits for each complete file, or for each range staged in a spool file.
_RECEIPT = pa.schema(
    {
        "path": "string",
        "n_rows": "int64",
        "range": "int64",
        "spool": "string",
        "properties": "string",
    }
)


@dataclass(frozen=True)
class ColumnarEncoder:
    """An encoder that writes one column at a time and therefore needs its rows as a re-readable ``Spool``."""

    encode: Encoder

    def __call__(
        self, stream: BinaryIO, rows: Spool, properties: Mapping[str, str]
    ) -> None:
        self.encode(stream, rows, properties)


@dataclass(frozen=True)
class WriteResult:
    """The file count, row count and schema of a completed write."""

    files: int
    rows: int
    schema: StructType


def write_parquet(
    stream: BinaryIO, batches: Iterable[pa.RecordBatch], properties: Mapping[str, str]
) -> None:
    """Write Parquet in row groups of bounded size, storing the properties in the footer."""
    batches = iter(batches)
    pending = [next(batches)]
    schema = pending[0].schema
    string_columns = [field.name for field in schema if pa.types.is_string(field.type)]
    scalar_columns = [
        field.name for field in schema if not pa.types.is_nested(field.type)
    ]
    with pq.ParquetWriter(
        stream,
        schema,
        use_dictionary=string_columns,
        write_statistics=scalar_columns,
        store_schema=False,
    ) as writer:
        for batch in batches:
            if (
                sum(pending_batch.nbytes for pending_batch in pending)
                >= ROW_GROUP_BYTES
            ):
                writer.write_table(pa.Table.from_batches(pending))
                pending = []
            pending.append(batch)
        writer.write_table(pa.Table.from_batches(pending))
        writer.add_key_value_metadata({"redloom": json.dumps(dict(properties))})


def write_csv(
    stream: BinaryIO, batches: Iterable[pa.RecordBatch], properties: Mapping[str, str]
) -> None:
    """Write CSV with a header. Arrays are flattened to one column per element, named by index; properties are ignored."""
    for row_index, row in enumerate(
        row for batch in batches for row in batch.to_pylist()
    ):
        flat_row = {}
        for name, value in row.items():
            flat_row |= (
                dict(enumerate(value)) if isinstance(value, list) else {name: value}
            )
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows(
            [flat_row.values()] if row_index else [flat_row, flat_row.values()]
        )
        stream.write(buffer.getvalue().encode())


TABLE_ENCODERS: dict[str, Encoder] = {
    "parquet": write_parquet,
    "hdf5": ColumnarEncoder(hdf5.write_table),
}
ENSEMBLE_ENCODERS: dict[str, Encoder] = {
    "parquet": write_parquet,
    "hdf5": ColumnarEncoder(hdf5.write_ensemble),
}


def check_output_not_input_folder(catalog: Catalog, folder: str) -> None:
    """Raise if the output folder is the input folder, where outputs would overwrite inputs of the same name."""
    if resolve_location(catalog.rows.sparkSession, folder).uri == catalog.root:
        raise ValueError(f"The output folder {folder} is the folder of the input")


def partition_by_input_file(
    rows: DataFrame, catalog: Catalog, rows_per_task: int
) -> DataFrame:
    """Partition and sort a catalog's rows to produce one output per input file, including empty files.

    To avoid task skew, files with more than ``rows_per_task`` rows are split by rank into evenly sized ranges.
    """
    rows = with_columns(rows, **{PATH: "source_file"})
    if catalog.extent.largest_file > rows_per_task:
        if not catalog.is_scanned:
            large_files_df = catalog.files.where(f"n_rows > {rows_per_task}")
            rows = catalog.attach(
                rows,
                large_files_df.selectExpr(
                    "source_file", f"n_rows AS {FILE_ROWS_COLUMN}"
                ),
            )
        rows = assign_file_splits(rows, catalog, rows_per_task, RANGE)
        rows = with_columns(
            rows,
            **{RANGE: f"if({FILE_ROWS_COLUMN} > {rows_per_task}, {RANGE}, {WHOLE})"},
        )
    partitioned_df = partition_and_sort_catalog(rows, catalog.tasks(rows_per_task))
    if not catalog.extent.n_empty:
        return partitioned_df
    control_exprs = {
        name: value
        for name, value in [(RANGE, f"{WHOLE}L"), (STAMP, "stamp")]
        if name in rows.columns
    }
    placeholders_df = catalog.files.where("n_rows = 0").select(
        *named(**{PATH: "source_file", KEEP: "false"}, **control_exprs)
    )
    return partitioned_df.unionByName(placeholders_df, allowMissingColumns=True).fillna(
        {KEEP: True}
    )


def add_input_stamp(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the input file's stamp, which each output records so that later jobs can detect changed inputs."""
    return catalog.attach(
        rows, catalog.files.selectExpr("source_file", f"stamp AS {STAMP}")
    )


def select_data_columns(arranged: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given data columns, keeping any control columns."""
    return arranged.select(
        *(name for name in CONTROL if name in arranged.columns), *columns
    )


def omit_absent_columns(
    rows: DataFrame, catalog: Catalog, columns: Sequence[str]
) -> DataFrame:
    """Mark the given columns for exclusion from each output whose input schema lacks them."""
    when_clauses = []
    for layout in catalog.layouts:
        missing_columns = [
            name for name in columns if not find_field(layout.schema, name)
        ]
        if missing_columns and layout.n_rows:
            when_clauses.append(
                f"WHEN {layout.key} THEN {text(json.dumps(missing_columns))}"
            )
    return (
        with_columns(
            rows, **{OMIT: f"CASE {LAYOUT_COLUMN} {' '.join(when_clauses)} END"}
        )
        if when_clauses
        else rows
    )


def partition_and_sort(
    rows: DataFrame, order: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Repartition by output file and sort within partitions. Row-wise transformations may follow before writing."""
    keys = _get_file_key_columns(rows)
    if tasks:
        # Assign the parts and ranges of a path to consecutive partitions, so that a large file does not cause skew.
        partition_id_expr = (
            f"int(pmod({' + '.join([f'hash({PATH})', *keys[1:]])}, {tasks}))"
        )
        return rows.repartitionById(
            tasks, F.expr(partition_id_expr)
        ).sortWithinPartitions(*keys, *order)
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order)


def partition_and_sort_catalog(rows: DataFrame, tasks: int) -> DataFrame:
    """Apply ``partition_and_sort`` to a catalog's rows, skipping the shuffle for those scanned grouped and in order."""
    if IN_ORDER_COLUMN not in rows.columns:
        return partition_and_sort(rows, [POSITION_COLUMN], tasks)
    return partition_and_sort(
        rows.where(f"NOT {IN_ORDER_COLUMN}"), [POSITION_COLUMN], tasks
    ).union(rows.where(IN_ORDER_COLUMN))


def write_files(
    arranged: DataFrame,
    folder: str,
    encode: Encoder = write_parquet,
    name: FileNamer = str,
    properties: Mapping[str, str] | None = None,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
    grid_text: Callable[[Any], str] = str,
) -> WriteResult:
    """Write one file per ``_path`` and ``_part``, overwriting files of the same name and leaving others untouched.

    ``transform`` is applied to the data in small batches, within the task that holds them, before encoding.
    ``grid_text`` converts a ``_grid`` value to the grid as a JSON array.
    """
    spark = arranged.sparkSession
    root = resolve_location(spark, folder)
    keys = _get_file_key_columns(arranged)
    arranged = arranged.drop(*METADATA_COLUMNS)
    root.make_folder()
    needs_scratch = RANGE in arranged.columns or isinstance(encode, ColumnarEncoder)
    with (
        resolve_location(spark, shared_folder(spark)).temporary_folder()
        if needs_scratch
        else nullcontext()
    ) as scratch:
        writer = _PartitionWriter(
            root,
            scratch,
            keys,
            encode,
            name,
            dict(properties or {}),
            transform,
            grid_text,
        )
        commits_df = arranged.mapInArrow(
            writer.write_partition, from_arrow_schema(_RECEIPT)
        )
        if RANGE in arranged.columns:
            commits_by_path_df = commits_df.repartition(
                spark.sparkContext.defaultParallelism, "path"
            )
            commits_df = commits_by_path_df.sortWithinPartitions(
                "path", "range"
            ).mapInArrow(writer.join_ranges, commits_df.schema)
        n_writes, n_files, n_rows = commits_df.selectExpr(
            "count(*)", "count(DISTINCT path)", total("n_rows")
        ).first()
    if n_writes != n_files:
        raise RuntimeError(
            f"Some files in {folder} are incomplete, because their rows were not together"
        )
    return WriteResult(n_files, n_rows, arranged.drop(*CONTROL).schema)


@dataclass(frozen=True)
class _PartitionWriter:
    """Executor-side implementation of ``write_files``."""

    root: Location
    scratch: Location | None
    keys: Sequence[str]
    encode: Encoder
    name: FileNamer
    properties: dict[str, str]
    transform: Callable[[pa.RecordBatch], pa.RecordBatch] | None
    grid_text: Callable[[Any], str]

    def write_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Write whole files to their final paths and ranges to spool files, yielding a commit message for each."""
        keyed_slices = (
            (key, batch[start:end])
            for batch in batches
            for key, start, end in iter_key_ranges(batch, self.keys)
        )
        for _, file_slices in groupby(keyed_slices, itemgetter(0)):
            yield pa.RecordBatch.from_pylist(
                [self._write(map(itemgetter(1), file_slices))], _RECEIPT
            )

    def join_ranges(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge each file's staged ranges into the final file. Commit messages for whole files pass through."""
        for path, group in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("path")
        ):
            commits = list(group)
            if len({commit["range"] for commit in commits} - {WHOLE}) == len(commits):
                n_rows = sum(commit["n_rows"] for commit in commits)
                spool = Spool(
                    n_rows, files=[self.scratch / commit["spool"] for commit in commits]
                )
                with self.root.data_file(path).writer() as stream:
                    self.encode(stream, spool, json.loads(commits[0]["properties"]))
                commits = [{"path": path, "n_rows": n_rows}]
            yield pa.RecordBatch.from_pylist(commits, _RECEIPT)

    def _write(self, batches: Iterator[pa.RecordBatch]) -> dict[str, Any]:
        first_batch = next(batches)
        control_values = {
            column: first_batch[column][0].as_py()
            for column in CONTROL
            if column in first_batch.column_names
        }
        excluded_columns = {
            *CONTROL,
            *json.loads((control_values.get(OMIT) or "[]").lower()),
        }
        columns = [
            column
            for column in first_batch.column_names
            if column.lower() not in excluded_columns
        ]
        path = self.name(*(control_values[key] for key in self.keys if key != RANGE))
        commit = {"path": path, "n_rows": 0, "range": control_values.get(RANGE, WHOLE)}
        properties = self.properties | (
            {"grid": self.grid_text(control_values[GRID])}
            if GRID in control_values
            else {}
        )
        properties |= (
            {"stamp": str(control_values[STAMP])} if STAMP in control_values else {}
        )

        def iter_output_batches() -> Iterator[pa.RecordBatch]:
            for batch in chain([first_batch], batches):
                data_batch = (
                    batch.filter(batch[KEEP]) if KEEP in control_values else batch
                ).select(columns)
                commit["n_rows"] += data_batch.num_rows
                if self.transform:
                    for start in range(
                        0, max(data_batch.num_rows, 1), ROWS_PER_TRANSFORM
                    ):
                        yield self.transform(
                            data_batch[start : start + ROWS_PER_TRANSFORM]
                        )
                else:
                    yield data_batch

        if commit["range"] != WHOLE:
            spool_name = f"{uuid.uuid4().hex}.arrow"
            write_spool_file(self.scratch / spool_name, iter_output_batches())
            return commit | {"spool": spool_name, "properties": json.dumps(properties)}
        batches_context = (
            spooled(iter_output_batches(), self.scratch)
            if isinstance(self.encode, ColumnarEncoder)
            else nullcontext(iter_output_batches())
        )
        with batches_context as output_batches, self.root.data_file(
            path
        ).writer() as stream:
            self.encode(stream, output_batches, properties)
        return commit


def _get_file_key_columns(rows: DataFrame) -> list[str]:
    return [name for name in (PATH, PART, RANGE) if name in rows.columns]
