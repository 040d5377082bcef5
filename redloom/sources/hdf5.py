"""Read and write HDF5 files as tables, mapping datasets to columns and groups to structs.

HDF5 does not support nulls. They are encoded as NaN in floating-point columns and as the minimum int64 value
in ID columns, and both are read back as null. Null booleans are written as false and null strings as empty.
"""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from redloom.batches import to_column
from redloom.functions.expressions import named
from redloom.sources.hdf5_format import (
    Dataset,
    StreamedDataset,
    open_datasets,
    write_datasets,
)
from redloom.sources.spool import Spool
from redloom.sources.storage import Location

# These groups hold file-level metadata rather than columns.
GRID_DATASET = "meta/xvals"
PROPERTY_GROUP = "provenance/"
HEADER_GROUPS = ("meta/", PROPERTY_GROUP)

# Dataset paths of the density columns in the standard ensemble layout; all other columns go in the "ancil" group.
DENSITY_DATASETS = {
    "yvals": "data/yvals",
    "coefficients": "data/weights",
    "gauss_mean": "data/loc",
    "gauss_std": "data/scale",
}

MISSING_ID = np.iinfo(np.int64).min

# Tasks read files in ranges of this many rows and emit each range in batches capped by row count and byte size.
ROWS_PER_RANGE = 150_000
ROWS_PER_BATCH = 10_000
BYTES_PER_BATCH = 2 * 2**20


def read_header(stream: BinaryIO, group: str = "") -> dict:
    """Read a file's metadata. The schema comes from ``group``, and the row count from its longest dataset."""
    datasets = open_datasets(stream)
    prefix = f"{group.strip('/')}/".lstrip("/")
    columns = {
        path: dataset
        for path, dataset in datasets.items()
        if path.startswith(prefix) and not path.startswith(HEADER_GROUPS)
    }
    if prefix and not columns:
        raise ValueError(f"it has no group {group!r}")
    properties = {
        path.removeprefix(PROPERTY_GROUP): dataset[:1][0].decode()
        for path, dataset in datasets.items()
        if path.startswith(PROPERTY_GROUP) and dataset.dtype.kind == "S"
    }
    if GRID_DATASET in datasets:
        properties["grid"] = json.dumps(datasets[GRID_DATASET][:].ravel().tolist())
    n_rows = max((dataset.shape[0] for dataset in columns.values()), default=0)
    return {
        "n_rows": n_rows,
        "file_format": "hdf5",
        "row_groups": 1,
        "schema": pa.schema(_fields(columns)),
        "properties": properties,
        "datasets": [
            (path, datasets[path].shape[0])
            for path in datasets
            if not path.startswith(PROPERTY_GROUP)
        ],
    }


def scan(files: DataFrame, schema: StructType, total_rows: int) -> DataFrame:
    """Read the files listed in a DataFrame of ``uri``, ``_file`` and ``n_rows``, splitting each into row ranges.

    The result contains ``_file``, ``_index`` (the row's position in that file) and the columns in ``schema``.
    """
    range_starts_expr = f"explode(sequence(0L, n_rows - 1, {ROWS_PER_RANGE}))"
    ranges_df = files.where("n_rows > 0").select(
        "uri", "_file", "n_rows", *named(start=range_starts_expr)
    )
    output_schema = StructType(
        [StructField("_file", StringType()), StructField("_index", LongType()), *schema]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def compute_batch_size(
        datasets: Mapping[str, Dataset], column_names: list[str]
    ) -> int:
        selected_datasets = [
            dataset
            for path, dataset in datasets.items()
            if path.split("/")[0].lower() in map(str.lower, column_names)
        ]
        bytes_per_row = sum(
            dataset.dtype.itemsize * math.prod(dataset.shape[1:])
            for dataset in selected_datasets
        )
        return min(ROWS_PER_BATCH, BYTES_PER_BATCH // max(bytes_per_row, 1) or 1)

    def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_range in (
            file_range for batch in batches for file_range in batch.to_pylist()
        ):
            with Location(file_range["uri"]).reader() as stream:
                datasets, end = open_datasets(stream), min(
                    file_range["start"] + ROWS_PER_RANGE, file_range["n_rows"]
                )
                batch_size = compute_batch_size(datasets, schema.names)
                for start in range(file_range["start"], end, batch_size):
                    row_slice = slice(start, min(start + batch_size, end))
                    position_columns = [
                        pa.repeat(file_range["_file"], row_slice.stop - start),
                        np.arange(start, row_slice.stop),
                    ]
                    data_columns = [
                        _column(datasets, field.name, field.type, row_slice)
                        for field in list(arrow_schema)[2:]
                    ]
                    yield pa.record_batch(
                        position_columns + data_columns, schema=arrow_schema
                    )

    n_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism, total_rows // ROWS_PER_RANGE
    )
    return ranges_df.repartition(n_partitions, "uri", "start").mapInArrow(
        read_ranges, output_schema
    )


def write_table(
    stream: BinaryIO,
    batches: Iterable[pa.RecordBatch],
    properties: Mapping[str, str],
    group: str = "",
) -> None:
    """Write one dataset per column to ``group`` (the root by default). A ``Spool`` is streamed one batch at a time."""
    spool = Spool.of(batches)
    prefix = f"{group}/".lstrip("/")
    datasets = {
        prefix + field.name: _values(spool, column_index, field.type)
        for column_index, field in enumerate(spool.schema)
    }
    write_datasets(stream, datasets | _encode_properties(properties))


def write_ensemble(
    stream: BinaryIO, batches: Iterable[pa.RecordBatch], properties: Mapping[str, str]
) -> None:
    """Write densities in the standard ensemble layout, with the groups ``data``, ``meta`` and ``ancil``."""
    spool = Spool.of(batches)
    properties = dict(properties)
    schema = spool.schema
    grid = np.array([json.loads(properties.pop("grid"))], dtype=float)
    series_spec = json.loads(properties.get("series", "{}"))
    width = series_spec.get("length", grid.size)
    datasets = {
        GRID_DATASET: grid,
        "meta/pdf_name": np.array(
            [
                (
                    b"series"
                    if series_spec
                    else b"interp" if "yvals" in schema.names else b"norm"
                )
            ]
        ),
        "meta/pdf_version": np.array([0], dtype=np.int64),
    }
    for column_index, field in enumerate(schema):
        if field.name in ("yvals", "coefficients"):
            chunks = map(partial(_chunk_to_numpy, width), spool.column(column_index))
            datasets[DENSITY_DATASETS[field.name]] = StreamedDataset(
                (spool.n_rows, width), grid.dtype, chunks
            )
        elif field.name in DENSITY_DATASETS:
            datasets[DENSITY_DATASETS[field.name]] = replace(
                _values(spool, column_index, field.type), shape=(spool.n_rows, 1)
            )
        elif any(chunk.null_count < len(chunk) for chunk in spool.column(column_index)):
            datasets[f"ancil/{field.name}"] = _values(spool, column_index, field.type)
    write_datasets(stream, datasets | _encode_properties(properties))


def _encode_properties(properties: Mapping[str, str]) -> dict[str, np.ndarray]:
    return {
        PROPERTY_GROUP + name: np.array([value.encode()])
        for name, value in properties.items()
    }


def _values(rows: Spool, number: int, kind: pa.DataType) -> StreamedDataset:
    """Convert a column to a streamed dataset. Requires an extra pass when the dtype depends on the values."""
    fill_value = None
    if pa.types.is_string(kind):
        max_length = max(
            pc.max(pc.binary_length(chunk)).as_py() or 1
            for chunk in rows.column(number)
        )
        kind, fill_value, dtype = pa.binary(), b"", np.dtype(f"S{max_length}")
    elif pa.types.is_integer(kind) and any(
        chunk.null_count for chunk in rows.column(number)
    ):
        kind, fill_value, dtype = pa.int64(), MISSING_ID, np.dtype(np.int64)
    elif pa.types.is_boolean(kind):
        fill_value, dtype = False, np.dtype(bool)
    else:
        dtype = np.dtype(
            kind.to_pandas_dtype()
            if pa.types.is_integer(kind) or pa.types.is_floating(kind)
            else object
        )
    chunks = (
        chunk.cast(kind).fill_null(fill_value).to_numpy(zero_copy_only=False)
        for chunk in rows.column(number)
    )
    return StreamedDataset((rows.n_rows,), dtype, chunks)


def _chunk_to_numpy(width: int, chunk: pa.Array) -> np.ndarray:
    non_null_values = chunk.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    if not chunk.null_count:
        return non_null_values
    values = np.full((len(chunk), width), np.nan)
    values[np.flatnonzero(chunk.is_valid())] = non_null_values
    return values


def _fields(datasets: Mapping[str, Dataset]) -> list[pa.Field]:
    fields, groups = [], {}
    for path, dataset in datasets.items():
        name, _, subpath = path.partition("/")
        if subpath:
            groups.setdefault(name, {})[subpath] = dataset
            continue
        element_type = (
            pa.string()
            if dataset.dtype.kind in "SO"
            else pa.from_numpy_dtype(dataset.dtype.newbyteorder("="))
        )
        fields.append(
            pa.field(
                name,
                (
                    element_type
                    if dataset.shape[1:] in ((), (1,))
                    else pa.list_(element_type)
                ),
            )
        )
    return fields + [
        pa.field(name, pa.struct(_fields(members))) for name, members in groups.items()
    ]


def _column(
    datasets: Mapping[str, Dataset], path: str, kind: pa.DataType, rows: slice
) -> pa.Array:
    n_rows = rows.stop - rows.start
    if pa.types.is_struct(kind):
        child_arrays = [
            _column(datasets, f"{path}/{field.name}", field.type, rows)
            for field in kind
        ]
        return pa.StructArray.from_arrays(child_arrays, fields=list(kind))
    dataset = next(
        (dataset for name, dataset in datasets.items() if name.lower() == path.lower()),
        None,
    )
    if dataset is None:
        return pa.nulls(n_rows, kind)
    values = dataset[rows].astype(dataset.dtype.newbyteorder("="), copy=False)
    if len(values) < n_rows:
        raise ValueError(
            f"The dataset {path} is shorter than the other columns of its file"
        )
    if pa.types.is_list(kind):
        values = values.reshape(n_rows, -1)
        valid_mask = ~np.isnan(values).all(axis=1)
        return to_column(values[valid_mask], valid_mask).cast(kind)
    values = values.ravel()
    null_mask = values == MISSING_ID if values.dtype == np.int64 else values != values
    return pa.array(values, mask=null_mask).cast(kind)
