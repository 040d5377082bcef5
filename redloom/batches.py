"""Conversions between Spark's Arrow record batches and NumPy arrays."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack numeric columns into a float64 matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(float, copy=False)


def to_column(values: np.ndarray, present: np.ndarray | None = None) -> pa.Array:
    """Convert a vector to a flat Arrow array, or a matrix to a list array.

    If the validity mask ``present`` is given, ``values`` fills the rows where it is true and all other rows are null.
    """
    if present is None:
        present = np.ones(len(values), dtype=bool)
    if values.ndim == 1:
        filled = np.zeros(len(present), dtype=values.dtype)
        filled[present] = values
        return pa.array(filled, mask=~present)
    offsets = np.concatenate([[0], np.cumsum(present)]) * values.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values.ravel()), mask=pa.array(~present)
    )


def to_struct_array(
    results: Mapping[str, np.ndarray | tuple], struct_type: pa.StructType
) -> pa.StructArray:
    """Build a struct array from results keyed by field name. Each is an array or a tuple of ``to_column`` arguments."""
    column_args = [
        result if isinstance(result := results[field.name], tuple) else (result,)
        for field in struct_type
    ]
    columns = [
        to_column(*args).cast(field.type)
        for args, field in zip(column_args, struct_type)
    ]
    return pa.StructArray.from_arrays(columns, fields=list(struct_type))


def iter_key_ranges(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, int, int]]:
    """Yield ``(key, start, end)`` for each run of consecutive rows with equal keys. ``end`` is exclusive."""
    if batch.num_rows == 0:
        return
    is_run_start = np.zeros(batch.num_rows, dtype=bool)
    is_run_start[0] = True
    for key in keys:
        key_changed = pc.not_equal(batch[key][1:], batch[key][:-1]).fill_null(True)
        is_run_start[1:] |= key_changed.to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(is_run_start)
    key_values = [batch[key].take(starts).to_pylist() for key in keys]
    for run_index, (start, end) in enumerate(
        pairwise([*starts.tolist(), batch.num_rows])
    ):
        yield tuple(column[run_index] for column in key_values), start, end
