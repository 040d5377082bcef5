"""Collect model flux tables to the driver for template models, with an optional Parquet cache."""

import hashlib
import json
import logging
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from redloom.batches import to_matrix
from redloom.functions.expressions import with_columns
from redloom.operators.joins import collect_bounded
from redloom.operators.templates import FLUX_COLUMNS
from redloom.sources import sink
from redloom.sources.storage import resolve_location
from redloom.sources.tree import scan_parquet

log = logging.getLogger(__name__)

# Every object is compared with every model, so libraries are small by design. These limits enforce that.
MAX_CURVES = 10_000
MAX_MODELS = 5_000_000

CURVE_COLUMNS = ["curve_id", "kind", "curve_name", "sed_type", "wavelength", "amount"]


def collect_curves(curves: DataFrame | None) -> pa.Table:
    """Collect the spectral curves, which a model stores so that it can recompute its fluxes on another grid."""
    if curves is None:
        raise ValueError("Template algorithms need the table of spectral curves")
    curve_table = collect_bounded(
        curves.select(CURVE_COLUMNS), MAX_CURVES, "spectral curves"
    )
    return curve_table.sort_by("curve_id").combine_chunks()


def get_or_compute_fluxes(fluxes: DataFrame, folder: str) -> DataFrame:
    """Read the model fluxes cached in ``folder``. On a cache miss, write them first, one file per template."""
    success_marker = resolve_location(fluxes.sparkSession, folder) / "_SUCCESS"
    if success_marker.is_file():
        log.info("Reusing the model fluxes in %s", folder)
    else:
        output_df = with_columns(
            fluxes, **{sink.PATH: "concat('curve-', curve_id, '.parquet')"}
        )
        sink.write_files(sink.partition_and_sort(output_df, ["bin"]), folder)
        success_marker.write_bytes(b"")
    return scan_parquet(fluxes.sparkSession, folder, fluxes.schema)


def collect_fluxes(
    build: Callable[..., DataFrame],
    curves: DataFrame,
    content: pa.Table,
    cache: str | None,
    *options: Any,
) -> pa.Table:
    """Collect ``build(curves, *options)``. If ``cache`` is set, cache it under a hash of ``content`` and the options."""
    fluxes = build(curves, *options)
    if cache:
        cache_key = json.dumps(
            [
                content.to_pydict(),
                [repr(np.asarray(option).tolist()) for option in options],
            ]
        )
        fluxes = get_or_compute_fluxes(
            fluxes,
            f"{cache}/{build.__name__}-{hashlib.sha256(cache_key.encode()).hexdigest()[:20]}",
        )
    return collect_bounded(fluxes, MAX_MODELS, "model fluxes")


def flux_matrix(
    fluxes: pa.Table, kind: str, order: list[str]
) -> tuple[pa.Table, np.ndarray]:
    """Return the rows of one template kind sorted by ``order``, and their flux matrix with one column per band."""
    rows = fluxes.filter(pc.field("kind") == kind).sort_by(
        [(name, "ascending") for name in order]
    )
    if rows.num_rows == 0:
        raise ValueError(f"The spectral curves give no {kind} models")
    return rows, to_matrix(rows.select(FLUX_COLUMNS).columns)
