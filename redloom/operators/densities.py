"""Per-object operators for stored redshift densities, each sampled on the grid of the run that produced it.

A density is twenty times the size of its source photometry, so these operators avoid shuffling
densities and broadcast the grids instead. Spark interprets array lambdas element by element, so the
arithmetic is vectorized over Arrow batches, with one matrix for all rows that share a grid. Each row
passes only its grid id to the UDF, and the task looks up the grid.
"""

import json
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from redloom.batches import to_struct_array
from redloom.functions.densities import is_valid_density
from redloom.functions.expressions import (
    with_columns,
    double_array,
    is_finite,
    named,
    quoted,
    text,
)
from redloom.grid import (
    DEFAULT_GRID,
    gaussian_densities,
    interpolate,
    trapezoid_weights,
)
from redloom.operators.joins import lookup_join
from redloom.session import materialize

USABLE = is_valid_density("yvals", "grid_points")
IS_GAUSSIAN = (
    f"({is_finite('gauss_mean')} AND {is_finite('gauss_std')} AND gauss_std > 0)"
)

# Each grid point is serialized both as a double and as JSON text.
POINT_BYTES = 8 + 25
# Up to this total size, the lookup table is denormalized: every key has its own copy of its grid.
FEW_GRIDS_BYTES = 32 * 2**20

# Normalize negative zero so that equal grids serialize to the same JSON.
_GRID_TEXT = "replace(replace(to_json(xvals), '-0.0,', '0.0,'), '-0.0]', '0.0]')"
_DEFAULT_ID = 0


class RedshiftGrids:
    """Lookup of the redshift grid (``xvals``) by run or file. Null grids and unknown keys get the default grid."""

    def __init__(self, table: DataFrame, keys: Sequence[str] = ("run_id",)):
        explicit_grids = table.where("xvals IS NOT NULL").select(*keys, "xvals")
        key_length = " + ".join(f"octet_length(string({quoted(key)}))" for key in keys)
        n_keys, key_bytes, grid_bytes, self._default_text = explicit_grids.selectExpr(
            "count(*)",
            f"2 * coalesce(max({key_length}), 0)",
            f"{POINT_BYTES} * coalesce(max(size(xvals)), 0)",
            f"to_json({double_array(DEFAULT_GRID)}) AS default_text",
        ).first()
        explicit_grids = with_columns(explicit_grids, grid_id="xxhash64(xvals)")
        self._distinct = explicit_grids.select("grid_id", "xvals").distinct()
        self._grid_bytes = grid_bytes
        self.are_many = n_keys * (key_bytes + grid_bytes) > FEW_GRIDS_BYTES
        if self.are_many:
            # Many runs share a few grids, so join in two steps: key to grid id, then grid id to grid.
            grids = materialize(with_columns(self._distinct, grid_text=_GRID_TEXT))
            grid_ids = materialize(explicit_grids.drop("xvals"))
            self._lookups = [
                (grid_ids, keys, n_keys, key_bytes),
                (grids, ["grid_id"], grids.count(), grid_bytes),
            ]
        else:
            self._lookups = [
                (
                    with_columns(explicit_grids, grid_text=_GRID_TEXT),
                    keys,
                    n_keys,
                    key_bytes + grid_bytes,
                )
            ]

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add ``xvals``, ``grid_points``, ``default_grid``, ``grid_id`` and ``grid_text``. Spark prunes unused ones."""
        for lookup, keys, entries, entry_bytes in self._lookups:
            rows = lookup_join(
                rows, lookup, keys, entries=entries, entry_bytes=entry_bytes
            )
        return with_columns(
            rows,
            grid_id=f"coalesce(grid_id, {_DEFAULT_ID})",
            default_grid="xvals IS NULL",
            grid_points=f"coalesce(array_size(xvals), {len(DEFAULT_GRID)})",
            grid_text=f"coalesce(grid_text, {text(self._default_text)})",
            xvals=f"coalesce(xvals, {double_array(DEFAULT_GRID)})",
        )

    def for_tasks(self) -> tuple[str, Callable[[int | str], np.ndarray]]:
        """Return the column that identifies a row's grid in a Python UDF, and a function from its value to the grid.

        The column is ``grid_id``, or ``grid_text`` if there are too many distinct grids to send to every task.
        """
        max_grids = FEW_GRIDS_BYTES // max(self._grid_bytes, 1)
        collected = self._distinct.limit(max_grids + 1).toArrow()
        if collected.num_rows > max_grids:
            return "grid_text", lambda grid_text: np.array(json.loads(grid_text))
        grids_by_id = {
            row["grid_id"]: np.array(row["xvals"]) for row in collected.to_pylist()
        }
        return "grid_id", (grids_by_id | {_DEFAULT_ID: DEFAULT_GRID}).get

    def usable(self, densities: DataFrame) -> DataFrame:
        """Attach the grids and keep the rows whose ``yvals`` has one finite value per grid point."""
        return self.attach(densities).where(USABLE)


def normalize(densities: DataFrame, grids: RedshiftGrids) -> DataFrame:
    """Scale each usable density to unit area and add its original ``area``. ``yvals`` is null unless that is positive."""

    def scale(grid: np.ndarray, values: np.ndarray) -> dict:
        areas = values @ trapezoid_weights(grid)
        return {
            "area": areas,
            "yvals": (values[areas > 0] / areas[areas > 0, None], areas > 0),
        }

    scaled = _apply_per_grid(
        grids.usable(densities),
        grids,
        scale,
        ["yvals"],
        "area double, yvals array<double>",
    )
    return scaled.select(*densities.columns, "area")


def with_point_estimates(densities: DataFrame, grids: RedshiftGrids) -> DataFrame:
    """Add each density's ``area``, mean ``z_mean``, maximum ``peak`` and the redshift ``z_peak`` of its first maximum.

    All are null for an unusable density. ``z_mean`` is also null if the area is not positive.
    """

    def compute_moments(grid: np.ndarray, values: np.ndarray) -> dict:
        weights = trapezoid_weights(grid)
        areas = values @ weights
        moments = values @ (grid * weights)
        means = moments[areas > 0] / areas[areas > 0], areas > 0
        return {"area": areas, "z_mean": means}

    gridded = with_columns(
        grids.attach(densities), peak=f"if({USABLE}, array_max(yvals), NULL)"
    )
    gridded = with_columns(
        gridded, z_peak="get(xvals, int(array_position(yvals, peak)) - 1)"
    )
    # Use empty arrays because Spark is very slow to write long runs of null arrays to Arrow batches.
    gridded = with_columns(gridded, _values="if(peak IS NULL, array(), yvals)")
    estimates = _apply_per_grid(
        gridded,
        grids,
        compute_moments,
        ["_values"],
        "area double, z_mean double",
        "peak IS NOT NULL",
    )
    return estimates.select(*densities.columns, "area", "z_mean", "z_peak", "peak")


def regrid(
    densities: DataFrame,
    grids: RedshiftGrids,
    target: np.ndarray,
    keep_unusable: bool = False,
) -> DataFrame:
    """Interpolate each usable density onto ``target``, with 0 outside its own grid. Unusable ones, if kept, are null."""

    def resample(grid: np.ndarray, values: np.ndarray) -> dict:
        return {"yvals": interpolate(values, grid, target)}

    gridded = grids.attach(densities)
    gridded = (
        with_columns(gridded, yvals=f"if({USABLE}, yvals, array())")
        if keep_unusable
        else gridded.where(USABLE)
    )
    regridded = _apply_per_grid(
        gridded, grids, resample, ["yvals"], "yvals array<double>", "size(yvals) > 0"
    )
    return regridded.select(*densities.columns)


def gaussians_to_grid(estimates: DataFrame, grids: RedshiftGrids) -> DataFrame:
    """Evaluate each valid Gaussian on its grid as ``yvals``, and add its ``area`` within the grid."""

    def evaluate_gaussians(
        grid: np.ndarray, means: np.ndarray, stds: np.ndarray
    ) -> dict:
        values = gaussian_densities(means, stds, grid)
        return {"yvals": values, "area": values @ trapezoid_weights(grid)}

    valid_df = estimates.where(IS_GAUSSIAN).drop("yvals")
    result_ddl = "yvals array<double>, area double"
    gridded = _apply_per_grid(
        grids.attach(valid_df),
        grids,
        evaluate_gaussians,
        ["gauss_mean", "gauss_std"],
        result_ddl,
    )
    return gridded.select(*valid_df.columns, "yvals", "area")


def summarize_densities(
    densities: DataFrame, grids: RedshiftGrids, group_by: Sequence[str]
) -> DataFrame:
    """Count, per file, the results of each type and the densities that match the grid."""
    count_aggs = named(
        objects="count(*)",
        with_yvals="count(yvals)",
        wrong_length="count_if(yvals IS NOT NULL AND size(yvals) != grid_points)",
        usable=f"count_if({USABLE})",
        with_gaussian="count(gauss_mean, gauss_std)",
        with_zmode="count(zmode)",
    )
    return (
        grids.attach(densities)
        .groupBy(*group_by, "grid_points", "default_grid")
        .agg(*count_aggs)
    )


def _apply_per_grid(
    gridded: DataFrame,
    grids: RedshiftGrids,
    func: Callable,
    inputs: Sequence[str],
    result_ddl: str,
    condition: str = "true",
) -> DataFrame:
    """Apply ``func(grid, *inputs)`` to each grid's rows and add the result columns, null where ``condition`` fails."""
    schema, (grid_key, get_grid) = StructType.fromDDL(result_ddl), grids.for_tasks()
    result_type = to_arrow_type(schema)

    def to_ndarray(column: pa.Array) -> np.ndarray:
        is_list = pa.types.is_list(column.type)
        return (
            column.flatten().to_numpy().reshape(len(column), -1)
            if is_list
            else column.to_numpy()
        )

    def evaluate(keys: pa.Array, *columns: pa.Array) -> pa.Array:
        encoded = keys.dictionary_encode()
        codes = encoded.indices.fill_null(-1).to_numpy()
        chunks = [pa.nulls(keys.null_count, result_type)]
        for code, key in enumerate(encoded.dictionary.to_pylist()):
            result = func(
                get_grid(key),
                *(to_ndarray(column.filter(codes == code)) for column in columns),
            )
            chunks.append(to_struct_array(result, result_type))
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(codes, kind="stable"))
        )

    masked_key = F.expr(f"if({condition}, {grid_key}, NULL)")
    evaluated = gridded.withColumn(
        "_result", F.arrow_udf(evaluate, schema)(masked_key, *inputs)
    )
    return with_columns(evaluated, **{name: f"_result.{name}" for name in schema.names})
