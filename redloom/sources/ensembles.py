"""Read and write ensembles: files containing one redshift density per object, along with the redshift grid.

A density is stored as grid values, Gaussian parameters, or series coefficients described by a ``SeriesSpec``.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from redloom.catalog import METADATA_COLUMNS, POSITION_COLUMN, Catalog
from redloom.functions.expressions import with_columns, double_array, named, quoted
from redloom.operators.densities import RedshiftGrids, regrid
from redloom.operators.joins import size_aware_join
from redloom.operators.series import evaluate_series
from redloom.schemas import find_column, find_field
from redloom.sources import sink
from redloom.sources.hdf5 import DENSITY_DATASETS
from redloom.sources.tree import read_tree

# A default-sized part file is processed by one task. Larger ensembles are split into row ranges across tasks.
DENSITIES_PER_TASK = 150_000

RESULT_TYPES = {
    "yvals": "array<double>",
    "gauss_mean": "double",
    "gauss_std": "double",
    "zmode": "double",
}


def write_ensembles(
    densities_df: DataFrame,
    grids: RedshiftGrids,
    folder: str,
    file_format: str = "parquet",
) -> sink.WriteResult:
    """Write one ensemble per ``source_file`` with its valid ``yvals``, ``zmode`` and grid, ordered by ``row_no``."""
    catalog = Catalog.from_table(densities_df)
    grid_key, get_grid = grids.for_tasks()
    valid_df = grids.usable(catalog.rows).withColumnRenamed(grid_key, sink.GRID)
    output_df = sink.select_data_columns(
        sink.partition_by_input_file(valid_df, catalog, DENSITIES_PER_TASK),
        "yvals",
        "zmode",
    )
    encoder = sink.ENSEMBLE_ENCODERS[file_format]
    return sink.write_files(
        output_df,
        folder,
        encoder,
        grid_text=lambda key: json.dumps(get_grid(key).tolist()),
    )


def write_totals(
    stacks_df: DataFrame, folder: str, path_expr: str, file_format: str = "parquet"
) -> sink.WriteResult:
    """Write each stacked density (``density``, ``objects`` and ``xvals``) as a single-row ensemble.

    ``path_expr`` is a SQL expression for the output file path, without the extension.
    """
    file_columns = named(
        **{
            sink.PATH: f"concat({path_expr}, '.{file_format}')",
            sink.GRID: "to_json(xvals)",
        }
    )
    output_df = stacks_df.select(*file_columns, *named(yvals="density"), "objects")
    return sink.write_files(output_df, folder, sink.ENSEMBLE_ENCODERS[file_format])


def read_ensembles(
    spark: SparkSession,
    path: str,
    patterns: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    grid: np.ndarray | None = None,
) -> DataFrame:
    """Read Parquet or HDF5 ensembles into one DataFrame.

    ``yvals`` is given on ``grid`` if provided, otherwise on each file's own grid. ``xvals`` holds the grid used.

    ``yvals``, ``gauss_mean``, ``gauss_std`` and ``zmode`` are null for files that do not contain them,
    and files without a grid are assumed to use the default grid. Spark cannot apply column pruning
    to HDF5 scans, so pass ``columns`` to read only the required datasets.

    Stored values are interpolated onto the target grid, whereas series are evaluated on it directly. If any file
    contains a series, the result also includes ``coefficients``, ``bump_threshold`` and ``sharpening``.
    """
    catalog = open_ensembles(spark, path, patterns, columns)
    grids, df = RedshiftGrids(
        get_file_grids(catalog), ["source_file"]
    ), select_ensemble_rows(catalog)
    output_columns = [
        name
        for name in df.columns
        if not columns or name in columns or name not in RESULT_TYPES
    ]
    if grid is None:
        df = grids.attach(df)
    else:
        has_yvals = find_column(
            catalog.rows.schema,
            "yvals",
            "data" if catalog.file_format == "hdf5" else "",
        )
        df = with_columns(
            regrid(df, grids, grid, keep_unusable=True) if has_yvals else df,
            xvals=double_array(grid),
        )
    if "coefficients" in df.columns:
        series_specs_df = catalog.files.selectExpr(
            "source_file", "properties['series'] AS series"
        )
        tuning_columns = {
            name: f"double(get_json_object(series, '$.{name}'))"
            for name in ("bump_threshold", "sharpening")
        }
        df = evaluate_series(
            size_aware_join(
                df, with_columns(series_specs_df, **tuning_columns), ["source_file"]
            ),
            grid,
        )
        output_columns += tuning_columns
    return df.select(*map(quoted, output_columns), "xvals")


def open_ensembles(
    spark: SparkSession,
    path: str,
    patterns: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> Catalog:
    """Open a directory of ensembles as a catalog, optionally pruned to some ``select_ensemble_rows`` columns."""
    columns = [*columns, "coefficients"] if columns and "yvals" in columns else columns
    dataset_paths = [
        DENSITY_DATASETS.get(name, f"ancil/{name}") for name in columns or ()
    ]
    return read_tree(
        spark, path, patterns, columns=[*columns, *dataset_paths] if columns else None
    )


def select_ensemble_rows(catalog: Catalog, keep_position: bool = False) -> DataFrame:
    """Return the rows of an ensemble catalog, flattened to the same schema for both Parquet and HDF5."""
    df = catalog.rows.drop(
        *(
            name
            for name in METADATA_COLUMNS
            if not (keep_position and name == POSITION_COLUMN)
        )
    )
    if catalog.file_format == "hdf5":
        nested_columns = {
            name: find_column(df.schema, *reversed(path.split("/")))
            for name, path in DENSITY_DATASETS.items()
        }
        if ancillary_field := find_field(df.schema, "ancil"):
            nested_columns |= {
                name: find_column(df.schema, name, "ancil")
                for name in ancillary_field.dataType.names
            }
        df = with_columns(
            df, **{name: column for name, column in nested_columns.items() if column}
        ).drop("data", "ancil")
    source_exprs = {
        name: name if find_field(df.schema, name) else "NULL" for name in RESULT_TYPES
    }
    return with_columns(
        df,
        **{
            name: f"CAST({source_exprs[name]} AS {data_type})"
            for name, data_type in RESULT_TYPES.items()
        },
    )


def get_file_grids(catalog: Catalog) -> DataFrame:
    """Return the ``xvals`` grid stored with each ``source_file``, or null for files without one."""
    return catalog.files.selectExpr(
        "source_file", "from_json(properties['grid'], 'array<double>') AS xvals"
    )
