"""Build a catalog of ids, coordinates and redshifts by joining a run's inputs with its stored ensembles.

The standard ensemble layout has no ids, so the join is positional: entry k matches row k of the input file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from redloom.catalog import POSITION_COLUMN, Catalog
from redloom.functions.expressions import with_columns, finite_or_null, named, quoted
from redloom.operators.densities import IS_GAUSSIAN, RedshiftGrids, with_point_estimates
from redloom.operators.preprocess import OBJECT_ID, ROW_KEY
from redloom.schemas import find_field
from redloom.sources.ensembles import (
    RESULT_TYPES,
    select_ensemble_rows,
    get_file_grids,
    open_ensembles,
)
from redloom.sources.listing import strip_output_suffix
from redloom.sources.tree import read_tree


def build_catalog(
    spark: SparkSession,
    input_path: str,
    ensemble_folder: str,
    output_folder: str,
    keep: Sequence[str] = (OBJECT_ID, "coord_ra", "coord_dec"),
    patterns: Sequence[str] = (),
) -> DataFrame:
    """Write and return a table with one row per input row.

    The columns are the row key, the ``row_index`` within the file, the ``keep`` columns that exist (with
    non-finite values set to null), ``zmode`` and the mean redshift ``z_mean``. Raises ``ValueError`` naming the
    input file if its ensemble is missing or has a different row count. Densities are reduced before the shuffle,
    so only a few values per object are moved, and the join key avoids skew even for a single huge file.
    """
    inputs = read_tree(spark, input_path, patterns, columns=keep)
    ensembles = open_ensembles(spark, ensemble_folder, columns=list(RESULT_TYPES))
    lineage_df = ensembles.files.select(
        "source_file",
        *named(origin=strip_output_suffix("source_file"), entries="n_rows"),
    )
    _validate_row_counts(inputs, lineage_df, ensemble_folder)

    entries_df = select_ensemble_rows(ensembles, keep_position=True)
    estimates_df = with_point_estimates(
        entries_df, RedshiftGrids(get_file_grids(ensembles), ["source_file"])
    )
    z_mean_expr = f"coalesce(z_mean * area, if({IS_GAUSSIAN}, gauss_mean, NULL))"
    redshifts_df = ensembles.attach(estimates_df, lineage_df.drop("entries")).select(
        *named(
            source_file="origin",
            row_index=POSITION_COLUMN,
            zmode="zmode",
            z_mean=z_mean_expr,
        )
    )
    fields = [field for name in keep if (field := find_field(inputs.rows.schema, name))]
    float_columns = [
        field.name
        for field in fields
        if field.dataType.typeName() in ("float", "double")
    ]
    objects_df = with_columns(
        inputs.rows,
        row_index=POSITION_COLUMN,
        **{name: finite_or_null(quoted(name)) for name in float_columns},
    )
    joined_df = objects_df.join(redshifts_df, ["source_file", "row_index"])
    catalog_df = joined_df.selectExpr(
        *ROW_KEY,
        "row_index",
        *(quoted(field.name) for field in fields),
        "zmode",
        "z_mean",
    )
    catalog_df.write.parquet(output_folder)
    return spark.read.schema(catalog_df.schema).parquet(output_folder)


def _validate_row_counts(inputs: Catalog, lineage_df: DataFrame, folder: str) -> None:
    counts_df = inputs.files.join(
        lineage_df.selectExpr("origin AS source_file", "entries"), "source_file", "left"
    )
    if (
        mismatch := counts_df.filter("NOT entries <=> n_rows")
        .orderBy("source_file")
        .first()
    ):
        actual = (
            "no ensemble"
            if mismatch.entries is None
            else f"an ensemble of {mismatch.entries} entries"
        )
        raise ValueError(
            f"{folder} has {actual} for the {mismatch.n_rows} rows of {mismatch.source_file}"
        )
