"""Queries that round-trip tables through HDF5, the format that other redshift tools expect."""

from pyspark.sql import DataFrame, SparkSession

from redloom.bands import MAG_ERROR_COLUMNS, MAG_COLUMNS
from redloom.catalog import Catalog
from redloom.functions.expressions import with_columns, named
from redloom.functions.paths import strip_top_folder, top_folder, strip_extension
from redloom.jobs.preprocess import export_hdf5
from redloom.operators.densities import RedshiftGrids
from redloom.plans.tables import table
from redloom.session import scratch_path
from redloom.sources.ensembles import read_ensembles, write_ensembles
from redloom.sources.tree import read_group


def hdf5_catalog_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Export each magnitude catalog file to the HDF5 group ``photometry`` and read it back."""
    columns = ["coord_ra", "coord_dec", *MAG_COLUMNS, *MAG_ERROR_COLUMNS]
    output_path = scratch_path(spark, "hdf5-catalog")
    export_result = export_hdf5(
        Catalog.from_table(table(spark, folder, "mag_objects")),
        output_path,
        columns,
        "photometry",
    )
    key_columns = named(source_file=strip_extension("source_file"), row_index="row_no")
    return read_group(spark, output_path, "photometry", export_result.schema).select(
        *key_columns, *columns
    )


def hdf5_ensemble_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Export the valid densities as standard HDF5 ensembles, one folder per run, and read them back."""
    densities_df = with_columns(
        table(spark, folder, "stored_pdfs"), source_file="concat(run_id, '/', rel_path)"
    )
    output_path = scratch_path(spark, "hdf5-ensembles")
    write_ensembles(
        densities_df, RedshiftGrids(table(spark, folder, "runs")), output_path, "hdf5"
    )
    return read_ensembles(spark, output_path).selectExpr(
        f"bigint({top_folder('source_file')}) AS run_id",
        f"{strip_top_folder('source_file')} AS rel_path",
        "row_no AS row_index",
        "yvals",
        "zmode",
        "size(xvals) AS grid_points",
        "element_at(xvals, -1) AS z_max",
    )
