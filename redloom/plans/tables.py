"""Schemas and readers for the standard tables, each stored as a Parquet file or directory ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_LOG_LINES_SCHEMA = "run_id bigint, log_file string, line_no bigint, line_text string"

# The raw_objects, mag_objects, spec_objects and nested_objects catalogs have their schemas inferred from the files.
SCHEMAS = {
    "runs": (
        "run_id bigint, process_name string, user_name string, algorithm string, remark string, "
        "created_at timestamp_ntz, arguments array<string>, old_arguments array<string>, xvals array<double>"
    ),
    "stored_pdfs": (
        "run_id bigint, rel_path string, row_no bigint, "
        "yvals array<double>, gauss_mean double, gauss_std double, zmode double"
    ),
    "run_files": (
        "run_id bigint, folder string, rel_path string, size_bytes bigint, modified_at timestamp_ntz, "
        "datasets array<struct<dataset_name: string, n_rows: bigint>>"
    ),
    "run_logs": _LOG_LINES_SCHEMA,
    "pool_logs": _LOG_LINES_SCHEMA,
    "spectral_curves": (
        "curve_id bigint, kind string, curve_name string, sed_type int, wavelength array<double>, amount array<double>"
    ),
    "dust_polar": "ix bigint, iy bigint, hemisphere bigint, ebv float",
    "dust_pixels": "pixel bigint, ebv float",
}


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a standard table."""
    return f"{folder}/{table_name}.parquet"


def table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a standard table, using its declared schema if it has one."""
    return (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    ).parquet(table_path(folder, table_name))
