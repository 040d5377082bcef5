"""Queries that prepare and profile catalogs."""

from pyspark.sql import DataFrame, SparkSession

from redloom.bands import MAG_ERROR_COLUMNS, MAG_COLUMNS
from redloom.catalog import Catalog
from redloom.functions.expressions import with_columns
from redloom.functions.paths import strip_extension
from redloom.jobs.preprocess import PreprocessOptions, write_shards
from redloom.operators import cleaning, features, sky
from redloom.operators.dust import PixelMap, PolarMap, deredden, open_dust_map
from redloom.operators.pieces import plan_file_splits
from redloom.operators.preprocess import ROW_KEY, preprocess
from redloom.operators.profiles import compute_magnitude_percentiles
from redloom.operators.standardize import standardize
from redloom.plans.tables import table
from redloom.session import scratch_path
from redloom.sources.sink import WriteResult
from redloom.sources.tree import scan_parquet


def read_output_chunks(
    spark: SparkSession, output: str, written: WriteResult
) -> DataFrame:
    """Read the preprocessing output, adding each row's file name (without extension) as ``piece_name``."""
    df = scan_parquet(spark, output, written.schema, "piece_name").drop("photometry")
    return with_columns(df, piece_name=strip_extension("piece_name"))


def preprocess_primary_dereddened(spark: SparkSession, folder: str) -> DataFrame:
    """Build the science table: primary detections, corrected for Galactic extinction and rounded to four decimals."""
    options = PreprocessOptions(primary_only=True, decimals=4, max_rows=130_000)
    catalog = Catalog.from_table(table(spark, folder, "raw_objects"))
    output = scratch_path(spark, "pieces")
    dust_map = open_dust_map("polar", table(spark, folder, "dust_polar"))
    return read_output_chunks(
        spark, output, write_shards(catalog, output, options, dust_map)
    )


def preprocess_magnitude_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocess a magnitude catalog, replacing non-finite values with null and rounding to two decimals."""
    catalog = Catalog.from_table(table(spark, folder, "mag_objects"))
    output = scratch_path(spark, "pieces")
    return read_output_chunks(
        spark, output, write_shards(catalog, output, PreprocessOptions(decimals=2))
    )


def preprocess_custom_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Convert aperture fluxes to magnitudes, using custom name templates for input columns, output columns and files."""
    options = PreprocessOptions(
        force_flux=True,
        flux_template="{band}_gaap1p0flux",
        flux_error_template="{band}_gaap1p0fluxerr",
        mag_template="{band}magnitude",
        mag_error_template="{band}error",
        output_template="{fname}-{idx}.pq",
        max_rows=500_000,
    )
    catalog = Catalog.from_table(table(spark, folder, "raw_objects"))
    output = scratch_path(spark, "pieces")
    df = scan_parquet(
        spark, output, write_shards(catalog, output, options).schema, "out_file"
    )
    return df.select(*ROW_KEY, "objectid", *options.mag_columns, "out_file")


def split_files_evenly(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the split of each raw file into nearly equal chunks of at most 100 rows."""
    return plan_file_splits(table(spark, folder, "raw_objects"), max_rows=100)


def standardize_nested_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the sample with a nested external schema as a flat table with standard column names."""
    flattened = standardize(table(spark, folder, "nested_objects"))
    output = scratch_path(spark, "standardized")
    flattened.write.parquet(output)
    return spark.read.schema(flattened.schema).parquet(output)


def cleaning_cut_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the objects remaining in each raw file after each successive quality cut."""
    return cleaning.count_rows_after_cuts(
        preprocess(table(spark, folder, "raw_objects"))
    )


def sky_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each object's Galactic coordinates, polar image cell (size 128) and HEALPix index (nside 64)."""
    galactic = sky.add_galactic_coordinates(table(spark, folder, "raw_objects"))
    with_pixels = sky.add_healpix_index(
        sky.add_polar_image_coordinates(galactic, size=128), nside=64
    )
    return with_pixels.select(
        *ROW_KEY, "glon", "glat", "hemisphere", "ix", "iy", "pixel"
    )


def reddening_from_polar_map(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate the reddening at each raw object's position from the polar dust map."""
    objects = table(spark, folder, "raw_objects").select(
        *ROW_KEY, "coord_ra", "coord_dec"
    )
    return (
        PolarMap(table(spark, folder, "dust_polar"))
        .attach(objects)
        .select(*ROW_KEY, "ebv")
    )


def deredden_with_pixel_map(spark: SparkSession, folder: str) -> DataFrame:
    """Deredden the magnitude catalog with the equal-area dust map, preserving sentinel values for missing bands."""
    objects = preprocess(table(spark, folder, "mag_objects"))
    with_ebv = PixelMap(table(spark, folder, "dust_pixels")).attach(objects)
    return deredden(with_ebv).select(*ROW_KEY, "ebv", *MAG_COLUMNS, *MAG_ERROR_COLUMNS)


def estimator_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build ML features from the magnitude catalog: impute missing bands with magnitude limits and add colours."""
    return features.build_ml_features(table(spark, folder, "mag_objects"), ROW_KEY)


def fit_fluxes(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the magnitude catalog to the per-band fluxes and weights used for template fitting."""
    return features.compute_band_fluxes(table(spark, folder, "mag_objects"), ROW_KEY)


def train_validation_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the labelled sample deterministically by object into 75% training and 25% validation."""
    labelled = table(spark, folder, "spec_objects").filter(features.is_labelled())
    return features.with_train_validation_split(labelled).select(
        "objectid", "redshift", "subset"
    )


def approx_magnitude_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate magnitude percentiles per band to measure the depth of the raw catalog."""
    return compute_magnitude_percentiles(table(spark, folder, "raw_objects"))
