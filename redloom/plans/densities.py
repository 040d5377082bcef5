"""Queries on the stored densities of earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from redloom.grid import uniform_grid
from redloom.jobs.distributions import FILE_KEY_COLUMNS, histogram_runs, stack_runs
from redloom.operators import densities, stacking
from redloom.operators.densities import RedshiftGrids
from redloom.plans.tables import table
from redloom.session import scratch_path

ROW = [*FILE_KEY_COLUMNS, "row_no"]


def _stored(spark: SparkSession, folder: str) -> tuple[DataFrame, RedshiftGrids]:
    return table(spark, folder, "stored_pdfs"), RedshiftGrids(
        table(spark, folder, "runs")
    )


def ensemble_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the result types in each stored file and count the densities that match the run's grid."""
    return densities.summarize_densities(*_stored(spark, folder), FILE_KEY_COLUMNS)


def normalize_pdfs(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each usable density to unit area, keeping the original area as a column."""
    return densities.normalize(*_stored(spark, folder)).select(*ROW, "area", "yvals")


def pdf_point_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each density's mean redshift, peak location and peak height."""
    return densities.with_point_estimates(*_stored(spark, folder)).select(
        *ROW, "z_mean", "z_peak", "peak"
    )


def regrid_pdfs(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the densities of all runs onto a common 121-point grid so they can be compared."""
    return densities.regrid(*_stored(spark, folder), uniform_grid(points=121)).select(
        *ROW, "yvals"
    )


def gaussian_pdfs_to_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate Gaussian estimates on their run's grid so they can be stacked like other densities."""
    return densities.gaussians_to_grid(*_stored(spark, folder)).select(
        *ROW, "yvals", "area"
    )


def stack_pdfs_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the usable densities in each file."""
    return (
        stacking.stack(*_stored(spark, folder), FILE_KEY_COLUMNS)
        .filter("objects > 0")
        .select(*FILE_KEY_COLUMNS, "objects", "density")
    )


def stack_run_pdfs(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's redshift distribution by grid point. The sums of its files and its total are also written."""
    totals = stack_runs(*_stored(spark, folder), scratch_path(spark, "stacks"))
    return stacking.explode_stacks(totals).select(
        "run_id", "bin", "z", "density", "objects", "skipped"
    )


def stack_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The mean redshift and the peak of each run's distribution, to two decimals."""
    pdfs, grids = _stored(spark, folder)
    totals = stacking.stack(pdfs, grids, ["run_id"], in_lanes=True).filter(
        "objects > 0"
    )
    return stacking.summarize_stacks(totals, grids).select(
        "run_id", "objects", "z_mean", "peak", "z_peak"
    )


def merge_partial_stacks(spark: SparkSession, folder: str) -> DataFrame:
    """One distribution per algorithm and grid, merged from the stored sums of all files of all runs."""
    (pdfs, grids), output = _stored(spark, folder), scratch_path(
        spark, "partial-stacks"
    )
    partials = stacking.stack(pdfs, grids, FILE_KEY_COLUMNS)
    partials.write.parquet(output)
    stored_partials = spark.read.schema(partials.schema).parquet(output)
    return stacking.merge_by_algorithm(
        stored_partials, table(spark, folder, "runs"), grids
    )


def zmode_histogram_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of each file's point estimates to help identify outlier files within a run."""
    return stacking.compute_mode_histograms(*_stored(spark, folder), FILE_KEY_COLUMNS)


def zmode_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of each run's point estimates, one row per grid interval. Also writes per-file counts."""
    totals = histogram_runs(*_stored(spark, folder), scratch_path(spark, "histograms"))
    return stacking.explode_histograms(totals).select(
        "run_id", "bin", "z_low", "z_high", "modes", "objects"
    )
