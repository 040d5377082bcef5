"""Queries that process the raw catalog end to end in a real run folder, as a production run does."""

from pyspark.sql import DataFrame, SparkSession

from redloom.catalog import Catalog
from redloom.jobs.distributions import summarize_ensembles
from redloom.jobs.estimate import estimate_catalog
from redloom.jobs.preprocess import PreprocessOptions, write_shards
from redloom.operators.runs import validate_outputs
from redloom.plans.estimation import build_flat_prior_model
from redloom.plans.tables import table
from redloom.session import scratch_path
from redloom.sources.ensembles import read_ensembles
from redloom.sources.listing import list_run
from redloom.sources.tree import read_tree


def _create_hdf5_run(spark: SparkSession, folder: str) -> str:
    """Create a run folder with HDF5 shards of the raw catalog in ``input`` and template densities in ``output``."""
    run_dir = scratch_path(spark, "run")
    raw_catalog = Catalog.from_table(table(spark, folder, "raw_objects"))
    write_shards(
        raw_catalog, f"{run_dir}/input", PreprocessOptions(output_format="hdf5")
    )
    estimate_catalog(
        read_tree(spark, f"{run_dir}/input"),
        build_flat_prior_model(spark, folder),
        f"{run_dir}/output",
    )
    return run_dir


def estimate_hdf5_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Score the preprocessed HDF5 shards and read each raw object's point estimates from the HDF5 ensembles."""
    ensembles_df = read_ensembles(
        spark,
        f"{_create_hdf5_run(spark, folder)}/output",
        columns=["objectid", "zmode", "z_mean"],
    )
    return ensembles_df.selectExpr(
        "source_file AS rel_path", "row_no AS row_index", "objectid", "zmode", "z_mean"
    )


def validate_run_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Check from the file headers that every HDF5 input of a finished run has one output density per object."""
    return validate_outputs(list_run(spark, _create_hdf5_run(spark, folder))).drop(
        "run_id"
    )


def summarize_run_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a finished run's mean and peak redshift from its output files, and write its stacked densities."""
    run_dir = _create_hdf5_run(spark, folder)
    return summarize_ensembles(spark, f"{run_dir}/output", f"{run_dir}/summary").drop(
        "run_id"
    )
