"""Jobs that end in a redshift distribution N(z)."""

import logging
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from redloom.estimators.base import RedshiftModel
from redloom.functions.expressions import with_columns, double_array, named
from redloom.operators import stacking
from redloom.operators.cleaning import MagnitudeCuts, select_science_sample
from redloom.operators.densities import RedshiftGrids
from redloom.operators.dust import DustMap
from redloom.operators.joins import salted_join, spread
from redloom.operators.preprocess import OBJECT_ID, ROW_KEY, PhotometryOptions
from redloom.operators.profiles import sample_by_key, compute_sample_size
from redloom.series import SeriesSpec
from redloom.session import materialize
from redloom.sources import sink
from redloom.sources.ensembles import (
    RESULT_TYPES,
    select_ensemble_rows,
    get_file_grids,
    open_ensembles,
    write_totals,
)

log = logging.getLogger(__name__)

FILE_KEY_COLUMNS = ["run_id", "rel_path"]
FILES_PER_CSV = 20_000


def compute_distribution_from_raw(
    raw_df: DataFrame,
    dust: DustMap | None,
    model: RedshiftModel,
    output_folder: str,
    options: PhotometryOptions = PhotometryOptions(primary_only=True),
    cuts: MagnitudeCuts = MagnitudeCuts(),
) -> DataFrame:
    """Sum the densities of a raw catalog's clean objects and return one row per grid point.

    Conversion, dereddening, cleaning, scoring and summation all run in the task that reads the rows, so
    no per-object density is stored or shuffled. The total is written as the one-row ensemble ``total.parquet``.
    """
    objects_df = select_science_sample(
        spread(raw_df.drop(*ROW_KEY, OBJECT_ID)), options, dust, cuts
    )
    total_df = materialize(stack_estimates(objects_df, model))
    write_totals(total_df, output_folder, "'total'")
    return stacking.explode_stacks(total_df).select("bin", "z", "density", "objects")


def stack_estimates(objects_df: DataFrame, model: RedshiftModel) -> DataFrame:
    """Score the objects and stack the results into a single row. Gaussians are evaluated on the model's grid.

    Each task accumulates densities as it computes them and emits one row with its partial sum.
    """
    scoring = model.scoring(objects_df.schema)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        density, count = np.zeros(len(scoring.grid)), 0
        for batch in batches:
            for rows, estimates in scoring.chunks(batch):
                density += scoring.densities(estimates).sum(axis=0)
                count += len(rows)
        yield pa.record_batch({"density": [density], "objects": [count]})

    input_df = model.looked_up(objects_df).select(*named(**scoring.inputs))
    return stacking.sum_partial_stacks(
        input_df.mapInArrow(sum_partition, "density array<double>, objects bigint"),
        scoring.grid,
    )


def approximate_distribution(
    objects_df: DataFrame,
    model: RedshiftModel,
    tolerance: float = 0.02,
    keys: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Estimate the mean density of all scorable objects from a fixed-size random sample.

    The estimated CDF is within ``tolerance`` of the true CDF everywhere, with a failure probability of 1e-9.
    The ``objects`` column is the exact count. Rows are sampled by hashing their unique ``keys``.
    """
    scorable_df = model.scorable(objects_df)
    n_objects = scorable_df.count()
    fraction = compute_sample_size(tolerance, model.settings.nzbins) / max(n_objects, 1)
    parallelism = objects_df.sparkSession.sparkContext.defaultParallelism
    total_df = stack_estimates(
        sample_by_key(scorable_df, keys, fraction).repartition(parallelism, *keys),
        model,
    )
    mean_columns = named(
        density="density / greatest(objects, 1)", objects=f"{n_objects}L"
    )
    return stacking.explode_stacks(total_df).select("bin", "z", *mean_columns)


def stack_runs(
    densities_df: DataFrame,
    grids: RedshiftGrids,
    output_folder: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Sum the valid densities per file and per run in a single pass.

    Writes ``run-<id>/stacked_pdfs-<n>.csv`` with one line per file, and the run's total as the one-row
    ensemble ``run-<id>/total``. Returns the totals with their ``xvals``.
    """
    return _write_stacks(
        stacking.stack(densities_df, grids, FILE_KEY_COLUMNS),
        grids,
        output_folder,
        file_format,
    )


def histogram_runs(
    estimates_df: DataFrame, grids: RedshiftGrids, output_folder: str
) -> DataFrame:
    """Compute histograms of the point estimates per file and per run, binned on the run's grid.

    Writes ``run-<id>/stacked_zmodes-<n>.csv`` with one line per file. Returns the totals with their ``xvals``.
    """
    return _write_histograms(
        stacking.compute_mode_histograms(estimates_df, grids, FILE_KEY_COLUMNS),
        grids,
        output_folder,
    )


def summarize_ensembles(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    run_id: int = 0,
    patterns: Sequence[str] = (),
) -> DataFrame:
    """Stack and histogram one run's output folder, and return its mean and peak redshift.

    Only the result columns are read, in a single scan. Gaussians and series are evaluated on the grid. Raises
    ``ValueError`` if the files use different grids, which cannot be summed, or come from different estimation runs.
    """
    catalog = open_ensembles(spark, input_path, patterns, list(RESULT_TYPES))
    provenance = {name: f"properties['{name}']" for name in ("fingerprint", "series")}
    files_df = catalog.files.select("source_file", *named(**provenance))
    variants = (
        RedshiftGrids(get_file_grids(catalog), ["source_file"])
        .attach(files_df)
        .select("xvals", *provenance)
        .distinct()
        .take(2)
    )
    if not variants:
        raise ValueError(f"{input_path} holds no ensembles")
    if len(variants) > 1:
        mismatch = (
            "on different grids"
            if variants[0].xvals != variants[1].xvals
            else "of different estimations"
        )
        raise ValueError(f"{input_path} holds ensembles {mismatch}")
    grid = np.array(variants[0].xvals)
    run_id_expr = f"bigint({int(run_id)})"
    grids = RedshiftGrids(
        spark.sql(f"SELECT {run_id_expr} AS run_id, {double_array(grid)} AS xvals")
    )
    ensemble_df = with_columns(
        select_ensemble_rows(catalog), run_id=run_id_expr, rel_path="source_file"
    )
    series = SeriesSpec.from_json(variants[0].series) if variants[0].series else None
    partials_df = materialize(
        stacking.compute_partial_summaries(ensemble_df, grid, FILE_KEY_COLUMNS, series)
    )

    modes_df = with_columns(partials_df.filter("with_mode > 0"), objects="with_mode")
    _write_histograms(
        stacking.sum_arrays(
            modes_df, FILE_KEY_COLUMNS, "modes", ["objects", "outside"]
        ),
        grids,
        output_folder,
    )
    stacks_df = stacking.sum_arrays(
        partials_df, FILE_KEY_COLUMNS, "density", ["objects", "skipped"]
    )
    totals_df = _write_stacks(stacks_df, grids, output_folder, catalog.file_format)
    return stacking.summarize_stacks(totals_df.drop("xvals"), grids)


def _write_stacks(
    per_file_df: DataFrame, grids: RedshiftGrids, folder: str, file_format: str
) -> DataFrame:
    per_file_df = materialize(with_columns(per_file_df, n_files="1L"))
    per_run_df = stacking.sum_arrays(
        per_file_df, ["run_id"], "density", ["objects", "skipped", "n_files"]
    )
    per_run_df = materialize(
        grids.attach(per_run_df.filter("objects > 0")).select(
            *per_run_df.columns, "xvals"
        )
    )
    _write_per_file(
        per_file_df.filter("objects > 0"), per_run_df, "density", folder, "stacked_pdfs"
    )
    write_totals(per_run_df, folder, "concat('run-', run_id, '/total')", file_format)
    return per_run_df


def _write_histograms(
    per_file_df: DataFrame, grids: RedshiftGrids, folder: str
) -> DataFrame:
    per_file_df = materialize(with_columns(per_file_df, n_files="1L"))
    per_run_df = stacking.sum_arrays(
        per_file_df, ["run_id"], "modes", ["objects", "outside", "n_files"]
    )
    per_run_df = materialize(
        grids.attach(per_run_df).select(*per_run_df.columns, "xvals")
    )
    _write_per_file(per_file_df, per_run_df, "modes", folder, "stacked_zmodes")
    return per_run_df


def _write_per_file(
    per_file_df: DataFrame,
    per_run_df: DataFrame,
    value_column: str,
    folder: str,
    prefix: str,
) -> None:
    """Write each run's per-file rows, hash-partitioned into CSV files of about ``FILES_PER_CSV`` lines each."""
    part_counts_df = per_run_df.selectExpr(
        "run_id", f"ceil(n_files / {FILES_PER_CSV}) AS parts"
    )
    path_expr = (
        f"concat('run-', run_id, '/{prefix}-', pmod(xxhash64(rel_path), parts), '.csv')"
    )
    df = salted_join(per_file_df, part_counts_df, ["run_id"]).select(
        "rel_path", value_column, "objects", *named(**{sink.PATH: path_expr})
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    result = sink.write_files(
        sink.partition_and_sort(df, ["rel_path"], parallelism), folder, sink.write_csv
    )
    log.info("Wrote the %s of %d files to %s", prefix, result.rows, folder)
