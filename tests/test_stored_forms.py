"""Tests for compact density representations: series coefficients and fine-grid fits rebinned to a coarse grid."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from redloom.catalog import Catalog
from redloom.estimators.basis_density import BasisEstimator
from redloom.estimators.template_fit import TemplateEstimator, TemplateSettings
from redloom.grid import rebinning_matrix
from redloom.jobs.distributions import summarize_ensembles
from redloom.jobs.estimate import estimate_catalog
from redloom.plans import estimation
from redloom.plans.tables import table
from redloom.sources.ensembles import read_ensembles
from tests import brute_force as slow
from tests.brute_force import GRID, Spectra, read_rows
from tests.comparing import assert_same_rows


def reference_density(coefficients, threshold, power, grid):
    values = sum(
        c * np.sqrt((2 if j else 1) / 3) * np.cos(j * np.pi * grid / 3)
        for j, c in enumerate(coefficients)
    )
    values, segment_ids = np.maximum(values, 0), np.cumsum(values <= 0)
    bumps = [
        values * (segment_ids == segment_id)
        for segment_id in np.unique(segment_ids[values > 0])
    ]
    areas = np.trapezoid(bumps, grid)
    values = sum(
        bump
        for k, bump in enumerate(bumps)
        if k == areas.argmax() or areas[k] >= threshold * areas.sum()
    )
    return values**power / np.trapezoid(values**power, grid)


def compute_cell_means(density, grid, output_grid):
    edges = [output_grid[0], *(output_grid[:-1] + output_grid[1:]) / 2, output_grid[-1]]
    cells = [
        np.union1d([low, high], grid[(low < grid) & (grid < high)])
        for low, high in zip(edges, edges[1:])
    ]
    return [
        np.trapezoid(np.interp(cell, grid, density), cell) / np.ptp(cell)
        for cell in cells
    ]


@pytest.fixture(scope="module")
def gridded(spark, medium_tables):
    return BasisEstimator(regression_params={"rounds": 2}).fit(
        table(spark, medium_tables, "spec_objects")
    )


def test_coefficients_reproduce_densities_on_new_grid_and_modes_on_model_grid(
    spark, odd_tables
):
    result_df = estimation.estimate_series_ensembles(spark, odd_tables)
    rows_by_key = {(row.source_file, row.row_no): row for row in result_df.collect()}
    assert (
        len({(row.bump_threshold, row.sharpening) for row in rows_by_key.values()}) == 1
    )
    for input_row in read_rows(odd_tables, "mag_objects"):
        row = rows_by_key.pop((input_row["source_file"], input_row["row_no"]))
        assert row.objectid == input_row["objectid"] and row.sharpening > 0
        if not slow.detected_bands(input_row):
            assert row.coefficients is row.yvals is row.zmode is None
            continue
        series_params = row.coefficients, row.bump_threshold, row.sharpening
        assert np.allclose(
            row.yvals,
            reference_density(*series_params, 0.025 * np.arange(121)),
            rtol=0,
            atol=1e-9,
        )
        model_density = reference_density(*series_params, GRID)
        assert len(row.coefficients) <= 35 and model_density[
            round(100 * row.zmode)
        ] == pytest.approx(model_density.max(), rel=1e-12)
    assert not rows_by_key


@pytest.mark.parametrize("file_format", ["parquet", "hdf5"])
def test_series_and_gridded_ensembles_match_when_read_and_stacked(
    spark, small_tables, gridded, tmp_path, file_format
):
    catalog = Catalog.from_table(table(spark, small_tables, "mag_objects"))
    results = []
    for representation in ("interp", "flexzboost"):
        output_dir = str(tmp_path / representation)
        summary_dir = tmp_path / f"{representation}-summary"
        estimate_catalog(
            catalog,
            gridded.configured({"qp_representation": representation}),
            output_dir,
            output_format=file_format,
        )
        summarize_ensembles(spark, output_dir, str(summary_dir))
        stacked_df = read_ensembles(
            spark, str(summary_dir / "run-0" / f"total.{file_format}")
        ).select("yvals", "objects")
        estimates_df = read_ensembles(spark, output_dir, columns=["yvals", "zmode"])
        estimates_df = estimates_df.select("source_file", "row_no", "yvals", "zmode")
        results.append([estimates_df, stacked_df])
    for grid_df, series_df in zip(*results):
        assert_same_rows(series_df, grid_df.toArrow())


def test_mixed_representations_are_readable_and_series_is_smaller(
    spark, small_tables, gridded, tmp_path
):
    objects_df = table(spark, small_tables, "mag_objects").selectExpr(
        "'all' AS source_file", "* EXCEPT (source_file)"
    )
    objects_df = objects_df.dropDuplicates(["row_no"]).cache()
    for representation in ("grid", "series"):
        estimate_catalog(
            Catalog.from_table(objects_df),
            gridded.configured({"qp_representation": representation}),
            tmp_path / representation,
        )
    grid_table, series_table = (
        pq.read_table(tmp_path / representation / "all")
        for representation in ("grid", "series")
    )
    assert (
        "yvals" not in series_table.column_names
        and series_table["coefficients"].nbytes < grid_table["yvals"].nbytes / 8
    )

    coarse = (
        read_ensembles(spark, str(tmp_path), grid=GRID[::3])
        .toPandas()
        .sort_values(["source_file", "row_no"])
    )
    assert all(np.array_equal(grid, GRID[::3]) for grid in coarse.xvals) and len(
        coarse
    ) == 2 * len(grid_table)
    interpolated, evaluated = np.split(np.stack(coarse.yvals.dropna()), 2)
    assert np.allclose(
        interpolated, np.stack(grid_table["yvals"].drop_null().to_numpy())[:, ::3]
    )
    expected = (
        gridded.configured({"nzbins": 101})
        .transform(objects_df)
        .toPandas()
        .sort_values("row_no")
    )
    assert np.allclose(evaluated, np.stack(expected.yvals.dropna()))
    with pytest.raises(ValueError, match="different estimations"):
        summarize_ensembles(spark, str(tmp_path), str(tmp_path / "_summary"))


def test_coarse_bins_preserve_integrals_of_fine_grid_density(spark, any_tables):
    expected = Spectra(any_tables).estimates(
        read_rows(any_tables, "mag_objects"),
        ["source_file", "row_no", "objectid"],
        with_prior=True,
    )
    for row in expected:
        row["yvals"] = row["yvals"] and compute_cell_means(
            row["yvals"], GRID, 0.1 * np.arange(31)
        )
    assert_same_rows(
        estimation.estimate_with_model_grid(spark, any_tables),
        pa.Table.from_pylist(expected),
    )


def test_unaligned_grids_are_supported_and_fluxes_are_cached_per_fit_grid(
    spark, small_tables, tmp_path
):
    objects_df = table(spark, small_tables, "mag_objects")
    fit_grid = np.append(0.1 + 0.07 * np.arange(28), 2)
    settings = {"dz": 0.07, "zmin": 0.1, "zmax": 2, "nzbins": 12, "no_prior": True}
    estimator = TemplateEstimator(
        table(spark, small_tables, "spectral_curves"), str(tmp_path), **settings
    )
    model = estimator.fit(table(spark, small_tables, "spec_objects").drop("sed_type"))
    expected = Spectra(small_tables, fit_grid).estimates(
        read_rows(small_tables, "mag_objects"), ["source_file", "row_no"]
    )
    for row in expected:
        row["yvals"] = row["yvals"] and compute_cell_means(
            row["yvals"], fit_grid, np.linspace(0.1, 2, 12)
        )
    assert_same_rows(
        model.transform(objects_df).select(*expected[0]), pa.Table.from_pylist(expected)
    )
    for overrides, n_tables in [
        ({"nzbins": 50}, 1),
        ({"dz": 0.05}, 2),
        ({"zmax": 2.5}, 3),
    ]:
        model.configured(overrides, str(tmp_path))
        assert len(list(tmp_path.iterdir())) == n_tables


def test_rebinning_preserves_mass_of_peak_between_output_points():
    peak = 100.0 * (np.arange(301) == 104)
    assert (
        np.allclose(
            peak @ rebinning_matrix(GRID, GRID[::10]), 10.0 * (np.arange(31) == 10)
        )
        and not peak[::10].any()
    )
    assert np.array_equal(TemplateSettings(dz=0.01).fit_grid, GRID)


@pytest.mark.parametrize(
    "trainer, wrong",
    [(TemplateEstimator, {"dz": -1}), (BasisEstimator, {"qp_representation": "x"})],
)
def test_rejects_invalid_settings(trainer, wrong):
    with pytest.raises(ValueError):
        trainer(**wrong)
