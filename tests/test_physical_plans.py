"""Tests for physical plan properties that affect performance at scale."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from redloom.bands import MAG_COLUMNS
from redloom.catalog import IN_ORDER_COLUMN
from redloom.jobs.distributions import stack_estimates, summarize_ensembles
from redloom.operators import joins
from redloom.operators.cleaning import clean, select_science_sample
from redloom.operators.densities import RedshiftGrids
from redloom.operators.dust import PolarMap
from redloom.operators.preprocess import PhotometryOptions
from redloom.plans import catalogs, densities, pool, runs
from redloom.plans.estimation import build_flat_prior_model
from redloom.plans.tables import table
from redloom.session import shared_folder
from redloom.sources import hdf5, sink
from redloom.sources.ensembles import read_ensembles, write_ensembles
from redloom.sources.storage import resolve_location
from redloom.sources.tree import read_tree
from tests.files import make_magnitude_columns, write


@pytest.fixture
def plan(capsys, session_settings):
    """Return a function that renders a DataFrame's physical plan as text."""
    session_settings(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan_text):
    """Return the names of all columns that pass through a shuffle."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_scans_prune_unused_columns(spark, small_tables, plan):
    plan_text = plan(catalogs.cleaning_cut_counts(spark, small_tables))
    assert "cmodelflux" in plan_text and not re.search(
        "flag_notes|gaap|objectid", plan_text
    )
    assert "yvals" not in plan(densities.zmode_histogram_by_file(spark, small_tables))


def test_filters_are_pushed_down_to_scan(spark, small_tables, plan):
    assert re.search(
        r"PushedFilters: .*LessThan\(mag_i,24.5\)",
        plan(clean(table(spark, small_tables, "mag_objects"))),
    )
    assert "StringStartsWith(log_file,slurm-)" in plan(
        runs.file_attempts(spark, small_tables)
    )


@pytest.mark.parametrize(
    "query",
    [densities.normalize_pdfs, densities.regrid_pdfs, densities.stack_pdfs_by_file],
)
def test_densities_are_shuffled_only_if_grids_cannot_be_broadcast(
    spark, small_tables, plan, session_settings, monkeypatch, query
):
    monkeypatch.setattr("redloom.operators.densities.FEW_GRIDS_BYTES", 0)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_text = plan(query(spark, small_tables))
    assert (
        "yvals" not in get_shuffled_columns(plan_text)
        and "BatchEvalPython" not in plan_text
    )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert "yvals" in get_shuffled_columns(plan(query(spark, small_tables)))


@pytest.mark.parametrize(
    "query",
    [
        densities.normalize_pdfs,
        densities.regrid_pdfs,
        densities.pdf_point_estimates,
        densities.gaussian_pdfs_to_grid,
    ],
)
def test_python_udfs_receive_grid_id_instead_of_full_grid(
    spark, small_tables, plan, query
):
    plan_text = plan(query(spark, small_tables))
    assert "grid_id" in plan_text and "grid_text" not in plan_text


def test_peaks_are_computed_without_python_udfs(spark, small_tables, plan):
    assert "Python" not in plan(
        densities.pdf_point_estimates(spark, small_tables).select("peak", "z_peak")
    )


def test_exported_densities_are_shuffled_without_grids(
    spark, small_tables, monkeypatch
):
    monkeypatch.setattr(sink, "write_files", lambda df, *_, **__: df)
    stored_df = table(spark, small_tables, "stored_pdfs").withColumnRenamed(
        "rel_path", "source_file"
    )
    output_df = write_ensembles(
        stored_df, RedshiftGrids(table(spark, small_tables, "runs")), "unused"
    )
    assert dict(output_df.dtypes) == {
        sink.PATH: "string",
        sink.GRID: "bigint",
        "yvals": "array<double>",
        "zmode": "double",
    }


def test_hdf5_densities_are_read_once_for_summary_and_pruned_for_point_estimates(
    spark, tmp_path, monkeypatch
):
    write(
        tmp_path / "a.pq",
        {"yvals": [[0.0, 1.0]] * 7, "zmode": [1.0] * 7, "z_mean": [0.5] * 7},
    )
    with resolve_location(spark, f"{tmp_path}/output/a.h5").writer() as stream:
        hdf5.write_ensemble(
            stream, pq.read_table(tmp_path / "a.pq").to_batches(), {"grid": "[0, 1]"}
        )
    rows_read = spark.sparkContext.accumulator(0)
    to_column = hdf5.to_column

    def spy_to_column(values, present):
        rows_read.add(len(values))
        return to_column(values, present)

    monkeypatch.setattr(hdf5, "to_column", spy_to_column)
    point_estimates_df = read_ensembles(spark, f"{tmp_path}/output", columns=["zmode"])
    assert point_estimates_df.collect()[0].asDict() == {
        "source_file": "a.h5",
        "row_no": 0,
        "zmode": 1.0,
        "xvals": [0, 1],
    }
    assert rows_read.value == 0
    summary = summarize_ensembles(
        spark, f"{tmp_path}/output", f"{tmp_path}/summary"
    ).first()
    assert summary.objects == rows_read.value == 7


def test_reading_table_does_not_modify_session_config(spark, small_tables):
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.hugeMethodLimit")
    original_conf = session.conf.getAll
    table(session, small_tables, "runs")
    assert session.conf.getAll == original_conf


def test_flux_to_distribution_pipeline_does_not_shuffle_objects(
    spark, small_tables, plan, monkeypatch
):
    raw_df = table(spark, small_tables, "raw_objects")
    dust_map = PolarMap(table(spark, small_tables, "dust_polar"))
    options = PhotometryOptions(primary_only=True)
    model = build_flat_prior_model(spark, small_tables)
    plan_text = plan(
        stack_estimates(select_science_sample(raw_df, options, dust_map), model)
    )
    assert not set(MAG_COLUMNS) & get_shuffled_columns(plan_text) and plan_text.count(
        "LOG10"
    ) == len(MAG_COLUMNS)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    assert {"_salt", *MAG_COLUMNS} <= get_shuffled_columns(
        plan(select_science_sample(raw_df, options, dust_map))
    )


def test_write_shuffles_only_files_split_across_tasks(spark, tmp_path, plan):
    def read_and_partition():
        catalog = read_tree(spark, str(tmp_path))
        return sink.partition_by_input_file(catalog.rows, catalog, rows_per_task=100)

    write(tmp_path / "whole.pq", make_magnitude_columns(10))
    assert not get_shuffled_columns(plan(read_and_partition()))
    write(tmp_path / "split.pq", make_magnitude_columns(10), row_group_size=4)
    write(
        tmp_path / "larger.pq",
        make_magnitude_columns(5000) | {"mag_u": np.arange(5000.0)},
    )
    flags = read_and_partition().select("source_file", IN_ORDER_COLUMN).collect()
    assert len(flags) == 5020 and dict(flags) == {
        "whole.pq": True,
        "split.pq": False,
        "larger.pq": True,
    }


def test_event_pairing_scans_large_logs_once(spark, odd_tables, plan):
    intervals_df = pool.pool_task_intervals(spark, odd_tables)
    intervals_df.collect()
    assert plan(intervals_df).split("== Initial Plan ==")[0].count("Scan parquet") == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(spark)
