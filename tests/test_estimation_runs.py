"""Tests for dataset estimation: resuming, configuration files, summaries and the CLI."""

import json
from contextlib import ExitStack
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import yaml
from pyspark.sql import functions as F

from redloom.catalog import Catalog
from redloom.cli import main
from redloom.estimators.registry import load_model
from redloom.jobs.configured import estimate_from_config, train_from_config
from redloom.jobs.distributions import summarize_ensembles
from redloom.jobs.estimate import estimate_catalog
from redloom.jobs.redshift_catalog import build_catalog
from redloom.operators.runs import paths, compute_progress, validate_outputs
from redloom.plans import catalogs_sql, run_folders
from redloom.plans.estimation import build_flat_prior_model
from redloom.plans.tables import table
from redloom.session import shared_folder
from redloom.sources import sink
from redloom.sources.ensembles import read_ensembles
from redloom.sources.hdf5_format import open_datasets
from redloom.sources.listing import list_run, output_files
from redloom.sources.storage import resolve_location
from redloom.sources.tree import read_tree
from tests.brute_force import GRID, Spectra, mean_redshift
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.files import (
    read_parquet_files,
    fluxes,
    make_id_columns,
    make_magnitude_columns,
    get_file_stamps,
    list_visible_files,
    write,
)
from tests.running import run_queries_concurrently


@pytest.fixture(scope="module")
def model(spark, small_tables):
    return build_flat_prior_model(spark, small_tables)


@pytest.fixture
def run(tmp_path):
    """Create a run folder with four input files."""
    for name, num_rows in {
        "a.pq": 2,
        "sub/b.pq": 3,
        "sub/c.pq": 1,
        "long.pq": 9,
    }.items():
        write(
            tmp_path / "input" / name,
            make_id_columns(num_rows)
            | make_magnitude_columns(num_rows)
            | {"mag_g": 22 + np.arange(num_rows) / 10},
        )
    return tmp_path


def estimate(spark, run_dir, model, folder="input", **options):
    return estimate_catalog(
        read_tree(spark, f"{run_dir}/{folder}"),
        model,
        f"{run_dir}/output",
        rows_per_task=4,
        **options,
    )


def modes(run_dir):
    return {
        name: columns["zmode"]
        for name, columns in read_parquet_files(run_dir / "output").items()
    }


def test_resume_rescores_only_missing_or_truncated_outputs(spark, run, model):
    first = estimate(spark, run, model)
    expected, stamps_before = read_parquet_files(run / "output"), get_file_stamps(
        run / "output"
    )
    assert (first.attempt, first.files_scored, first.objects) == (1, 4, 15)
    assert list(expected) == ["a.pq", "long.pq", "sub/b.pq", "sub/c.pq"]
    assert expected["long.pq"]["objectId"] == list(range(9))

    (run / "output/long.pq").unlink()
    (run / "output/sub/b.pq").write_bytes((run / "output/sub/b.pq").read_bytes()[:100])
    second = estimate(spark, run, model)
    assert (second.attempt, second.files_scored, second.files_skipped) == (2, 2, 2)
    assert read_parquet_files(run / "output") == expected
    assert [
        name
        for name, stamp in get_file_stamps(run / "output").items()
        if stamp == stamps_before[name]
    ] == ["a.pq", "sub/c.pq"]
    attempts = (
        output_files(spark, str(run / "output"))
        .select("source_file", "attempt")
        .collect()
    )
    assert dict(attempts) == {"a.pq": 1, "long.pq": 2, "sub/b.pq": 2, "sub/c.pq": 1}

    stamps_before, third = get_file_stamps(run / "output"), estimate(spark, run, model)
    assert (third.attempt, third.files_scored, third.files_skipped) == (3, 0, 4)
    assert get_file_stamps(run / "output") == stamps_before


@pytest.mark.parametrize(
    "folder", ["other", "input"], ids=["another folder", "rewritten in place"]
)
def test_rescores_changed_input_with_same_file_name_and_row_count(
    spark, tmp_path, model, folder
):
    write(tmp_path / "input/a.pq", make_magnitude_columns(2))
    estimate(spark, tmp_path, model)
    modes_before = modes(tmp_path)
    for run_dir in (tmp_path, tmp_path / "fresh"):
        write(
            run_dir / folder / "a.pq",
            make_magnitude_columns(2) | {"mag_u": [25.0, 25.0], "mag_g": [23.5, 23.5]},
        )
        assert estimate(spark, run_dir, model, folder).files_skipped == 0
    assert modes(tmp_path) == modes(tmp_path / "fresh") != modes_before


def test_table_input_rescores_only_changed_source_files(
    spark, small_tables, tmp_path, model
):
    objects_df = table(spark, small_tables, "mag_objects")
    changed_file = objects_df.first().source_file
    changed_df = objects_df.withColumn(
        "mag_g",
        F.when(objects_df.source_file == changed_file, 21.0).otherwise(
            objects_df.mag_g
        ),
    )
    catalogs = map(Catalog.from_table, [objects_df, objects_df, changed_df])
    attempts = [estimate_catalog(catalog, model, str(tmp_path)) for catalog in catalogs]
    assert [attempt.files_scored for attempt in attempts[1:]] == [0, 1]


@pytest.mark.parametrize(
    "before, after",
    [
        ([(20.0, 21.0, None)] * 2, [(24.0, 21.0, None)] * 2),
        ([(20.0, None, None)], [(None, 20.0, None)]),
        ([(20.0, 21.0, {"seeing": 1})], [(20.0, 21.0, {"seeing": 2})]),
    ],
    ids=["both copies of a row", "a value moves past a null", "inside a map"],
)
def test_table_stamp_detects_content_changes(spark, before, after):
    def compute_stamp(values):
        schema = "source_file string, row_no bigint, mag_u double, mag_g double, `site.notes` map<string, int>"
        rows = [("a.pq", 0, *row) for row in values] + [("a.pq", 1, 22.0, 22.0, None)]
        return (
            Catalog.from_table(spark.createDataFrame(rows, schema)).files.first().stamp
        )

    assert compute_stamp(before) == compute_stamp(before) != compute_stamp(after)


@pytest.mark.parametrize("file_format", ["parquet", "hdf5"])
def test_resumed_scan_does_not_open_completed_files(spark, run, file_format):
    assert (
        main(
            f"preprocess {run}/input {run}/pieces --output-format {file_format}".split()
        )
        == 0
    )
    catalog = read_tree(spark, f"{run}/pieces")
    pending = catalog.without(catalog.files.filter("n_rows != 3"))
    for name in list_visible_files(run / "pieces"):
        if not name.startswith("sub/b"):
            (run / "pieces" / name).write_bytes(b"deliberately corrupted for the test")
    assert [row.objectId for row in pending.rows.collect()] == [0, 1, 2]
    assert all("sub/b-part0" in name for name in pending.rows.inputFiles())


def test_stale_outputs_are_reported_and_not_stacked_with_current_outputs(
    spark, run, model, caplog
):
    estimate(spark, run, model)
    (run / "input/a.pq").unlink()
    assert estimate(spark, run, model.configured({"p_min": 0.1})).files_stale == 1
    assert "1 files that belong to no present input" in caplog.text
    with pytest.raises(ValueError, match="of different estimations"):
        summarize_ensembles(spark, f"{run}/output", f"{run}/summary")


def test_temp_files_from_killed_tasks_are_counted_as_leftovers(spark, run):
    with ExitStack() as open_writers:
        for name in ("a.pq", "a.pq", "sub/b.pq"):
            open_writers.enter_context(
                resolve_location(spark, f"{run}/output").data_file(name).writer()
            )
        listing = list_run(spark, str(run))
    assert compute_progress(listing).select("output_files", "leftovers").collect() == [
        (0, 2)
    ]
    assert sorted(
        row.rel_path for row in paths(listing).filter("has_leftover").collect()
    ) == ["a.pq", "sub/b.pq"]


@pytest.mark.parametrize(
    "file_format, name", [("parquet", "a.pq"), ("hdf5", "a.pq.hdf5")]
)
def test_writes_and_overwrites_single_output_file_for_any_row_count(
    spark, tmp_path, model, file_format, name
):
    for num_rows, num_bins in [(300_000, 11), (60_000, 6), (4, 21)]:
        write(
            tmp_path / "input/a.pq",
            {"objectId": np.arange(num_rows)} | make_magnitude_columns(num_rows),
            row_group_size=100_000,
        )
        catalog = read_tree(spark, f"{tmp_path}/input")
        configured_model = model.configured({"nzbins": num_bins})
        estimate_catalog(
            catalog, configured_model, f"{tmp_path}/output", ["objectid"], file_format
        )
        assert list_visible_files(tmp_path / "output") == [name]
        grouped = read_ensembles(spark, f"{tmp_path}/output").groupBy(
            F.expr("row_no = objectId"), F.size("yvals")
        )
        assert grouped.count().collect() == [(True, num_bins, num_rows)]
    assert not list(Path(shared_folder(spark)).glob("temporary-*"))


def test_table_with_sparse_row_numbers_writes_single_sorted_file(
    spark, tmp_path, model
):
    columns = {
        "source_file": ["a.pq"] * 50,
        "row_no": np.arange(50)[::-1] * 100_000,
    } | make_magnitude_columns(50)
    catalog = Catalog.from_table(spark.createDataFrame(pa.table(columns)))
    assert (
        sink.partition_by_input_file(catalog.rows, catalog, 20)
        .select(sink.RANGE)
        .distinct()
        .count()
        == 3
    )
    estimate_catalog(catalog, model, str(tmp_path), rows_per_task=20)
    assert {
        name: output["row_no"] for name, output in read_parquet_files(tmp_path).items()
    } == {"a.pq": sorted(columns["row_no"])}


def test_hdf5_ensembles_from_parquet_inputs_resume_and_join_by_position(
    spark, run, model
):
    assert [
        estimate(spark, run, model, output_format="hdf5").files_scored for _ in range(2)
    ] == [4, 0]
    assert list_visible_files(run / "output") == [
        f"{name}.hdf5" for name in list_visible_files(run / "input")
    ]
    with open(run / "output/long.pq.hdf5", "rb") as stream:
        assert open_datasets(stream)["ancil/objectId"][:].tolist() == list(range(9))
    assert {
        row.verdict for row in validate_outputs(list_run(spark, str(run))).collect()
    } == {"ok"}

    assert main(f"catalog {run}/input {run}/output {run}/catalog".split()) == 0
    columns = ["source_file", "row_no", "objectId", "coord_ra", "zmode", "z_mean"]
    expected_df = model.transform(read_tree(spark, f"{run}/input").rows).select(columns)
    assert_same_rows(
        spark.read.parquet(f"{run}/catalog").select(columns), expected_df.toArrow()
    )


def test_missing_or_incomplete_ensemble_raises_with_file_name(spark, run, model):
    estimate(spark, run, model, output_format="hdf5")
    write(run / "input/sub/c.pq", make_id_columns(2) | make_magnitude_columns(2))
    with pytest.raises(
        ValueError, match="an ensemble of 1 entries for the 2 rows of sub/c.pq"
    ):
        build_catalog(spark, f"{run}/input", f"{run}/output", f"{run}/catalog")
    (run / "output/a.pq.hdf5").unlink()
    with pytest.raises(ValueError, match="no ensemble for the 2 rows of a.pq"):
        build_catalog(spark, f"{run}/input", f"{run}/output", f"{run}/catalog")


def test_reloaded_model_resumes_and_changed_settings_restart(spark, run, model):
    estimate(spark, run, model)
    model.save(str(run / "model"))
    assert (
        estimate(spark, run, load_model(spark, str(run / "model"))).files_skipped == 4
    )

    rerun = estimate(spark, run, model.configured({"nzbins": 31}))
    assert (rerun.attempt, rerun.files_skipped) == (1, 0)
    lengths = (
        read_ensembles(spark, str(run / "output"))
        .selectExpr("size(yvals)", "size(xvals)")
        .collect()
    )
    assert lengths == [(31, 31)] * 15
    assert (
        json.loads((run / "output/_arguments.json").read_text())["arguments"][
            "settings"
        ]["nzbins"]
        == 31
    )


@pytest.mark.parametrize("file_format", ["parquet", "hdf5"])
def test_writes_output_for_file_emptied_by_cleaning(
    spark, tmp_path, model, file_format
):
    write(tmp_path / "raw/bright.pq", make_magnitude_columns(2))
    write(tmp_path / "raw/faint.pq", make_magnitude_columns(2, 27.0))
    assert (
        main(
            f"preprocess {tmp_path}/raw {tmp_path}/narrow --output-format {file_format}".split()
        )
        == 0
    )
    assert main(f"clean {tmp_path}/narrow {tmp_path}/input".split()) == 0
    assert [estimate(spark, tmp_path, model).files_scored for _ in range(2)] == [2, 0]
    validation_df = validate_outputs(list_run(spark, str(tmp_path))).select(
        "output_objects", "verdict"
    )
    assert sorted(validation_df.collect()) == [(0, "ok"), (2, "ok")]
    assert (
        read_ensembles(spark, f"{tmp_path}/output").filter("zmode IS NOT NULL").count()
        == 2
    )


def test_outputs_never_overwrite_inputs(spark, run, model):
    stamps_before = get_file_stamps(run / "input")
    with pytest.raises(ValueError, match="is the folder of the input"):
        estimate_catalog(
            read_tree(spark, f"{run}/input"), model, f"{run}/output/../input/"
        )
    assert main(["clean", f"{run}/input/a.pq", f"{run}/input"]) == 1
    assert get_file_stamps(run / "input") == stamps_before


def test_missing_input_columns_raise_with_file_name(spark, run, model):
    write(run / "input/fluxes.pq", fluxes(1))
    with pytest.raises(ValueError, match="mag_u.* missing from fluxes.pq"):
        estimate(spark, run, model)


def test_trains_and_scores_with_defaults_when_config_files_are_missing(
    spark, run, small_tables, caplog
):
    write(
        run / "training/sample.pq",
        pq.read_table(f"{small_tables}/spec_objects.parquet").to_pydict(),
    )
    (run / "basis_params.yaml").write_text(
        "regression_params: {rounds: 1, max_depth: 2}\nnot_a_setting: 1"
    )
    caplog.set_level("INFO")
    train_from_config(spark, str(run / "train.yaml"))
    assert (
        estimate_from_config(
            spark, str(run / "estimate.yaml"), comment="first try"
        ).objects
        == 15
    )

    assert (run / "estimator_basis.model").is_file() and list_visible_files(
        run / "output"
    ) == list_visible_files(run / "input")
    assert (
        "Ignoring unknown parameters: not_a_setting" in caplog.text
        and "nzbins=301" in caplog.text
    )
    record = yaml.safe_load((run / "run_record.yaml").read_text())
    assert (record["process_name"], record["algorithm"], record["comment"]) == (
        run.name,
        "basis",
        "first try",
    )
    assert record["user"] and record["started_at"] < record["finished_at"]


@pytest.mark.parametrize(
    "config, error, message",
    [
        ("algorithm: tarot", ValueError, "Unknown algorithm 'tarot'"),
        ("bins: 30.5", ValueError, "bins must be of the type int"),
        ("param_file: nowhere.yaml", ValueError, "Cannot read .*nowhere.yaml"),
        ("param_file: input/a.pq", ValueError, "Cannot read .*a.pq"),
        ("calib_file: nowhere", FileNotFoundError, "no model at"),
        ("calib_file: input/a.pq", ValueError, "not a saved model"),
        ("algorithm: forest", ValueError, "model of the algorithm template"),
        ("output_format: fits", ValueError, "Unknown output format 'fits'"),
        (
            "params: {spectra_file: none.list}",
            FileNotFoundError,
            "no list of templates at",
        ),
        ("inputdir: nowhere", FileNotFoundError, "nowhere does not exist"),
    ],
)
def test_rejects_invalid_config(spark, run, model, config, error, message):
    model.save(str(run / "model"))
    merged_config = {"algorithm": "bpz", "calib_file": "model"} | yaml.safe_load(config)
    (run / "estimate.yaml").write_text(yaml.safe_dump(merged_config))
    with pytest.raises(error, match=message):
        estimate_from_config(spark, str(run / "estimate.yaml"))
    assert not (run / "output").exists()


def test_loads_template_names_from_file(spark, run, model):
    model.save(str(run / "model"))
    (run / "mine.list").write_text("galaxy_5  # the first\n\ngalaxy_2\n")
    (run / "bpz_params.yaml").write_text("{spectra_file: mine.list, madau_flag: 'yes'}")
    estimate_from_config(
        spark, f"{run}/estimate.yaml", algorithm="bpz", calib_file="model"
    )
    settings = yaml.safe_load((run / "run_record.yaml").read_text())["settings"]
    assert (settings["templates"], settings["madau_flag"]) == (
        ["galaxy_5", "galaxy_2"],
        True,
    )


def write_ensemble(path, grid, columns):
    write(
        path,
        pa.table(columns, metadata={"redloom": json.dumps({"grid": json.dumps(grid)})}),
    )


def test_summarizes_output_folder(spark, tmp_path):
    grid = [0.0, 1.0, 2.0, 3.0]
    output_dir = tmp_path / "output"
    summary_dir = tmp_path / "summary"
    write_ensemble(
        output_dir / "a.pq",
        grid,
        {"yvals": [[0, 1, 0, 0], [0, 0.5, 0.5, 0]], "zmode": [1.0, 1.0]},
    )
    write_ensemble(
        output_dir / "deep/b,c.pq",
        grid,
        {"yvals": [[0, 0, 0, 2.0], None], "zmode": [3.0, None]},
    )
    (summary,) = summarize_ensembles(
        spark, str(output_dir), str(summary_dir), run_id=5
    ).collect()
    assert (
        summary.objects,
        summary.skipped,
        summary.z_mean,
        summary.peak,
        summary.z_peak,
    ) == (3, 1, 1.83, 0.67, 3.0)

    sums, counts = (
        (summary_dir / f"run-5/stacked_{kind}-0.csv").read_text().splitlines()
        for kind in ("pdfs", "zmodes")
    )
    assert sums == [
        "rel_path,0,1,2,3,objects",
        "a.pq,0.0,1.5,0.5,0.0,2",
        '"deep/b,c.pq",0.0,0.0,0.0,2.0,1',
    ]
    assert counts == ["rel_path,0,1,2,objects", "a.pq,0,2,0,2", '"deep/b,c.pq",0,0,1,1']
    (total,) = read_ensembles(spark, str(summary_dir / "run-5/total.parquet")).collect()
    assert (total.yvals, total.xvals, total.objects) == ([0, 1.5, 0.5, 2], grid, 3)

    write_ensemble(
        output_dir / "other.pq", [0.0, 0.5, 1.0, 1.5], {"yvals": [[1.0] * 4]}
    )
    with pytest.raises(ValueError, match="different grids"):
        summarize_ensembles(spark, str(output_dir), str(summary_dir))


def test_gaussian_outputs_are_stacked_on_their_grid(spark, tmp_path):
    gaussians = {"gauss_mean": [1.0, 2.0, None], "gauss_std": [0.1, 0.2, None]}
    write_ensemble(tmp_path / "output/a.pq", GRID.tolist(), gaussians)
    (summary,) = summarize_ensembles(
        spark, str(tmp_path / "output"), str(tmp_path / "summary")
    ).collect()
    assert (summary.objects, summary.skipped, summary.z_mean, summary.z_peak) == (
        2,
        1,
        1.5,
        1.0,
    )


def test_hdf5_run_matches_brute_force_reference(spark, any_tables):
    spectra = Spectra(any_tables)
    chunks_sql = catalogs_sql.assign_chunks_sql(
        catalogs_sql.flux_to_magnitude_sql("cmodelflux"), 150_000
    )
    objects = run_duckdb_query(
        any_tables, f"FROM ({chunks_sql}) ORDER BY piece_name, row_no"
    ).to_pylist()
    densities = list(map(spectra.density, objects))
    queries = (
        run_folders.estimate_hdf5_dataset,
        run_folders.validate_run_folder,
        run_folders.summarize_run_folder,
    )
    estimates, validation, summary = map(
        run_queries_concurrently(spark, any_tables, queries), queries
    )

    actual = estimates.sort_by(
        [("rel_path", "ascending"), ("row_index", "ascending")]
    ).to_pydict()
    assert actual["rel_path"] == [row["piece_name"] + ".hdf5" for row in objects]
    assert actual["objectid"] == [row["objectid"] for row in objects]
    assert actual["z_mean"] == pytest.approx(
        [None if p is None else mean_redshift(p) for p in densities]
    )

    assert set(validation["verdict"].to_pylist()) == {"ok"}
    assert sum(validation["output_objects"].to_pylist()) == len(objects)

    valid_densities = [density for density in densities if density is not None]
    assert summary["objects"].to_pylist() == [len(valid_densities)]
    assert summary["z_mean"].to_pylist() == [
        round(mean_redshift(sum(valid_densities)), 2)
    ]


def test_cli_builds_distribution_from_raw_files(spark, small_tables, tmp_path, capsys):
    raw_path, dust_path, curves_path, sample_path = (
        f"{small_tables}/{name}.parquet"
        for name in ("raw_objects", "dust_polar", "spectral_curves", "spec_objects")
    )
    options = f"--primary-only --dust sfd {dust_path}"
    for command in [
        f"preprocess {raw_path} {tmp_path}/narrow --max-rows 300 --output-format hdf5 {options}",
        f"clean {tmp_path}/narrow {tmp_path}/input",
        f"count-rows {tmp_path}/input --save {tmp_path}/counts",
        f"train {tmp_path}/train.yaml --set algorithm=template --set curves={curves_path} --set inputfile={sample_path}",
        f"estimate {tmp_path}/estimate.yaml --set algorithm=template",
        f"check-run {tmp_path} --save {tmp_path}/faults",
        f"stack {tmp_path}/output {tmp_path}/stacks",
        f"distribution {raw_path} {tmp_path}/estimator_template.model {tmp_path}/direct {options}",
    ]:
        assert main(command.split()) == 0, command
    assert list_visible_files(tmp_path / "output") == [
        f"raw_objects-part{k}.hdf5" for k in range(3)
    ]
    assert (
        "z_mean" in capsys.readouterr().out
        and pq.read_table(tmp_path / "faults").num_rows == 0
    )
    staged = read_ensembles(spark, f"{tmp_path}/stacks/run-0/total.hdf5").first()
    direct = read_ensembles(spark, f"{tmp_path}/direct").first()
    assert (
        staged.objects
        == direct.objects
        == pq.read_table(tmp_path / "counts")["total_rows"][0].as_py()
        > 0
    )
    assert staged.yvals == pytest.approx(direct.yvals)
    assert main(["clean", f"{tmp_path}/nowhere", f"{tmp_path}/other"]) == 1
