"""End-to-end tests for preprocessing, cleaning and standardizing catalog directories."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from redloom.catalog import Catalog
from redloom.jobs.preprocess import (
    PreprocessOptions,
    clean_folder,
    preprocess_folder,
    write_shards,
)
from redloom.operators.dust import PixelMap, deredden
from redloom.operators.preprocess import PhotometryOptions, preprocess
from redloom.plans import catalogs_sql
from redloom.plans.catalogs import read_output_chunks
from redloom.plans.tables import table
from redloom.sources import sink
from redloom.sources.hdf5_format import open_datasets
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.files import (
    read_parquet_files,
    fluxes,
    make_id_columns,
    make_magnitude_columns,
    list_visible_files,
    write,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that preprocesses the ``in`` directory into ``out`` and reads back the output files."""

    def run_preprocess(patterns=(), dust=None, into="out", **options):
        preprocess_folder(
            spark,
            f"{tmp_path}/in",
            f"{tmp_path}/{into}",
            PreprocessOptions(**options),
            dust,
            patterns,
        )
        return read_parquet_files(tmp_path / into)

    return run_preprocess


def test_converts_valid_and_invalid_fluxes(spark):
    raw_df = spark.createDataFrame(
        pa.table(fluxes(6) | {"u_cModelFlux": [1000.0, 0.0, -5.0, inf, nan, None]})
    )
    actual = [(row.mag_u, row.magerr_u) for row in preprocess(raw_df).collect()]
    assert actual[0] == pytest.approx((23.9, 0.010857362))
    assert actual[2] == (None, pytest.approx(-2.171472410))
    assert [actual[k] for k in (1, 3, 4, 5)] == [(None, None)] * 4


def test_rounding_matches_numpy(spark):
    values = np.arange(16_000, 26_000) / 1000
    objects_df = spark.createDataFrame(
        pa.table(make_magnitude_columns(len(values)) | {"mag_r": values})
    )
    rounded_df = preprocess(objects_df, PhotometryOptions(decimals=2))
    assert np.array_equal(rounded_df.toArrow()["mag_r"], np.round(values, 2))
    assert (
        preprocess(rounded_df, PhotometryOptions(decimals=2)).collect()
        == rounded_df.collect()
    )


def test_dereddening_preserves_sentinel_values_and_magnitude_errors(spark):
    columns = make_magnitude_columns(3, 23.9) | {
        "mag_u": [23.9, 99.0, -99.0],
        "ebv": [0.1, 0.1, None],
    }
    rows = deredden(spark.createDataFrame(pa.table(columns))).collect()
    assert rows[0][:7] == pytest.approx(
        (23.419, 23.536, 23.630, 23.694, 23.742, 23.769, 0.05)
    )
    assert (rows[1].mag_u, rows[2].mag_u, rows[2].mag_g) == (99.0, -99.0, None)


@pytest.mark.parametrize("row_group_size", [100, 3])
def test_sharding_is_even_and_preserves_row_order_and_directory_layout(
    run, tmp_path, session_settings, row_group_size
):
    session_settings({"spark.sql.files.maxPartitionBytes": "2000"})
    wide_columns = make_id_columns(10) | fluxes(10) | {"notes": ["x"] * 10}
    write(
        tmp_path / "in/deep field/a.v2.parq",
        wide_columns,
        row_group_size=row_group_size,
    )
    write(
        tmp_path / "in/b.parq",
        make_id_columns(9) | fluxes(9),
        row_group_size=row_group_size,
    )
    assert {name: columns["objectId"] for name, columns in run(max_rows=4).items()} == {
        "b-part0.parquet": [0, 1, 2],
        "b-part1.parquet": [3, 4, 5],
        "b-part2.parquet": [6, 7, 8],
        "deep field/a.v2-part0.parquet": [0, 1, 2, 3],
        "deep field/a.v2-part1.parquet": [4, 5, 6, 7],
        "deep field/a.v2-part2.parquet": [8, 9],
    }


@pytest.mark.parametrize("huge", [False, True])
def test_table_with_row_number_gaps_is_sharded_by_rank(
    spark, odd_tables, tmp_path, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    catalog = Catalog.from_table(table(spark, odd_tables, "raw_objects"))
    df = read_output_chunks(
        spark,
        str(tmp_path),
        write_shards(catalog, str(tmp_path), PreprocessOptions(max_rows=11)),
    )
    expected_sql = f"SELECT source_file, row_no, piece_name FROM ({catalogs_sql.assign_chunks_sql('FROM raw_objects', 11)})"
    assert_same_rows(
        df.select("source_file", "row_no", "piece_name"),
        run_duckdb_query(odd_tables, expected_sql),
    )
    assert all(
        shard["row_no"] == sorted(shard["row_no"])
        for shard in read_parquet_files(tmp_path).values()
    )


def test_sharding_precedes_primary_filter_and_skips_empty_shards(run, tmp_path):
    flags = [True, False, None, False, True, True]
    write(
        tmp_path / "in/a.pq",
        make_id_columns(6) | fluxes(6) | {"detect_isPrimary": flags},
    )
    actual = run(max_rows=2, primary_only=True, output_template="{fname}_{idx:03d}.pq")
    assert {name: columns["objectId"] for name, columns in actual.items()} == {
        "a_000.pq": [0],
        "a_002.pq": [4, 5],
    }


def test_preprocessing_uses_per_file_schema(run, tmp_path, caplog):
    write(
        tmp_path / "in/mag/is_flux.pq",
        make_id_columns(2) | fluxes(2) | {"detect_isPrimary": [True, False]},
    )
    write(
        tmp_path / "in/flux/is_mag.pq",
        {
            name: np.float32(values)
            for name, values in make_magnitude_columns(2).items()
        },
    )
    write(
        tmp_path / "in/both.pq",
        make_id_columns(1) | fluxes(1) | make_magnitude_columns(1, 21.0),
    )
    write(tmp_path / "in/empty.pq", {"anything": pa.array([], pa.string())})
    actual = run(primary_only=True)
    assert {
        name: (columns["photometry"], columns["mag_i"])
        for name, columns in actual.items()
    } == {
        "both-part0.parquet": (["magnitude"], [21.0]),
        "flux/is_mag-part0.parquet": (["magnitude"] * 2, [22.0, 22.0]),
        "mag/is_flux-part0.parquet": (["flux"], [23.9]),
    }
    assert not {"objectId", "coord_ra", "detect_isPrimary"} & set(
        actual["flux/is_mag-part0.parquet"]
    )
    assert "coord_ra, which is absent from flux/is_mag.pq" in caplog.text
    assert run(patterns=["b*.pq"], into="forced", force_flux=True)[
        "both-part0.parquet"
    ]["mag_i"] == [23.9]


def test_small_files_share_partitions_without_mixing_rows(
    spark, run, tmp_path, session_settings, monkeypatch
):
    def spy_write_files(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return write_files(df, *args)

    write_files = sink.write_files
    partition_counts = []
    monkeypatch.setattr(sink, "write_files", spy_write_files)
    session_settings({"spark.sql.files.maxPartitionBytes": "8m"})
    num_cores = spark.sparkContext.defaultParallelism
    for file_index in range(10 * num_cores):
        edge_case_columns = {
            "objectId": [file_index, file_index, None],
            "mag_u": [None, inf, 21.0],
        }
        write(
            tmp_path / f"in/{file_index}.pq",
            make_magnitude_columns(3) | edge_case_columns,
        )
    write(tmp_path / "in/empty.pq", {"anything": pa.array([], pa.string())})
    assert {
        name: (columns["objectId"], columns["mag_u"]) for name, columns in run().items()
    } == {
        f"{file_index}-part0.parquet": (
            [file_index, file_index, None],
            [None, None, 21.0],
        )
        for file_index in range(10 * num_cores)
    }
    assert (
        partition_counts[0] <= 2 * num_cores
        and spark.conf.get("spark.sql.files.openCostInBytes", None) is None
    )


def test_preprocessing_avoids_per_row_path_parsing_and_limits_codegen_method_size(
    spark, tmp_path, monkeypatch
):
    def spy_write_files(df, *args):
        assert (
            "substring_index" not in df._jdf.queryExecution().optimizedPlan().toString()
        )
        assert df.sparkSession.conf.get(limit_key) == "8000"
        return write_files(df, *args)

    write_files = sink.write_files
    session = spark.newSession()
    limit_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.unset(limit_key)
    monkeypatch.setattr(sink, "write_files", spy_write_files)
    stems = {
        "a.b.pq": "a.b",
        "v1.0/bare": "v1.0/bare",
        "dot.": "dot",
        "größe.pärq": "größe",
    }
    for file_index, name in enumerate(stems):
        write(
            tmp_path / "in" / name,
            make_magnitude_columns(2) if file_index % 2 else fluxes(2),
        )
    preprocess_folder(session, f"{tmp_path}/in", f"{tmp_path}/out")
    actual = {
        name: columns["source_file"]
        for name, columns in read_parquet_files(tmp_path / "out").items()
    }
    assert actual == {
        f"{stem}-part0.parquet": [name] * 2 for name, stem in stems.items()
    }
    assert session.conf.get(limit_key, None) is None


def test_files_with_same_stem_are_merged_without_losing_rows(run, tmp_path):
    write(tmp_path / "in/a.pq", make_magnitude_columns(2))
    write(tmp_path / "in/a.parq", make_id_columns(3) | fluxes(3))
    (shard,) = run().values()
    assert sorted(
        zip(shard["source_file"], shard["row_no"], shard["objectId"]), key=str
    ) == [
        ("a.parq", 0, 0),
        ("a.parq", 1, 1),
        ("a.parq", 2, 2),
        ("a.pq", 0, None),
        ("a.pq", 1, None),
    ]


def test_column_name_case_is_preserved_in_parquet_and_hdf5(spark, run, tmp_path):
    write(tmp_path / "in/a.pq", make_id_columns(1) | fluxes(1))
    preprocess_folder(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/hdf5",
        PreprocessOptions(output_format="hdf5"),
    )
    with open(tmp_path / "hdf5/a-part0.hdf5", "rb") as stream:
        assert {"objectId", "detect_isPrimary"} <= set(open_datasets(stream)) & set(
            run()["a-part0.parquet"]
        )


def test_rerunning_preprocessing_does_not_duplicate_rows(run, tmp_path):
    write(tmp_path / "in/a.pq", fluxes(300))
    first_output = run(max_rows=100)
    with pytest.raises(
        ValueError, match="a-part0.parquet, which comes from other options or inputs"
    ):
        run(max_rows=300)
    write(tmp_path / "in/new.pq", fluxes(1))
    assert list(run(max_rows=100)) == [*first_output, "new-part0.parquet"]
    write(tmp_path / "in/a.pq", fluxes(100))
    with pytest.raises(ValueError, match="other options or inputs"):
        run(max_rows=100)
    assert (
        sum(
            len(shard["mag_i"])
            for shard in read_parquet_files(tmp_path / "out").values()
        )
        == 301
    )


def test_empty_input_produces_no_output(run, tmp_path):
    write(tmp_path / "in/empty.pq", {"anything": pa.array([], pa.string())})
    assert run() == {}


def test_invalid_input_is_reported_by_file_name_before_writing(spark, run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run()
    write(tmp_path / "in/good.pq", make_magnitude_columns(1))
    with pytest.raises(ValueError, match="Fluxes are forced, but good.pq"):
        run(force_flux=True)
    with pytest.raises(ValueError, match="Cannot deredden good.pq"):
        run(dust=PixelMap(spark.range(12).selectExpr("id AS pixel", "0.1D AS ebv")))
    write(tmp_path / "in/sub/short.pq", dict(list(fluxes(1).items())[:11]))
    with pytest.raises(ValueError, match="neither .* in sub/short.pq"):
        run()
    (tmp_path / "in/notes.txt").write_text("made up for the test; not a catalog")
    with pytest.raises(ValueError, match="Cannot read .* notes.txt"):
        run()
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "options",
    [
        {"max_rows": 1.5},
        {"max_rows": "9"},
        {"max_rows": 0},
        {"output_template": "{fname}.pq"},
    ],
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        PreprocessOptions(**options)


@pytest.mark.parametrize("rows_per_task", [100, 3])
def test_cleaning_preserves_file_names_and_uses_per_file_schema(
    spark, tmp_path, caplog, rows_per_task
):
    mixed_columns = make_id_columns(10) | make_magnitude_columns(10)
    overrides = [
        ("mag_i", 24.5),
        ("mag_u", 16.0),
        ("mag_y", 26.0),
        ("coord_ra", nan),
        ("magerr_g", inf),
    ]
    overrides += [
        ("objectId", None),
        ("detect_isPrimary", None),
        ("detect_isPrimary", False),
        ("magerr_r", -1.0),
    ]
    for row_index, (name, value) in enumerate(overrides):
        mixed_columns[name][row_index] = value
    write(tmp_path / "in/x/mixed.pq", mixed_columns)
    write(
        tmp_path / "in/no_ids.pq",
        make_id_columns(2)
        | make_magnitude_columns(2)
        | {"objectId": pa.nulls(2, pa.int64())},
    )
    write(tmp_path / "in/bare.pq", make_magnitude_columns(1))
    write(
        tmp_path / "in/faint.pq", make_id_columns(2) | make_magnitude_columns(2, 99.0)
    )
    caplog.set_level("INFO")
    write_result = clean_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), rows_per_task=rows_per_task
    )

    actual = {
        name: columns["row_no"]
        for name, columns in read_parquet_files(tmp_path / "out").items()
    }
    assert actual == {
        "bare.pq": [0],
        "faint.pq": [],
        "no_ids.pq": [0, 1],
        "x/mixed.pq": [7, 8, 9],
    }
    assert write_result.rows == 6 and "Read 4 files" in caplog.text
    clean_folder(spark, str(tmp_path / "out"), str(tmp_path / "again"))
    assert read_parquet_files(tmp_path / "again")["x/mixed.pq"]["row_no"] == [7, 8, 9]
    assert list_visible_files(tmp_path / "again") == [
        "bare.pq",
        "faint.pq",
        "no_ids.pq",
        "x/mixed.pq",
    ]
