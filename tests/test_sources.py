"""I/O tests for directory trees, HDF5 files, text logs and keyed tables."""

import io
import json
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark import TaskContext

from redloom.catalog import Catalog
from redloom.jobs.preprocess import export_hdf5, standardize_folder
from redloom.sources import hdf5, sink
from redloom.sources.ensembles import read_ensembles
from redloom.sources.hdf5_format import open_datasets, write_datasets
from redloom.sources.listing import count_file_rows, list_run
from redloom.sources.spool import spooled
from redloom.sources.storage import resolve_location
from redloom.sources.text_logs import read_lines, read_logs
from redloom.sources.tree import read_group, read_tree
from tests.files import read_parquet_files, list_visible_files, write
from tests.odd_tables import FILE_NAMES

SAMPLE_DATASETS = {
    "photometry/id": np.arange(5),
    "photometry/mag_err_u_lsst": np.float32([0.5, np.nan, np.inf, 99, -99]),
    "photometry/flags/primary": np.array([True, False, True, True, False]),
    "names": np.array([b"a", b"bcd"]),
}


def write_hdf5(path, datasets):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "wb") as stream:
        write_datasets(stream, datasets)


def read_hdf5(path):
    with open(path, "rb") as stream:
        return {name: dataset[:] for name, dataset in open_datasets(stream).items()}


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.from_regex(r"(g[12é]/){0,2}d[a-z ]{0,12}", fullmatch=True),
        arrays(
            st.sampled_from(["<f8", ">f4", "i8", "u2", "?", "S6"]),
            array_shapes(max_dims=2, min_side=0),
        ),
        max_size=30,
    )
)
def test_arbitrary_arrays_round_trip_through_hdf5(datasets):
    stream = io.BytesIO()
    write_datasets(stream, datasets)
    actual = open_datasets(stream)
    assert set(actual) == set(datasets)
    for name, values in datasets.items():
        np.testing.assert_array_equal(actual[name][:], values)
        np.testing.assert_array_equal(actual[name][1:3], values[1:3])


def test_hdf5_files_round_trip_through_h5py(tmp_path):
    h5py = pytest.importorskip("h5py")
    write_hdf5(tmp_path / "ours.h5", SAMPLE_DATASETS)
    for compression in (None, "gzip"):
        with h5py.File(tmp_path / "ours.h5") as redloom_file, h5py.File(
            tmp_path / "theirs.h5", "w"
        ) as h5py_file:
            for name in SAMPLE_DATASETS:
                h5py_file.create_dataset(
                    name, data=redloom_file[name][:], compression=compression
                )
        np.testing.assert_equal(read_hdf5(tmp_path / "theirs.h5"), SAMPLE_DATASETS)


def test_read_group_loads_datasets_as_columns_across_row_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hdf5, "ROWS_PER_RANGE", 3)
    monkeypatch.setattr(hdf5, "ROWS_PER_BATCH", 2)
    write_hdf5(tmp_path / "a.h5", SAMPLE_DATASETS)
    df = read_group(spark, str(tmp_path), "photometry").select(
        "id", "mag_err_u_lsst", "flags.primary"
    )
    expected = [
        (0, 0.5, True),
        (1, None, False),
        (2, np.inf, True),
        (3, 99, True),
        (4, -99, False),
    ]
    assert sorted(df.collect()) == expected


def test_missing_group_and_truncated_hdf5_errors_include_file_name(spark, tmp_path):
    write_hdf5(tmp_path / "a.h5", SAMPLE_DATASETS)
    with pytest.raises(ValueError, match="a.h5: it has no group 'spectra'"):
        read_group(spark, str(tmp_path), "spectra")
    (tmp_path / "b.h5").write_bytes((tmp_path / "a.h5").read_bytes()[:-40])
    with pytest.raises(ValueError, match="b.h5: the HDF5 file is cut short"):
        read_group(spark, str(tmp_path), "photometry")


def test_standardizing_hdf5_preserves_values_and_dtypes(spark, tmp_path):
    write_hdf5(
        tmp_path / "in/a.h5",
        {name: values for name, values in SAMPLE_DATASETS.items() if "/" in name},
    )
    standardize_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    actual = read_hdf5(tmp_path / "out/a.h5")
    np.testing.assert_equal(
        actual, dict(zip(["id", "magerr_u", "primary"], SAMPLE_DATASETS.values()))
    )
    assert actual["magerr_u"].dtype == np.float32


def test_multi_task_export_produces_single_file(spark, tmp_path):
    df = spark.range(-20, 20).selectExpr(
        "'long' AS source_file", "id * 3 AS row_no", "double(id) AS value"
    )
    write_result = export_hdf5(
        Catalog.from_table(df), str(tmp_path), ["value"], rows_per_task=9
    )
    assert (write_result.files, write_result.rows, list_visible_files(tmp_path)) == (
        1,
        40,
        ["long.hdf5"],
    )
    assert sorted(read_group(spark, str(tmp_path)).collect()) == [
        ("long.hdf5", k, k - 20) for k in range(40)
    ]


def test_hdf5_writer_uses_bounded_memory_for_large_file(spark, tmp_path):
    output_dir = resolve_location(spark, str(tmp_path))
    names = ["a", None, "longest"]

    def generate_batches():
        for batch_index in range(150):
            values = pa.FixedSizeListArray.from_arrays(
                np.full(128_000, float(batch_index)), 128
            )
            ancillary_columns = {
                "id": [batch_index if batch_index < 149 else None] * 1000,
                "name": [names[batch_index // 50]] * 1000,
            }
            yield pa.record_batch(
                {"yvals": values.cast(schema[0].type)} | ancillary_columns,
                schema=schema,
            )

    schema = pa.schema(
        {"yvals": pa.list_(pa.float64()), "id": pa.int32(), "name": pa.string()}
    )
    tracemalloc.start()
    with spooled(generate_batches(), output_dir) as batches, (
        output_dir / "a.h5"
    ).writer() as stream:
        hdf5.write_ensemble(stream, batches, {"grid": json.dumps(list(range(128)))})
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < (tmp_path / "a.h5").stat().st_size / 5 and os.listdir(
        tmp_path
    ) == ["a.h5"]
    actual = read_hdf5(tmp_path / "a.h5")
    assert np.array_equal(actual["data/yvals"][::1000, 5], np.arange(150))
    assert actual["ancil/id"][-1001::1000].tolist() == [148, hdf5.MISSING_ID]
    assert actual["ancil/name"][::50_000].tolist() == [b"a", b"", b"longest"]


def test_write_ensemble_uses_standard_layout():
    stream = io.BytesIO()
    batch = pa.record_batch(
        {"yvals": [[1.0, 0.0], None], "zmode": pa.nulls(2, pa.float64())}
    )
    hdf5.write_ensemble(stream, [batch], {"grid": json.dumps([0.0, 2.0])})
    actual = {name: dataset[:] for name, dataset in open_datasets(stream).items()}
    meta = {
        "meta/xvals": [[0.0, 2.0]],
        "meta/pdf_name": [b"interp"],
        "meta/pdf_version": [0],
    }
    np.testing.assert_equal(
        actual, {"data/yvals": [[1.0, 0.0], [np.nan, np.nan]]} | meta
    )


def test_read_ensembles_detects_representation_per_file(spark, tmp_path):
    write_hdf5(
        tmp_path / "grid.h5",
        {"data/yvals": np.ones((1, 2)), "meta/xvals": np.array([[0.0, 1.0]])},
    )
    write_hdf5(tmp_path / "modes.h5", {"ancil/zmode": np.array([[0.5]])})
    write_hdf5(
        tmp_path / "normal.h5",
        {"data/loc": np.array([[0.7]]), "data/scale": np.array([[0.1]])},
    )
    df = read_ensembles(spark, str(tmp_path)).selectExpr(
        "source_file", "yvals", "zmode", "gauss_std", "size(xvals)"
    )
    assert sorted(df.collect()) == [
        ("grid.h5", [1.0, 1.0], None, None, 2),
        ("modes.h5", None, 0.5, None, 301),
        ("normal.h5", None, None, 0.1, 301),
    ]


def test_row_counts_come_from_parquet_and_hdf5_metadata(spark, tmp_path):
    write_hdf5(tmp_path / "Sub Folder/ragged.h5", SAMPLE_DATASETS)
    write(tmp_path / "nulls.pq", {"a": pa.nulls(3, pa.int32())})
    write(tmp_path / "empty.pq", {"b": pa.array([], pa.string())})
    actual = sorted(count_file_rows(spark, str(tmp_path)).collect())
    assert actual == [
        ("Sub Folder/ragged.h5", 5, 8),
        ("empty.pq", 0, 8),
        ("nulls.pq", 3, 8),
    ]
    assert count_file_rows(spark, str(tmp_path), ["n*", "*s.pq"]).collect() == [
        ("nulls.pq", 3, 3)
    ]


def test_list_run_includes_file_metadata(spark, tmp_path):
    write(tmp_path / "input/d/a.pq", {"mag_u": [1.0, 2.0, 3.0]})
    write(tmp_path / "output/d/a.pq", {"yvals": [[1.0]] * 3})
    (tmp_path / "output/broken.pq").write_bytes(b"PAR1")
    (tmp_path / "estimate.yaml").write_text("{}")
    assert sorted(
        list_run(spark, str(tmp_path), 7)
        .select("run_id", "folder", "rel_path", "datasets")
        .collect()
    ) == [
        (7, "input", "d/a.pq", [("mag_u", 3)]),
        (7, "output", "broken.pq", None),
        (7, "output", "d/a.pq", [("data/yvals", 3)]),
    ]


def test_relative_paths_round_trip_without_escaping_output_dir(spark, tmp_path):
    df = spark.createDataFrame(
        list(enumerate(FILE_NAMES)), f"number int, {sink.PATH} string"
    )
    output_dir = tmp_path / "out [put]"
    sink.write_files(sink.partition_and_sort(df, []), str(output_dir))
    assert os.listdir(tmp_path) == ["out [put]"]
    actual_df = read_tree(spark, str(output_dir)).rows.select("number", "source_file")
    assert sorted(actual_df.collect()) == list(enumerate(FILE_NAMES))
    with pytest.raises(ValueError, match="not a relative file path"):
        resolve_location(spark, str(output_dir)).data_file("/etc/elsewhere")


def test_write_files_raises_if_rows_are_not_grouped_by_path(spark, tmp_path):
    with pytest.raises(RuntimeError, match="not together"):
        sink.write_files(
            spark.range(6).selectExpr("id", f"concat('f', id % 2) AS {sink.PATH}"),
            str(tmp_path),
        )


def test_failed_task_attempt_leaves_no_partial_files(spark, tmp_path):
    def fail_on_first_attempt(stream, batches, properties):
        if TaskContext.get().attemptNumber() == 0:
            stream.write(b"half a file")
            raise OSError("a failure made up for the test")
        sink.write_parquet(stream, batches, properties)

    df = spark.range(6).selectExpr("id", f"concat('f', id % 2) AS {sink.PATH}")
    write_result = sink.write_files(
        sink.partition_and_sort(df, ["id"]), str(tmp_path), fail_on_first_attempt
    )
    assert (write_result.files, write_result.rows, sorted(os.listdir(tmp_path))) == (
        2,
        6,
        ["f0", "f1"],
    )
    assert read_parquet_files(tmp_path) == {
        "f0": {"id": [0, 2, 4]},
        "f1": {"id": [1, 3, 5]},
    }


def test_line_numbers_are_preserved_when_log_spans_partitions(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.files.maxPartitionBytes": "300"})
    lines = [f"line {k}" * (k % 4) for k in range(200)]
    (tmp_path / "12/log").mkdir(parents=True)
    (tmp_path / "12/log/long.err").write_text("\n".join(lines))
    # The second line is deliberately not UTF-8.
    (tmp_path / "12/short.out").write_bytes(b"a\rb\n\xff\xfe\n")
    long_log_rows = (
        read_lines(spark, str(tmp_path), ["*/log/*.err"]).orderBy("line_no").collect()
    )
    assert long_log_rows == [
        ("12/log/long.err", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    short_log_rows = (
        read_logs(spark, str(tmp_path), ["*/*.out"]).orderBy("line_no").collect()
    )
    assert short_log_rows == [(12, "short.out", 1, "a\rb"), (12, "short.out", 2, None)]
