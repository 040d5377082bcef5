"""Tests that per-task memory stays bounded for wide rows, regardless of file size."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from redloom.estimators.forest import ForestEstimator
from redloom.operators import stacking
from redloom.sources import hdf5, sink
from redloom.sources.hdf5_format import write_datasets
from redloom.sources.tree import read_group


def test_wide_datasets_are_read_in_size_limited_batches(spark, tmp_path, monkeypatch):
    def size_limited_to_column(values, present):
        if values.nbytes > 2**21:
            raise MemoryError(f"A batch of {values.nbytes} bytes")
        return original_to_column(values, present)

    original_to_column = hdf5.to_column
    values = np.arange(3000 * 301.0).reshape(3000, 301)
    monkeypatch.setattr(hdf5, "to_column", size_limited_to_column)
    with open(tmp_path / "wide.h5", "wb") as stream:
        write_datasets(stream, {"data/yvals": values})
    actual = read_group(spark, str(tmp_path), "data").toArrow().sort_by("row_no")
    assert np.array_equal(np.stack(actual["yvals"].to_numpy()), values)


def test_density_matrix_is_zero_copy_unless_lengths_differ():
    densities = pa.array([[1.0, 2.0], [], [3.0, 4.0], None, [5.0], [6.0, 7.0, 8.0]])
    matrix_view = stacking._to_density_matrix(densities[:3], 2)
    assert np.shares_memory(matrix_view, densities.values.to_numpy())
    assert (
        matrix_view.tolist()
        == stacking._to_density_matrix(densities, 2).tolist()
        == [[1, 2], [3, 4]]
    )


def test_large_file_is_transformed_in_batches_preserving_row_order(spark, tmp_path):
    def add_batch_size(batch):
        return batch.append_column("together", pa.repeat(len(batch), len(batch)))

    df = spark.range(9000).selectExpr(f"'long.parquet' AS {sink.PATH}", "id")
    sink.write_files(
        sink.partition_and_sort(df, ["id"]), str(tmp_path), transform=add_batch_size
    )
    written = pq.read_table(tmp_path / "long.parquet").to_pydict()
    assert written["id"] == list(range(9000)) and max(written["together"]) < 2000


def test_forest_join_avoids_extra_python_worker_for_udf_null_filter(spark):
    objects_df = spark.range(200).selectExpr("sin(id) AS a", "1 + sin(id) AS redshift")
    model = ForestEstimator(
        use_atts=["a"], nrandom=1, ntrees=2, max_broadcast_bytes=0
    ).fit(objects_df)
    plan = model.looked_up(objects_df)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "isnotnull(pythonUDF" not in plan
