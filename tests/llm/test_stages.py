"""Test which stages are recomputed when a pipeline is rerun with the same output folder."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from redloom.llm.stages import list_completed_stages, run_stages, table_stamp


def keep_even(spark, docs, folder):
    return docs.filter("doc_id % 2 = 0")


def keep_small(spark, docs, folder):
    return docs.filter("doc_id < 5")


def keep_none(spark, docs, folder):
    return docs.filter("false")


def break_off(spark, docs, folder):
    raise RuntimeError("stopped")


STAGES = [("first", keep_even), ("second", keep_small)]


def write_documents(folder, n_rows):
    pq.write_table(
        pa.table({"doc_id": range(n_rows), "text": ["a"] * n_rows}),
        folder / "documents.parquet",
    )


@pytest.fixture
def run(spark, tmp_path):
    write_documents(tmp_path, 10)
    return lambda stages=STAGES, **kwargs: run_stages(
        spark, stages, str(tmp_path), f"{tmp_path}/output", kwargs
    )


def get_rerun_stages(before, after):
    return [stage.name for stage in after if stage not in before]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, run):
    with pytest.raises(RuntimeError, match="stopped"):
        run([STAGES[0], ("second", break_off)])
    partial_run = list_completed_stages(spark, f"{tmp_path}/output")
    full_run = run()
    assert get_rerun_stages(partial_run, full_run) == ["second"]
    assert [(stage.rows_in, stage.rows_out) for stage in full_run] == [(10, 5), (5, 3)]
    assert sorted(
        row.doc_id for row in spark.read.parquet(full_run[-1].path).collect()
    ) == [0, 2, 4]
    assert run() == full_run == list_completed_stages(spark, f"{tmp_path}/output")


def test_change_reruns_affected_and_downstream_stages(tmp_path, run):
    initial = run()
    second_changed = run(second=1)
    first_changed = run(first=1, second=1)
    assert (
        get_rerun_stages(initial, second_changed),
        get_rerun_stages(second_changed, first_changed),
    ) == (["second"], ["first", "second"])

    write_documents(tmp_path, 3)
    assert [stage.rows_out for stage in run(first=1, second=1)] == [2, 2]
    assert [
        stage.rows_out
        for stage in run([("first", keep_none), STAGES[1]], first=1, second=1)
    ] == [0, 0]


def test_stage_reruns_when_an_output_file_is_missing(run):
    before = run()
    next(Path(urlparse(before[1].path).path).glob("*.parquet")).unlink()
    after = run()
    assert get_rerun_stages(before, after) == ["second"] and after[1].rows_out == 3


def test_table_stamp_is_none_for_missing_table(spark, tmp_path):
    assert table_stamp(spark, f"{tmp_path}/absent") is None
