"""Tests for Spark ML pipeline stages: saving and loading, scoring raw files, and reading galaxy types from a file."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from redloom.catalog import Catalog
from redloom.estimators.template_fit import TemplateEstimator
from redloom.jobs.chains import estimate_with_pipeline
from redloom.operators.dust import PolarMap
from redloom.operators.preprocess import PhotometryOptions, preprocess
from redloom.plans import estimation
from redloom.plans.tables import table
from redloom.sources.hdf5 import write_table
from redloom.sources.tree import read_tree
from tests import files
from tests.comparing import assert_same_rows

PRIMARY_ONLY_OPTIONS = PhotometryOptions(force_flux=True, primary_only=True)
FAST_SETTINGS = {
    "basis": {"regression_params": {"rounds": 1, "max_depth": 3}},
    "forest": {"nrandom": 2, "ntrees": 2},
    "gaussian": {"max_iter": 3},
    "template": {},
    "libraries": {"calibration_steps": 1},
}


@pytest.fixture(scope="module")
def labelled(small_tables):
    return pq.read_table(f"{small_tables}/spec_objects.parquet")


def test_saved_pipeline_with_type_file_matches_individual_stages_with_type_column(
    spark, small_tables, labelled, tmp_path
):
    pq.write_table(
        labelled.drop_columns("sed_type"),
        tmp_path / "sample.parquet",
        row_group_size=40,
    )
    pq.write_table(
        labelled.select(["sed_type"]).rename_columns(["kind"]),
        tmp_path / "types.parquet",
    )
    paths = (str(tmp_path / name) for name in ("sample.parquet", "types.parquet"))
    actual = estimation.estimate_with_saved_chain(spark, small_tables, *paths)
    tables = {
        name: table(spark, small_tables, name)
        for name in ("spectral_curves", "spec_objects", "dust_polar")
    }
    model = TemplateEstimator(tables["spectral_curves"]).fit(tables["spec_objects"])
    objects_df = preprocess(
        table(spark, small_tables, "raw_objects"),
        PRIMARY_ONLY_OPTIONS,
        PolarMap(tables["dust_polar"]),
    )
    assert_same_rows(
        actual, model.transform(objects_df).select(actual.columns).toArrow()
    )


def test_types_are_matched_by_row_position_across_files_and_formats(
    spark, small_tables, labelled, tmp_path, as_if_huge
):
    (tmp_path / "sample").mkdir()
    for name, part in {"b.parquet": labelled[60:], "a.parquet": labelled[:60]}.items():
        mislabelled = part.set_column(
            part.column_names.index("sed_type"), "sed_type", [np.zeros(len(part), int)]
        )
        pq.write_table(mislabelled, tmp_path / "sample" / name)
    with open(tmp_path / "types.hdf5", "wb") as stream:
        write_table(
            stream,
            pa.table(
                {"types": labelled["sed_type"], "other": labelled["mag_i"]}
            ).to_batches(),
            {},
        )
    curves_df = table(spark, small_tables, "spectral_curves")
    sample_df = read_tree(spark, str(tmp_path / "sample")).rows
    model_from_file = TemplateEstimator(
        curves_df, nzbins=3, type_file=str(tmp_path / "types.hdf5")
    ).fit(sample_df)
    model_from_column = TemplateEstimator(curves_df, nzbins=3).fit(
        table(spark, small_tables, "spec_objects")
    )
    assert model_from_file.prior_table() == model_from_column.prior_table()


def test_rejects_missing_or_incompatible_type_files(spark, small_tables, tmp_path):
    sample_df = Catalog.from_table(
        table(spark, small_tables, "mag_objects").limit(2)
    ).rows
    pq.write_table(pa.table({"types": [0, 1, 2]}), tmp_path / "long")
    pq.write_table(pa.table({"a": [0, 1], "b": [1, 1]}), tmp_path / "unclear")
    for name, df, error, message in [
        ("missing", sample_df, FileNotFoundError, "missing"),
        ("long", sample_df, ValueError, "3 entries for 2 training rows"),
        ("unclear", sample_df, ValueError, "single column"),
        ("long", sample_df.drop("row_no"), ValueError, "matched by position"),
    ]:
        with pytest.raises(error, match=message):
            TemplateEstimator(type_file=str(tmp_path / name)).fit(df)
