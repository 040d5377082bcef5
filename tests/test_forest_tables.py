"""Tests for the forest leaf table: its contents, and parity between join-based and broadcast scoring."""

import numpy as np
import pytest

from redloom.bands import BANDS, MAGNITUDE_LIMITS
from redloom.catalog import Catalog
from redloom.estimators import base, trees
from redloom.estimators.forest import ForestEstimator
from redloom.estimators.leaf_table import DistributedForest
from redloom.estimators.registry import load_model
from redloom.jobs.distributions import stack_estimates
from redloom.jobs.estimate import estimate_catalog
from redloom.plans import estimation
from redloom.plans.tables import table
from redloom.sources.tree import read_tree, scan_parquet
from tests import brute_force as slow
from tests.brute_force import GRID
from tests.comparing import assert_same_rows

SMALL_FOREST_SETTINGS = {"nrandom": 2, "ntrees": 2}


def filled_mags(row):
    return np.array(
        [
            (
                row[f"mag_{b}"]
                if slow.is_detected(row[f"mag_{b}"])
                else MAGNITUDE_LIMITS[b]
            )
            for b in BANDS
        ]
    )


def find_containing_leaves(leaves, points):
    """Return, for each point, the leaf rows whose bounds contain it."""
    lows = np.stack(leaves.lows)
    highs = np.stack(leaves.highs)
    return [leaves[((lows < point) & (point <= highs)).all(axis=1)] for point in points]


@pytest.fixture
def never_fetched(monkeypatch):
    """Return a callable that makes any later fetch of the leaves to the driver fail the test."""
    return lambda: monkeypatch.setattr(
        DistributedForest, "fetch", lambda _: pytest.fail("The leaves were fetched")
    )


def test_tree_leaves_partition_feature_space_and_store_bootstrap_counts(
    spark, medium_tables, never_fetched
):
    never_fetched()
    leaves_df = estimation.train_forest_leaf_table(spark, medium_tables)
    expected_types = [
        "int",
        "bigint",
        "array<double>",
        "array<double>",
        "array<int>",
        "array<bigint>",
    ]
    assert leaves_df.dtypes == list(
        zip(["tree", "leaf", "lows", "highs", "bins", "counts"], expected_types)
    )
    leaves = leaves_df.toPandas()
    train_redshifts = [
        row["redshift"]
        for row in slow.read_labelled_rows(medium_tables, "spec_objects")
    ]
    leaf_sizes = leaves.counts.map(sum)
    assert (
        not leaves.duplicated(["tree", "leaf"]).any()
        and leaf_sizes.min() >= 5
        and leaf_sizes.mean() <= 25
    )
    assert np.abs(
        leaf_sizes.groupby(leaves.tree).sum() - len(train_redshifts)
    ).max() <= 5 * np.sqrt(len(train_redshifts))
    assert all((np.diff(bins) > 0).all() for bins in leaves.bins)
    assert leaves.bins.map(len).equals(leaves.counts.map(len))
    assert set(np.concatenate(leaves.bins)) == set(
        np.floor(100 * np.array(train_redshifts) + 0.5)
    )

    sample = slow.read_labelled_rows(medium_tables, "nested_objects")[:300]
    points = [np.array([mags[3], *-np.diff(mags)]) for mags in map(filled_mags, sample)]
    corners = [
        np.nan_to_num(bounds, posinf=1e9, neginf=-1e9)
        for bounds in [*leaves.highs[:20], *leaves.lows[:20]]
    ]
    leaves_per_point = find_containing_leaves(leaves, points + corners)
    assert all(
        sorted(point_leaves.tree) == list(range(40))
        for point_leaves in leaves_per_point
    )
    medians = [
        np.median(
            np.concatenate(list(map(np.repeat, point_leaves.bins, point_leaves.counts)))
        )
        for point_leaves in leaves_per_point
    ]
    z_true = np.array([row["redshift"] for row in sample])
    model_errors, baseline_errors = (
        np.abs(z - z_true) / (1 + z_true)
        for z in (np.array(medians[:300]) / 100, np.median(train_redshifts))
    )
    assert np.median(model_errors) < 0.2 * np.median(baseline_errors)


def test_densities_match_smoothed_histograms_of_containing_leaves(
    spark, small_tables, monkeypatch
):
    monkeypatch.setattr(trees, "SMALL_NODE", 30)
    model = ForestEstimator(max_broadcast_bytes=0, **SMALL_FOREST_SETTINGS).fit(
        table(spark, small_tables, "spec_objects")
    )
    rows = (
        model.transform(model.scorable(table(spark, small_tables, "mag_objects")))
        .toArrow()
        .to_pylist()
    )
    for row, row_leaves in zip(
        rows, find_containing_leaves(model.leaves.toPandas(), map(filled_mags, rows))
    ):
        kernels = [
            np.exp(-0.5 * ((GRID[:, None] - GRID[bins]) / 0.03) ** 2)
            for bins in row_leaves.bins
        ]
        density = sum(
            kernel @ counts / sum(counts)
            for kernel, counts in zip(kernels, row_leaves.counts)
        )
        assert np.allclose(
            row["yvals"], density / np.trapezoid(density, GRID), rtol=1e-6, atol=1e-9
        )


@pytest.mark.parametrize(
    "small_node, max_depth", [(25, 0), (25, 1), (trees.SMALL_NODE, 0)]
)
def test_forest_over_model_size_limit_matches_broadcast_after_save_and_load(
    spark, odd_tables, tmp_path, monkeypatch, never_fetched, small_node, max_depth
):
    train_df = table(spark, odd_tables, "spec_objects")
    objects_df = table(spark, odd_tables, "mag_objects")
    settings = {"max_depth": max_depth, "max_bins": 16, "nzbins": 31, "minleaf": 1}
    broadcast_model = ForestEstimator(**settings).fit(train_df)
    expected = broadcast_model.transform(objects_df).toArrow()

    never_fetched()
    monkeypatch.setattr(trees, "SMALL_NODE", small_node)
    monkeypatch.setattr(
        base,
        "MAX_MODEL_BYTES",
        max_bytes := int(broadcast_model.state["table_bytes"]) - 1,
    )
    ForestEstimator(max_broadcast_bytes=max_bytes, **settings).fit(train_df).save(
        str(tmp_path / "model")
    )
    joined_df = load_model(spark, str(tmp_path / "model")).transform(objects_df)
    assert joined_df.columns == expected.column_names
    assert_same_rows(joined_df, expected, rel=0, absolute=0)


def test_salting_skewed_branches_leaves_and_cells_preserves_job_results(
    spark, small_tables, tmp_path, as_if_huge
):
    objects_df = table(spark, small_tables, "mag_objects")
    skewed_df = objects_df.withColumns(
        {
            f"mag_{band}": objects_df[f"mag_{band}"] * (objects_df.row_no % 3)
            for band in BANDS
        }
    )
    skewed_df.drop("source_file").repartition(2).write.parquet(str(tmp_path / "input"))
    broadcast_model = ForestEstimator(**SMALL_FOREST_SETTINGS).fit(
        table(spark, small_tables, "spec_objects")
    )
    results = []
    for model in (
        broadcast_model,
        broadcast_model.configured({"max_broadcast_bytes": 0}),
    ):
        model_results = [stack_estimates(skewed_df, model).toArrow()]
        for index, catalog in enumerate(
            [Catalog.from_table(skewed_df), read_tree(spark, str(tmp_path / "input"))]
        ):
            output_dir = str(tmp_path / f"output-{model.joins_tables}-{index}")
            output_df = scan_parquet(
                spark, output_dir, estimate_catalog(catalog, model, output_dir).schema
            )
            model_results.append(
                output_df.selectExpr("*", "_metadata.row_index").toArrow()
            )
        results.append(model_results)
    for broadcast_result, join_result in zip(*results):
        assert_same_rows(spark.createDataFrame(join_result), broadcast_result)


def test_join_scoring_does_not_explode_to_one_row_per_object_and_tree(
    spark, monkeypatch
):
    def spy_map_in_arrow(df, *args):
        intermediate_dfs.append(map_in_arrow(df, *args))
        return intermediate_dfs[-1]

    objects_df = spark.range(5000).selectExpr(
        "id", "sin(id) AS a", "cos(id * id) AS b", "1 + sin(id) AS redshift"
    )
    broadcast_model = ForestEstimator(use_atts=["a", "b"], nzbins=31).fit(
        objects_df.where("id < 300")
    )
    map_in_arrow = type(objects_df).mapInArrow
    intermediate_dfs = []
    monkeypatch.setattr(type(objects_df), "mapInArrow", spy_map_in_arrow)
    joined_df = broadcast_model.configured({"max_broadcast_bytes": 0}).transform(
        objects_df
    )
    assert max(df.count() for df in intermediate_dfs) <= 5000
    assert (
        joined_df.toArrow()
        .sort_by("id")
        .equals(broadcast_model.transform(objects_df).toArrow().sort_by("id"))
    )


def test_attributes_are_perturbed_by_their_err_dict_columns(spark):
    error_exprs = ["2 AS wide", "double('nan') AS odd"]
    train_df = spark.range(400).selectExpr(
        "id % 2 + id / 1e6 AS size", "id % 2 + 0.5D AS redshift", *error_exprs
    )

    def fit_leaf_bins(**err_dict):
        leaves = (
            ForestEstimator(
                use_atts=["size"], err_dict=err_dict, **SMALL_FOREST_SETTINGS
            )
            .fit(train_df)
            .leaves.toPandas()
        )
        return {tuple(bins) for bins in leaves.bins}

    assert (
        fit_leaf_bins()
        == fit_leaf_bins(size="None", redshift=None)
        == fit_leaf_bins(size="odd")
        == {(50,), (150,)}
    )
    assert (50, 150) in fit_leaf_bins(size="wide")
    assert len(set().union(*fit_leaf_bins(redshift="wide"))) > 20


def test_skips_rows_with_null_or_infinite_custom_attribute(spark):
    df = spark.range(90).selectExpr(
        "id", "array(1D, double('inf'), NULL)[id % 3] AS size", "id % 3 AS redshift"
    )
    model = ForestEstimator(use_atts=["size"], **SMALL_FOREST_SETTINGS).fit(df)
    assert {(row.id % 3, row.zmode) for row in model.transform(df).collect()} == {
        (0, 0.0),
        (1, None),
        (2, None),
    }


@pytest.mark.parametrize(
    "settings", [{"use_atts": ["mag_g", "size"]}, {"err_dict": {"mag_g": "size"}}]
)
def test_rejects_missing_attribute_or_error_column(spark, small_tables, settings):
    with pytest.raises(ValueError, match="size"):
        ForestEstimator(**settings).fit(table(spark, small_tables, "spec_objects"))


def test_forest_handles_empty_training_and_scoring_inputs(spark, small_tables):
    objects_df = table(spark, small_tables, "mag_objects")
    model = ForestEstimator(max_broadcast_bytes=0, **SMALL_FOREST_SETTINGS).fit(
        table(spark, small_tables, "spec_objects").limit(0)
    )
    assert sorted((leaf.tree, leaf.bins) for leaf in model.leaves.collect()) == [
        (tree, []) for tree in range(4)
    ]
    assert np.allclose(
        np.stack(model.transform(model.scorable(objects_df)).toPandas().yvals), 1 / 3
    )
    assert model.transform(objects_df.limit(0)).toArrow().num_rows == 0
