"""Tests for trained estimators: accuracy on held-out data and invariants that must hold for any input."""

from operator import add

import numpy as np
import pytest
from pyspark.ml import Pipeline

from redloom.estimators import boosting, gaussian_process, trees
from redloom.estimators.basis_density import BasisEstimator
from redloom.estimators.forest import ForestEstimator
from redloom.estimators.gaussian_process import (
    GaussianProcessEstimator,
    GaussianProcessSettings,
)
from redloom.estimators.kmeans import fit_kmeans
from redloom.estimators.quasi_newton import QuasiNewtonOptimizer
from redloom.estimators.registry import get_estimator_class, load_model
from redloom.estimators.training import TrainingSet, training_set
from redloom.grid import trapezoid_weights
from redloom.operators.features import is_training
from redloom.plans import catalogs, estimation
from redloom.plans.tables import table
from redloom.series import evaluate_cosine_basis, remove_bumps
from tests import brute_force as slow
from tests.brute_force import GRID, Spectra, read_rows
from tests.comparing import assert_same_rows
from tests.running import run_queries_concurrently

# Settings that shorten training, for tests that do not check accuracy.
FAST_SETTINGS = {
    "basis": {"regression_params": {"rounds": 2, "max_depth": 3}},
    "forest": {"max_depth": 4},
    "gaussian": {"max_iter": 6},
}


def errors(estimates, redshifts):
    return (np.array(estimates) - redshifts) / (1 + np.array(redshifts))


def median_label(folder, table_name="spec_objects"):
    return np.median(
        [row["redshift"] for row in slow.read_labelled_rows(folder, table_name)]
    )


def error_ratio(estimates, redshifts, baseline):
    """Return the median absolute error relative to that of a constant-redshift baseline."""
    return np.median(np.abs(errors(estimates, redshifts))) / np.median(
        np.abs(errors(baseline, redshifts))
    )


def join_results(result, rows, join_keys):
    """Join the input rows one-to-one with the result rows."""
    results_by_key = {
        tuple(row[name] for name in join_keys): row for row in result.to_pylist()
    }
    assert len(results_by_key) == len(rows) == result.num_rows
    return [
        row | results_by_key[tuple(row[name] for name in join_keys)] for row in rows
    ]


def assert_proper_densities(rows, can_score=lambda row: slow.detected_bands(row) > 0):
    assert all(
        (row["yvals"] is not None) == (row["zmode"] is not None) == can_score(row)
        for row in rows
    )
    scored = [row for row in rows if row["yvals"] is not None]
    densities = np.array([row["yvals"] for row in scored])
    assert np.isfinite(densities).all() and densities.min() >= 0
    assert np.allclose(np.trapezoid(densities, GRID), 1, rtol=1e-12)
    assert [row["zmode"] for row in scored] == GRID[densities.argmax(axis=1)].tolist()


def assert_proper_gaussians(rows):
    for row in rows:
        if slow.detected_bands(row):
            assert (
                np.isfinite([row["gauss_mean"], row["gauss_std"]]).all()
                and row["gauss_std"] > 0
            )
        else:
            assert row["gauss_mean"] is None and row["gauss_std"] is None


def column(rows, name):
    return np.array([row[name] for row in rows])


def grow_full_tree(training, tree_rows, seed, growth_options):
    """Grow the top levels of one tree, attach a subtree at each leaf and return all nodes."""
    top_trees = trees.grow_top_trees(
        training, tree_rows, np.array([seed]), growth_options
    )
    chunks = training.by_key(
        lambda block: [(leaf, [rows]) for leaf, rows in top_trees.rows_by_leaf(block)],
        add,
        list,
        2,
    )
    subtrees = [
        top_trees.grow_branch(leaf, *map(np.concatenate, zip(*rows)))
        for leaf, rows in chunks.items()
    ]
    return trees.attach_subtrees(top_trees.nodes, list(chunks), subtrees)[0]


@pytest.fixture(scope="module")
def result_of(spark, medium_tables):
    """Run the queries that do full-length training and return a lookup for their results."""
    queries = [
        estimation.compare_estimators,
        estimation.train_gaussian_process,
        estimation.estimate_gaussian_process,
        estimation.train_basis_density,
        estimation.estimate_basis_density,
        estimation.tune_basis_density,
        estimation.train_and_estimate_run,
        estimation.learned_redshift_distribution,
        estimation.raw_to_redshift_distribution,
        estimation.train_forest_density,
        estimation.estimate_forest_density,
        estimation.forest_redshift_confidence,
        estimation.train_and_estimate_template,
    ]
    return run_queries_concurrently(spark, medium_tables, queries)


@pytest.mark.parametrize(
    "query",
    [
        estimation.train_basis_density,
        estimation.train_forest_density,
        estimation.forest_redshift_confidence,
    ],
)
def test_density_accuracy_on_holdout_set(result_of, medium_tables, query):
    rows = join_results(
        result_of(query), read_rows(medium_tables, "nested_objects"), ["id"]
    )
    rows = (
        [row | {"mag_u": None} for row in rows]
        if query is estimation.forest_redshift_confidence
        else rows
    )
    assert_proper_densities(rows)
    rows = [row for row in rows if slow.is_labelled(row) and row["yvals"]]
    assert (
        error_ratio(
            column(rows, "zmode"), column(rows, "redshift"), median_label(medium_tables)
        )
        < 0.3
    )
    assert np.mean([slow.loss(row["yvals"], row["redshift"]) for row in rows]) < -1.5


def test_confidence_equals_probability_mass_around_mode(result_of):
    for row in result_of(estimation.forest_redshift_confidence).to_pylist():
        if row["yvals"] is None:
            assert row["confidence"] is None
            continue
        window = np.linspace(
            *np.clip(
                row["zmode"] + 0.02 * (1 + row["zmode"]) * np.array([-1, 1]), 0, 3
            ),
            5001,
        )
        assert row["confidence"] == pytest.approx(
            np.trapezoid(np.interp(window, GRID, row["yvals"]), window), abs=1e-6
        )


def test_forest_requires_only_configured_features_and_rejects_changes(
    spark, small_tables
):
    train_df = table(spark, small_tables, "spec_objects")
    objects_df = table(spark, small_tables, "mag_objects")
    estimator = ForestEstimator(use_atts=["mag_r", "g", "mag_i"], use_colours=True)
    model = estimator.fit(train_df)
    assert (
        estimator.fit(train_df.drop("mag_u", "magerr_y")).fingerprint()
        == model.fingerprint()
    )
    narrow_confidence, wide_confidence = (
        model.configured({"rmsfactor": factor})
        .transform(objects_df.drop("mag_z"))
        .toPandas()
        .confidence.dropna()
        for factor in (0.02, 5)
    )
    assert narrow_confidence.max() < 0.9 and np.allclose(wide_confidence, 1)
    with pytest.raises(ValueError, match="mag_g"):
        model.transform(objects_df.drop("mag_g"))
    with pytest.raises(ValueError, match="trained on the attributes r, g, i"):
        model.configured({"use_atts": ["u", "g", "r"]}).transform(objects_df)


def test_tree_growth_is_limited_only_by_min_leaf_size(spark):
    # Each split separates the two largest targets from the rest, so the tree is a chain of 29 splits.
    df = spark.range(60).selectExpr(
        "id AS useful", "0 AS useless", "pow(2, id) AS target"
    )

    def get_tree_rows(block, tree):
        return block["bins"].astype(np.uint8), block["weight"], block["target"][:, None]

    with training_set(
        df, bins=["useless", "useful", "useless"], target="target"
    ) as training:
        nodes = grow_full_tree(
            training,
            get_tree_rows,
            7,
            trees.GrowthOptions(n_features=3, tried=1, min_leaf=2),
        )
    (leaf_ids,) = trees.find_leaves(
        np.uint8([[0, value, 0] for value in range(60)]), nodes, np.array([0])
    )
    assert np.unique(leaf_ids, return_counts=True)[1].tolist() == [2] * 30
    assert (np.diff(leaf_ids[2:]) <= 0).all()


def test_forest_scores_on_finer_grid_than_training_grid(spark, small_tables):
    train_df = table(spark, small_tables, "spec_objects")
    objects_df = table(spark, small_tables, "mag_objects")
    model = ForestEstimator().fit(train_df).configured({"nzbins": 1001})
    densities = np.stack(model.transform(model.scorable(objects_df)).toPandas().yvals)
    assert np.allclose(np.trapezoid(densities, np.linspace(0, 3, 1001)), 1)


@pytest.mark.parametrize("algorithm", ["basis", "forest"])
def test_distributed_and_local_node_splits_match(
    spark, small_tables, monkeypatch, algorithm
):
    estimator = get_estimator_class(algorithm)(**FAST_SETTINGS[algorithm])
    train_df = table(spark, small_tables, "spec_objects")
    local_result = estimator.fit(train_df).transform(train_df).toArrow()
    monkeypatch.setattr(trees, "SMALL_NODE", 40)
    monkeypatch.setattr(boosting, "MAX_COPY_BYTES", 0)
    monkeypatch.setattr("redloom.estimators.training.VERSIONS_PER_CHECKPOINT", 3)
    assert_same_rows(estimator.fit(train_df).transform(train_df), local_result)


def test_boosting_stops_early_when_validation_error_stops_improving(
    spark, medium_tables
):
    state = (
        BasisEstimator(regression_params={"tolerance": 0})
        .fit(table(spark, medium_tables, "spec_objects"))
        .state
    )
    *earlier_errors, last_error = state["validation_errors"]
    assert (
        len(earlier_errors) > 4
        and (np.diff(earlier_errors) < 0).all()
        and last_error >= earlier_errors[-1]
    )
    assert (
        len(state["roots"])
        == len(earlier_errors) * boosting.BoostingOptions.trees_per_round
    )


def test_gaussian_process_accuracy_on_holdout_set(result_of, medium_tables):
    result = result_of(estimation.train_gaussian_process)
    rows = join_results(result, read_rows(medium_tables, "nested_objects"), ["id"])
    assert_proper_gaussians(rows)
    rows = [row for row in rows if slow.is_labelled(row) and row["gauss_std"]]
    mean, std, redshift = (
        column(rows, name) for name in ("gauss_mean", "gauss_std", "redshift")
    )
    assert error_ratio(mean, redshift, median_label(medium_tables)) < 0.3
    assert 0.55 < np.mean(np.abs(mean - redshift) <= std) < 0.82
    is_narrow = std < np.median(std)
    assert np.median(np.abs(mean - redshift)[is_narrow]) < 0.7 * np.median(
        np.abs(mean - redshift)[~is_narrow]
    )


def test_fitted_template_prior_accuracy_on_holdout_set(result_of, medium_tables):
    result = result_of(estimation.train_and_estimate_template)
    rows = join_results(result, read_rows(medium_tables, "nested_objects"), ["id"])
    assert_proper_densities(rows, lambda row: slow.measured_bands(row) >= 2)
    rows = [row for row in rows if slow.is_labelled(row) and row["yvals"]]
    densities = column(rows, "yvals")
    assert not densities[:, 0].any()
    assert np.all(
        (densities == 0)
        | (densities >= 0.004999999 * densities.max(axis=1, keepdims=True))
    )
    assert (
        error_ratio(
            column(rows, "zmode"), column(rows, "redshift"), median_label(medium_tables)
        )
        < 0.1
    )
    assert (
        np.mean(np.abs(errors(column(rows, "zmode"), column(rows, "redshift"))) > 0.15)
        < 0.06
    )


@pytest.mark.parametrize(
    "query",
    [
        estimation.estimate_basis_density,
        estimation.estimate_forest_density,
        estimation.estimate_gaussian_process,
    ],
)
def test_dataset_estimates_agree_with_template_fits(result_of, medium_tables, query):
    rows = join_results(
        result_of(query),
        read_rows(medium_tables, "mag_objects"),
        ["source_file", "row_no"],
    )
    (assert_proper_densities if "yvals" in rows[0] else assert_proper_gaussians)(rows)
    bright_rows = [
        row
        for row in rows
        if 16 < (row["mag_i"] or 0) < 24.5 and slow.measured_bands(row) > 1
    ]
    template_modes = column(Spectra(medium_tables).estimates(bright_rows, []), "zmode")
    assert (
        error_ratio(
            column(bright_rows, "zmode"), template_modes, median_label(medium_tables)
        )
        < 0.3
    )


def test_configured_run_trains_and_scores_on_different_schemas(
    result_of, medium_tables
):
    rows = result_of(estimation.train_and_estimate_run).to_pylist()
    input_rows = read_rows(medium_tables, "spec_objects")
    assert sorted(column(rows, "objectid")) == sorted(column(input_rows, "objectid"))
    assert sum(row["zmode"] is None for row in rows) == sum(
        slow.detected_bands(row) == 0 for row in input_rows
    )
    rows = [
        row for row in rows if row["redshift"] is not None and row["zmode"] is not None
    ]
    baseline = median_label(medium_tables, "nested_objects")
    assert error_ratio(column(rows, "zmode"), column(rows, "redshift"), baseline) < 0.2
    assert 0 <= column(rows, "z_mean").min() <= column(rows, "z_mean").max() <= 3


def test_tuning_selects_lowest_loss_candidate_per_stage(result_of):
    tuning = (
        result_of(estimation.tune_basis_density).to_pandas().sort_values("candidate")
    )
    param_grid = {
        "basis": np.arange(1, 36),
        "bump": np.linspace(0.02, 0.35, 20),
        "sharpen": np.linspace(0.7, 2.1, 15),
    }
    assert len(tuning) == 70
    for stage, candidates in tuning.groupby("stage"):
        assert np.allclose(candidates.setting, param_grid[stage])
        assert candidates.candidate[candidates.chosen].tolist() == [
            candidates.loss.argmin()
        ]
    assert tuning.query(
        "stage == 'basis' and candidate == 0"
    ).loss.item() == pytest.approx(-1 / 3, abs=1e-12)
    assert tuning.query("stage == 'sharpen' and chosen").loss.item() < -4


def test_all_estimators_outperform_constant_baseline(result_of, medium_tables):
    comparison = result_of(estimation.compare_estimators).to_pandas()
    metrics = {row.estimator: row for row in comparison.itertuples(index=False)}
    rows = [
        row
        for row in slow.read_labelled_rows(medium_tables, "nested_objects")
        if slow.measured_bands(row) == 6
    ]
    residuals = errors(median_label(medium_tables), column(rows, "redshift"))
    baseline = metrics.pop("constant")
    expected = (
        len(rows),
        np.median(residuals),
        np.median(np.abs(residuals)),
        np.mean(np.abs(residuals) > 0.15),
    )
    assert baseline[1:] == pytest.approx(expected)
    assert set(metrics) == {"basis", "template", "forest", "gaussian", "libraries"}
    for row in metrics.values():
        assert row.objects == len(rows)
        assert (
            row.median_error < 0.3 * baseline.median_error
            and row.outlier_rate < 0.3 * baseline.outlier_rate
        )


def test_learned_distribution_is_close_to_template_distribution(result_of):
    queries = (
        estimation.learned_redshift_distribution,
        estimation.raw_to_redshift_distribution,
    )
    learned, template = (
        result_of(query).to_pandas().sort_values("bin") for query in queries
    )
    assert learned.objects.tolist() == template.objects.tolist()
    assert np.trapezoid(learned.density, GRID) == pytest.approx(learned.objects[0])
    assert (
        np.abs(np.cumsum(learned.density - template.density) * 0.01).max()
        < 0.05 * learned.objects[0]
    )


@pytest.mark.parametrize("algorithm", FAST_SETTINGS)
def test_edge_case_model_is_order_independent_and_survives_save_and_load(
    spark, odd_tables, tmp_path, session_settings, algorithm
):
    train_df = table(spark, odd_tables, "spec_objects")
    objects_df = table(spark, odd_tables, "mag_objects")
    estimator = get_estimator_class(algorithm)(**FAST_SETTINGS[algorithm])
    scored = Pipeline(stages=[estimator]).fit(train_df).transform(objects_df).toArrow()
    (assert_proper_gaussians if algorithm == "gaussian" else assert_proper_densities)(
        scored.to_pylist()
    )

    estimator.fit(train_df.orderBy("mag_r").repartition(5)).save(
        str(tmp_path / "model")
    )
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rescored_df = load_model(spark, str(tmp_path / "model")).transform(
        objects_df.repartition(3)
    )
    assert_same_rows(rescored_df, scored, rel=0, absolute=0)


@pytest.mark.parametrize("algorithm", FAST_SETTINGS)
def test_cache_eviction_between_passes_does_not_change_model(
    spark, small_tables, monkeypatch, algorithm
):
    def with_cache_eviction(method):
        def wrapper(training, *args, **kwargs):
            training.release()
            return method(training, *args, **kwargs)

        return wrapper

    estimator = get_estimator_class(algorithm)(**FAST_SETTINGS[algorithm])
    train_df = table(spark, small_tables, "spec_objects")
    expected_fingerprint = estimator.fit(train_df).fingerprint()
    for name in ("total", "each", "by_key", "table_by_key"):
        monkeypatch.setattr(
            TrainingSet, name, with_cache_eviction(getattr(TrainingSet, name))
        )
    assert estimator.fit(train_df).fingerprint() == expected_fingerprint


def test_total_collects_bounded_bytes_and_sums_blocks_in_order(spark, collected_bytes):
    values = np.random.default_rng(0).normal(size=(66, 1000))
    small_total, medium_total, large_total = (
        TrainingSet(spark.sparkContext.parallelize(values[:count], count), count).total(
            lambda block: [block]
        )[0]
        for count in (8, 20, 66)
    )
    assert max(collected_bytes) == collected_bytes[0]
    assert np.array_equal([small_total, medium_total], values.cumsum(axis=0)[[7, 19]])
    assert np.allclose(large_total, values.sum(axis=0), rtol=0, atol=1e-12)


@pytest.mark.parametrize("rows", [0, 1])
@pytest.mark.parametrize("algorithm", FAST_SETTINGS)
def test_empty_or_single_row_training_set_gives_valid_results(
    spark, small_tables, algorithm, rows
):
    train_df = table(spark, small_tables, "spec_objects").where(
        "redshift BETWEEN 0 AND 3"
    )
    model = get_estimator_class(algorithm)(**FAST_SETTINGS[algorithm]).fit(
        train_df.orderBy("objectid").limit(rows)
    )
    scored_df = model.transform(table(spark, small_tables, "mag_objects"))
    (assert_proper_gaussians if algorithm == "gaussian" else assert_proper_densities)(
        scored_df.toArrow().to_pylist()
    )


@pytest.mark.parametrize("algorithm", ["basis", "forest"])
def test_trained_model_can_score_on_different_grid(spark, small_tables, algorithm):
    model = get_estimator_class(algorithm)(**FAST_SETTINGS[algorithm]).fit(
        table(spark, small_tables, "spec_objects")
    )
    objects_df = model.scorable(table(spark, small_tables, "mag_objects")).orderBy(
        "source_file", "row_no"
    )
    fine, coarse = (
        model.configured({"nzbins": bins}).transform(objects_df).toPandas()
        for bins in (301, 101)
    )
    assert np.allclose(np.trapezoid(np.stack(coarse.yvals), np.linspace(0, 3, 101)), 1)
    assert np.median(np.abs(fine.z_mean - coarse.z_mean)) < 0.01


@pytest.mark.parametrize("missing", ["mag_g", "magerr_y", "redshift"])
@pytest.mark.parametrize(
    "algorithm", ["basis", "forest", "gaussian", "template", "libraries"]
)
def test_fit_error_names_missing_column(spark, small_tables, algorithm, missing):
    with pytest.raises(ValueError, match=missing):
        get_estimator_class(algorithm)().fit(
            table(spark, small_tables, "spec_objects").drop(missing)
        )


@pytest.mark.parametrize(
    "trainer, settings",
    [
        (BasisEstimator, {"nzbins": 30.5}),
        (BasisEstimator, {"zmax": -1}),
        (BasisEstimator, {"basis_system": "wavelet"}),
        (BasisEstimator, {"regression_params": {"depth": 3}}),
        (BasisEstimator, {"ref_band": "mag_k"}),
        (ForestEstimator, {"use_atts": []}),
        (ForestEstimator, {"use_atts": ["mag_g", 3]}),
        (ForestEstimator, {"bands": ["a", "b"]}),
        (GaussianProcessEstimator, {"gpz_method": "XY"}),
        (GaussianProcessEstimator, {"log_errors": "yes"}),
    ],
)
def test_rejects_invalid_settings(trainer, settings):
    with pytest.raises(ValueError):
        trainer(**settings)


def test_train_validation_split_is_per_object_and_independent_of_other_rows(
    spark, medium_tables
):
    split = catalogs.train_validation_split(spark, medium_tables).toPandas()
    assert len(split) == sum(
        map(slow.is_labelled, read_rows(medium_tables, "spec_objects"))
    )
    assert split.groupby("objectid").subset.nunique().max() == 1
    train_mask = (split.groupby("objectid").subset.first() == "train").to_numpy()
    for part in (train_mask, *np.array_split(train_mask, 2)):
        assert abs(part.mean() - 0.75) <= 4 * np.sqrt(0.1875 / len(part))


@pytest.mark.parametrize("small_node", [1, 150, 400])
def test_distributed_tree_splits_match_exhaustive_search(
    spark, monkeypatch, small_node
):
    monkeypatch.setattr(trees, "SMALL_NODE", small_node)
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 12, (400, 3))
    targets = np.column_stack(
        [np.sin(bins[:, 0]) + bins[:, 1] // 6, bins[:, 2] / 5]
    ) + rng.normal(0, 0.1, (400, 2))
    df = spark.createDataFrame(
        np.hstack([bins, targets]).tolist(), ["a", "b", "c", "s", "t"]
    )

    def get_tree_rows(block, tree):
        return block["bins"].astype(np.uint8), block["weight"], block["targets"]

    with training_set(df, bins=["a", "b", "c"], targets=["s", "t"]) as training:
        nodes = grow_full_tree(
            training,
            get_tree_rows,
            1,
            trees.GrowthOptions(3, 3, min_leaf=20, max_depth=5),
        )

    def squared_error(*masks):
        return sum(
            ((targets[mask] - targets[mask].mean(axis=0)) ** 2).sum() for mask in masks
        )

    def search(mask, depth):
        splits = [
            (mask & left, mask & ~left)
            for feature in bins.T
            for left in feature <= np.arange(12)[:, None]
        ]
        splits = [pair for pair in splits if min(map(np.count_nonzero, pair)) >= 20]
        if depth == 0 or not splits:
            return [tuple(np.flatnonzero(mask))]
        return [
            leaf
            for child in min(splits, key=lambda pair: squared_error(*pair))
            for leaf in search(child, depth - 1)
        ]

    (leaf_ids,) = trees.find_leaves(bins.astype(np.uint8), nodes, np.array([0]))
    assert {tuple(np.flatnonzero(leaf_ids == leaf)) for leaf in leaf_ids} == set(
        search(np.ones(400, bool), 5)
    )


def test_cosine_basis_is_orthonormal():
    basis = evaluate_cosine_basis(GRID, np.array([0.0, 3.0]), 35)
    assert np.allclose(basis.T * trapezoid_weights(GRID) @ basis, np.eye(35))


def test_remove_bumps_drops_small_bumps_but_keeps_largest():
    weights = trapezoid_weights(np.arange(7.0))
    densities = np.array([[0.2, 0, 0.3, 0.3, 0, 0.3, 0], [0, 0.1, 0, 0.4, 0, 0, 1.0]])
    assert (remove_bumps(densities, weights, 0.2) > 0).tolist() == [
        [0, 0, 1, 1, 0, 1, 0],
        [0, 0, 0, 1, 0, 0, 1],
    ]
    assert remove_bumps(densities, weights, 0.9).tolist() == [
        [0, 0, 0.5, 0.5, 0, 0, 0],
        [0, 0, 0, 0, 0, 0, 2],
    ]


def test_gaussian_process_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    inputs = np.column_stack([np.ones(40), rng.normal(size=(40, 3))])
    block = {
        "inputs": inputs,
        "redshift": rng.uniform(0, 3, 40),
        "weight": np.ones(40),
        "validates": np.zeros(40),
    }
    clusters = np.ones(4), inputs[:4, 1:], np.zeros((4, 3, 3))
    initial_params = gaussian_process._initialize_parameters(
        *clusters, GaussianProcessSettings(n_basis=4)
    )
    point = {
        name: value + rng.normal(0, 0.2, value.shape)
        for name, value in initial_params.items()
    }
    point["covariance"] = point["covariance"] @ point["covariance"].T

    def lower_bound(params):
        offsets = np.einsum(
            "jab,ijb->ija", params["metrics"], inputs[:, None, 1:] - params["centres"]
        )
        bases = np.exp(-0.5 * (offsets**2).sum(axis=2))
        design = np.hstack([bases, inputs])
        log_precision = bases @ params["noise"] + params["noise_level"]
        sq_error = (block["redshift"] - design @ params["weights"]) ** 2 + np.diag(
            design @ params["covariance"] @ design.T
        )
        log_likelihood = np.log(
            np.exp(0.5 * (log_precision - np.exp(log_precision) * sq_error))
            / np.sqrt(2 * np.pi)
            + 0.01
        ).sum()
        prior_means = initial_params | {"weights": 0}
        priors = gaussian_process.PRIOR_PRECISION
        return log_likelihood - sum(
            precision / 2 * ((params[name] - prior_means[name]) ** 2).sum()
            for name, precision in priors.items()
        )

    _, gradients = gaussian_process._evaluate_lower_bound(
        point,
        initial_params,
        gaussian_process._compute_block_stats(point, 0.01, block),
        "VC",
    )
    for name, gradient in gradients.items():
        step = rng.normal(0, 1e-6, gradient.shape)
        central_diff = (
            lower_bound(point | {name: point[name] + step})
            - lower_bound(point | {name: point[name] - step})
        ) / 2
        assert central_diff == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_quasi_newton_converges_on_rosenbrock_function():
    optimizer = QuasiNewtonOptimizer(np.array([-1.2, 1.0]))
    for _ in range(80):
        x, y = optimizer.point
        gradient = np.array([400 * x * (y - x * x) + 2 * (1 - x), -200 * (y - x * x)])
        optimizer.report(-100 * (y - x * x) ** 2 - (1 - x) ** 2, gradient, np.array)
    assert np.allclose(optimizer.point, 1, atol=1e-4)


def test_kmeans_converges_to_cluster_means_and_scatters_without_empty_clusters(spark):
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(3, 1, (150, 2)), rng.integers(1, 4, 150), axis=0)
    with training_set(
        spark.createDataFrame(points.tolist(), ["x", "y"]), points=["x", "y"]
    ) as training:
        weights, centres, scatters = fit_kmeans(
            training, "points", rng.normal(size=(6, 2)), passes=30
        )
    assignments = np.linalg.norm(points[:, None] - centres, axis=2).argmin(axis=1)
    for cluster, members in enumerate(
        points[assignments == cluster] for cluster in range(6)
    ):
        assert weights[cluster] == len(members) > 0 and np.allclose(
            centres[cluster], members.mean(axis=0)
        )
        assert np.allclose(
            scatters[cluster], len(members) * np.cov(members.T, bias=True)
        )


def test_gaussian_process_converges_in_few_iterations(spark, medium_tables):
    state = (
        GaussianProcessEstimator()
        .fit(table(spark, medium_tables, "spec_objects"))
        .state
    )
    assert state["iterations"] < 80 and state["validation_score"] > 250


def test_duplicate_validation_row_counts_twice(spark, small_tables):
    spec_df = table(spark, small_tables, "spec_objects")
    train_filter = is_training(["objectid"], 0.75, 87)
    held_out = (
        spec_df.where(f"redshift BETWEEN 0.5 AND 1 AND NOT {train_filter}")
        .first()
        .asDict()
    )

    def validation_score(*redshifts):
        """Score copies of the held-out row. Only their labels vary between calls, so the fit stays the same."""
        copies_df = spark.createDataFrame(
            [held_out | {"redshift": redshift} for redshift in redshifts],
            spec_df.schema,
        )
        return (
            GaussianProcessEstimator(max_iter=2)
            .fit(spec_df.where(train_filter).union(copies_df))
            .state["validation_score"]
        )

    both_near = validation_score(0.7, 0.7)
    mixed = validation_score(0.7, 2.9)
    both_far = validation_score(2.9, 2.9)
    assert both_near > both_far and mixed == pytest.approx((both_near + both_far) / 2)


@pytest.mark.parametrize(
    "method, weighting", [("GL", "balanced"), ("VD", "normalized")]
)
def test_restricted_gaussian_processes_preserve_parameter_constraints(
    spark, medium_tables, method, weighting
):
    settings = {
        "gpz_method": method,
        "csl_method": weighting,
        "hetero_noise": False,
        "learn_jointly": False,
    }
    state = (
        GaussianProcessEstimator(max_iter=20, **settings)
        .fit(table(spark, medium_tables, "spec_objects"))
        .state
    )
    diagonals = np.diagonal(state["metrics"], axis1=1, axis2=2)
    assert np.array_equal(state["metrics"], diagonals[:, :, None] * np.eye(12))
    assert (np.ptp(diagonals) < 1e-12) == (method == "GL")
    assert not state["noise"].any() and len(state["weights"]) == 51
