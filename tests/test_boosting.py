"""Tests for histogram-based boosting, using an exhaustive split search over the rows as the reference."""

import pickle
from contextlib import closing
from operator import add

import numpy as np
import pytest

from redloom.estimators import boosting, trees
from redloom.estimators import training as training_module
from redloom.estimators.boosting import BoostingOptions, fit_boosted_trees, predict
from redloom.estimators.histograms import (
    add_packed,
    to_sparse,
    find_rows_in_boxes,
    build_histograms,
    to_dense,
)
from redloom.estimators.training import KeyedStateCache, TrainingSet, training_set

OPTIONS = BoostingOptions(
    max_depth=3,
    rounds=3,
    trees_per_round=2,
    min_leaf=25,
    features_per_split=3,
    max_bins=8,
)


def sample(n_rows):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(n_rows, 3))
    targets = np.column_stack(
        [np.sin(2 * features[:, 0]), features[:, 1] > features[:, 2]]
    )
    return np.column_stack(
        [
            features,
            targets + rng.normal(0, 0.1, targets.shape),
            rng.random(n_rows) < 0.75,
        ]
    )


def fit_boosting(spark, values, options=OPTIONS):
    """Fit boosted trees and return the result and the rows, with the order and seeds used in training."""
    df = spark.createDataFrame(values.tolist(), ["a", "b", "c", "s", "t", "trains"])
    with training_set(
        df, features=["a", "b", "c"], targets=["s", "t"], trains="trains"
    ) as training:
        result = fit_boosted_trees(
            training, lambda block: block["targets"], options, seed=5, refit=True
        )
        with training.copies(1) as replica:
            return result, replica.each(dict)[0]


def exhaustive_leaves(bins, residuals, weight, group, depth):
    def squared_error(mask):
        return (
            weight[mask]
            @ (residuals[mask] - np.average(residuals[mask], 0, weight[mask])) ** 2
        ).sum()

    splits = [
        (group & left, group & ~left)
        for feature in bins.T
        for left in feature <= np.arange(8)[:, None]
    ]
    splits = [
        split
        for split in splits
        if min(weight[child].sum() for child in split) >= OPTIONS.min_leaf
    ]
    if depth == 0 or not splits:
        return [group]
    best_split = min(splits, key=lambda split: sum(map(squared_error, split)))
    return [
        leaf
        for child in best_split
        for leaf in exhaustive_leaves(bins, residuals, weight, child, depth - 1)
    ]


@pytest.mark.parametrize("copy_bytes", [0, boosting.MAX_COPY_BYTES])
def test_histogram_subtraction_matches_exhaustive_search(
    spark, monkeypatch, copy_bytes
):
    monkeypatch.setattr(boosting, "MAX_COPY_BYTES", copy_bytes)
    monkeypatch.setattr(boosting, "_ROW_BYTES", 0)
    result, rows = fit_boosting(spark, sample(400))
    for model, train_mask in (
        (result.trial, rows["trains"]),
        (result.final, np.ones(400)),
    ):
        residuals = rows["targets"] - np.average(rows["targets"], 0, train_mask)
        errors = []
        for round_index in range(3):
            step = np.zeros_like(residuals)
            for seed in np.random.default_rng([5, round_index]).integers(
                2**63, size=2, dtype=np.uint64
            ):
                weight = train_mask * (
                    1 + trees.derive_seeds(rows["row_seed"] ^ seed, 1)[:, 0] % 2
                )
                for leaf in exhaustive_leaves(
                    rows["bins"], residuals, weight, np.ones(400, bool), depth=3
                ):
                    step[leaf] += (
                        0.3
                        / 2
                        * (weight[leaf] @ residuals[leaf])
                        / (weight[leaf].sum() + 2)
                    )
            residuals -= step
            errors.append((residuals[rows["trains"] == 0] ** 2).sum(axis=1).mean())
        assert np.allclose(
            predict(model, rows["features"]), rows["targets"] - residuals, atol=1e-5
        )
        assert model is result.final or np.allclose(
            result.validation_errors, errors, rtol=1e-4
        )


def test_shuffle_size_per_round_is_independent_of_row_count(spark, monkeypatch):
    def by_key_spy(training, emit, *args):
        emitted_bytes.append(
            training.total(
                lambda block: [sum(to_dense(sums).nbytes for _, sums in emit(block))]
            )[0]
        )
        return original_by_key(training, emit, *args)

    original_by_key = TrainingSet.by_key
    emitted_bytes = []
    monkeypatch.setattr(TrainingSet, "by_key", by_key_spy)
    for n_rows in (500, 5000):
        fit_boosting(
            spark,
            sample(n_rows),
            BoostingOptions(max_depth=2, rounds=1, min_leaf=1, max_bins=8),
        )
    # Per level: 2 blocks x 3 sums x 3 features x 8 bins x 8 trees (one leaf each) x 8 bytes.
    # Each fit grows the two levels of its single round and never trains a round that it would discard.
    assert emitted_bytes == [2 * 3 * 3 * 8 * 8 * 8] * 4


def test_level_wise_training_collects_only_trees_and_matches_replicated_training(
    spark, monkeypatch, collected_bytes
):
    values = sample(2000)
    options = BoostingOptions(max_depth=6, rounds=1, max_bins=255)
    replicated = fit_boosting(spark, values, options)[0]
    replicated_collected_bytes = sum(collected_bytes)
    collected_bytes.clear()
    monkeypatch.setattr(boosting, "MAX_COPY_BYTES", 0)
    level_wise = fit_boosting(spark, values, options)[0]
    assert sum(collected_bytes) < replicated_collected_bytes + 100_000
    for actual, expected in (
        (level_wise.trial, replicated.trial),
        (level_wise.final, replicated.final),
    ):
        assert all(np.array_equal(actual[name], expected[name]) for name in expected)


def test_each_core_emits_only_histogram_cells_in_its_region(spark, monkeypatch):
    def by_key_spy(training, emit, *args):
        cell_counts.append(
            training.total(
                lambda block: [sum(sums[0].astype(int) for _, sums in emit(block))]
            )[0]
        )
        return original_by_key(training, emit, *args)

    original_by_key = TrainingSet.by_key
    cell_counts = []
    monkeypatch.setattr(TrainingSet, "by_key", by_key_spy)
    fit_boosting(
        spark, sample(5000), BoostingOptions(max_depth=1, rounds=1, max_bins=8)
    )
    # For all 8 trees, each bin of the first feature comes from one of two regions; a boundary bin may come from both.
    assert cell_counts[0][0].sum() <= 8 * (8 + 1)


@pytest.mark.parametrize("distinct_bins", [1, 64])
def test_regions_partition_rows_evenly_with_bounded_block_size(
    spark, monkeypatch, distinct_bins
):
    def make_block(block_index):
        rng = np.random.default_rng(block_index)
        bins = rng.integers(distinct_bins, size=(1000, 6))
        seeds = rng.integers(2**63, size=1000)
        return {
            "bins": bins,
            "row_seed": seeds,
            "weight": np.ones(1000),
            "row": 1000 * block_index + np.arange(1000),
        }

    monkeypatch.setattr(training_module, "ROWS_PER_BLOCK", 1000)
    training = TrainingSet(
        spark.sparkContext.parallelize(list(map(make_block, range(6))), 6), 6000
    )
    training.cores = 2
    with training.regions(
        boosting._make_z_order_key(training, BoostingOptions())
    ) as regions:
        blocks, (n_rows,) = regions.each(dict), regions.total(
            lambda block: [block["weight"].sum()]
        )
    training.release()
    assert n_rows == 6000 and sorted(
        np.concatenate([block["row"] for block in blocks])
    ) == list(range(6000))
    assert max(len(block["row"]) for block in blocks) <= 1000
    assert (
        abs(sum(len(block["row"]) for block in blocks if block["number"] == 0) - 3000)
        < 200
    )


def test_keyed_state_persists_across_passes_without_being_shuffled(spark):
    def update_state(state, value):
        return state + value, state + value

    with closing(KeyedStateCache([0, 100])) as state_cache:
        for _ in range(3):
            actual = state_cache.advance(
                spark.sparkContext.parallelize([(0, 1), (1, 2), (1, 3)], 3),
                add,
                update_state,
                2,
            )
        lineage = state_cache._latest.toDebugString().decode()
    assert actual == {0: 3, 1: 115}
    assert (
        lineage.count("PartitionerAwareUnionRDD") == 2
        and lineage.count("ShuffledRDD") == 3
    )


@pytest.mark.parametrize("n_cells, most_bits", [(0, 22), (5000, 22), (5000, 52)])
def test_sums_serialize_losslessly_in_near_minimal_bits(n_cells, most_bits):
    sums = (
        np.random.default_rng(1).integers(-(2**most_bits), 2**most_bits, (20, n_cells))
        * boosting.QUANTIZATION_STEP
    )
    sums[0] = np.arange(n_cells) % 3
    sums[:, sums[0] == 0] = 0
    serialized = pickle.dumps(to_sparse(sums))
    assert np.array_equal(pickle.loads(serialized)[0], sums[0] != 0)
    assert np.array_equal(pickle.loads(serialized)[1], sums[:, sums[0] != 0])
    assert len(serialized) < 1000 + (most_bits + 6) / 8 * np.count_nonzero(sums)


@pytest.mark.parametrize("n_leaves", [1, 3, 64, 150])
def test_bounding_box_lookup_matches_tree_traversal(n_leaves):
    rng = np.random.default_rng(n_leaves)
    bins = rng.integers(255, size=(5000, 3), dtype=np.uint8)
    nodes = trees.make_leaves(0, 1)
    for row in bins[:200]:
        leaf, feature = trees.find_leaves(
            row[None], nodes, np.array([0])
        ).item(), rng.integers(3)
        nodes[leaf] = feature, row[feature], len(nodes)
        nodes = np.concatenate([nodes, trees.make_leaves(len(nodes), 2)])
    leaf_by_row = trees.find_leaves(bins, nodes, np.array([0]))[0]
    leaves = rng.choice(np.unique(leaf_by_row), n_leaves, replace=False)
    rows, slots = find_rows_in_boxes(
        bins,
        trees.compute_node_boxes(nodes, np.array([[[0] * 3, [255] * 3]]))[1][leaves],
    )
    assert sorted(zip(rows, leaves[slots])) == [
        (row, leaf) for row, leaf in enumerate(leaf_by_row) if leaf in leaves
    ]


@pytest.mark.parametrize("n_rows", [0, 4, 5000])
def test_histograms_match_direct_sums_and_serialize_without_empty_cells(n_rows):
    rng = np.random.default_rng(n_rows)
    bins = rng.integers(16, size=(n_rows, 5), dtype=np.uint8)
    leaves = rng.integers(4, size=n_rows)
    terms = np.vstack([np.ones(n_rows), rng.integers(-9, 9, (30, n_rows))])
    expected = np.zeros((31, 5, 4, 16))
    for row_terms, row_bins, leaf in zip(terms.T, bins, leaves):
        expected[:, range(5), leaf, row_bins] += row_terms[:, None]
    parts = np.split(np.arange(n_rows), [n_rows // 4])
    merged = add_packed(
        *(
            to_sparse(
                build_histograms(list(terms[:, part]), bins[part], leaves[part], 4, 16)
            )
            for part in parts
        )
    )
    assert np.array_equal(to_dense(merged), expected)
    assert len(pickle.dumps(merged)) < 1000 + 31 * 8 * np.count_nonzero(expected[0])


@pytest.mark.parametrize(
    "options", [{"max_depth": 0}, {"max_depth": 13}, {"objective": "reg:gamma"}]
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        BoostingOptions(**options)
