"""Test hard negative mining against a brute-force ranking of all rows for each anchor."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from redloom.llm import hard_negatives
from redloom.llm.hard_negatives import MiningOptions, mine_hard_negatives
from redloom.llm.vertical_scan import UNBOUNDED, VerticalBlock, TopKWindow
from tests.llm.corpora import add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_triples(rows, is_anchor, positives=5, negatives=10):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e6 for x in vector)
    ]
    triples = []
    for anchor_id, anchor_vector, anchor_label in {
        row[0]: row for row in valid_rows if is_anchor(row[0])
    }.values():
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in valid_rows
        )
        positive_candidates = [
            (vec_id, -s)
            for s, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negative_candidates = [
            (vec_id, -s) for s, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, score in positive_candidates[:positives]:
            in_range = [
                (vec_id, s)
                for vec_id, s in negative_candidates
                if 30 * score <= 100 * s <= 90 * score
            ]
            triples += [
                (anchor_id, positive_id, k + 1, vec_id, score, s)
                for k, (vec_id, s) in enumerate(in_range[:negatives])
            ]
    return sorted(triples)


def make_edge_case_embeddings():
    """Build coarsely quantized vectors with many ties, plus every kind of invalid row.

    About a third of the rows share the same vector.
    """
    rng = np.random.default_rng(3)
    vectors = rng.integers(-4, 5, (400, 12)) / 256
    vectors[rng.random(400) < 1 / 3] = vectors[0]
    rows = [
        (k - 50, vector, int(rng.integers(4)))
        for k, vector in enumerate(vectors.tolist())
    ]
    rows += [
        rows[50],
        rows[51],
        (None, rows[0][1], 1),
        (400, rows[0][1], None),
        (410, None, 1),
        (420, [], 1),
    ]
    rows += [
        (430 + 10 * k, [0.1, invalid] * 6, 2)
        for k, invalid in enumerate([None, math.nan, math.inf, 1e300])
    ]
    rows += [
        (500, [0.0] * 12, 0),
        (510, [0.01, -0.02], 1),
        (520, [0.01] * 20, 2),
        (530, [9e5] + [0.0] * 11, 3),
    ]
    return rows + [(600, [0.5] * 12, 7), (610, [0.1] * 12, 8), (611, [-0.1] * 12, 8)]


def collect_mined_triples(spark, rows, **options):
    embeddings_df = add_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).repartition(3)
    )
    triples_df = mine_hard_negatives(
        embeddings_df, F.col("vec_id") % 10 == 0, MiningOptions(**options)
    )
    return sorted(map(tuple, triples_df.collect()))


@pytest.mark.parametrize("spread", [3, 40, 10**7])
def test_vertical_scan_finds_top_k_per_window_and_prunes_reads(spread):
    rng = np.random.default_rng(spread)
    vectors = np.rint(rng.normal(0, spread, (3000, 32))).astype(np.int64)
    ids = rng.permutation(3000)
    is_candidate = rng.random(3000) < 0.9
    blocks = [
        VerticalBlock(ids[indices], vectors[indices])
        for indices in np.split(np.arange(3000), 2)
    ]
    for query in vectors[:20]:
        scores = vectors @ query
        bounds = [
            (-UNBOUNDED, UNBOUNDED),
            (0, 0),
            *np.sort(rng.choice(scores, (2, 2))).tolist(),
        ]
        windows = [TopKWindow(low, high, 10) for low, high in bounds]
        for block, candidate_mask in zip(blocks, np.split(is_candidate, 2)):
            block.search(query, candidate_mask, windows)
        for (low, high), window in zip(bounds, windows):
            in_window = is_candidate & (scores >= low) & (scores <= high)
            assert (
                list(zip(-window.scores, window.ids))
                == sorted(zip(-scores[in_window], ids[in_window]))[:10]
            )
    assert sum(block.values_read for block in blocks) < 3000 * np.count_nonzero(
        vectors[:20]
    )


def test_triples_match_brute_force_ranking(spark):
    expected = reference_triples(
        make_edge_case_embeddings(), lambda vec_id: vec_id % 10 == 0
    )
    assert len(expected) > 2000
    assert collect_mined_triples(spark, make_edge_case_embeddings()) == expected


def test_score_range_is_inclusive_and_empty_when_positive_scores_below_zero(spark):
    scores = {1: (100, 0), 2: (0, 0), 3: (-100, 0)} | {
        11 + k: (s, 1) for k, s in enumerate([91, 90, 30, 29, 0, -50])
    }
    rows = [
        (0, [1 / 256], 0),
        *((vec_id, [score / 256], label) for vec_id, (score, label) in scores.items()),
    ]
    assert collect_mined_triples(spark, rows) == [
        (0, 1, 1, 12, 100, 90),
        (0, 1, 2, 13, 100, 30),
        (0, 2, 1, 15, 0, 0),
    ]


def test_triples_match_brute_force_with_multiple_batches_and_blocks(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(hard_negatives, "BATCH_BYTES", 30_000)
    expected = reference_triples(
        make_edge_case_embeddings(),
        lambda vec_id: vec_id % 10 == 0,
        positives=2,
        negatives=3,
    )
    assert (
        collect_mined_triples(
            spark, make_edge_case_embeddings(), positives=2, negatives=3
        )
        == expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [0.5], 0), (2, [0.5], 0)], [(0, [0.5], 0), (1, [0.5], 0)]]
)
def test_returns_no_triples_for_empty_input_no_anchors_or_single_label(spark, rows):
    assert collect_mined_triples(spark, rows) == []
