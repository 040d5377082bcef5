"""Test word vectors, the neural network, and the quality classifier's accuracy on held-out labels."""

import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from redloom.batches import to_column
from redloom.llm import queries, random_indexing
from redloom.llm.network import WEIGHT_DECAY, Network, fit_temperature, sigmoid
from redloom.llm.quality_classifier import QualityClassifier
from redloom.llm.random_indexing import WordVectors, build_index_vectors
from redloom.plans.tables import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    to_multiset,
    documents,
    prose,
    add_conflicting_columns,
)

TOKEN_PATTERN = re.compile(
    r"[A-Za-z\x80-\U0010FFFF]+|[0-9]+|[^A-Za-z0-9\x80-\U0010FFFF \t-\r]+"
)


def make_corrupted_text(seed, num_words=80):
    """Return synthetic, deliberately corrupted text."""
    return prose(seed, num_words).upper().replace(" ", "!! ")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def reference_vectors(corpus):
    """Return two functions that map a word to its index vector and its context vector."""

    @cache
    def index_vector(word):
        return build_index_vectors(pa.array([word]), seed=0)[1][0].astype(float)

    context_sums = defaultdict(float)
    word_counts = Counter()
    for words in (TOKEN_PATTERN.findall(text or "") for text in corpus):
        word_counts.update(words)
        for i, word in enumerate(words):
            context_sums[word] += sum(
                map(index_vector, words[max(i - 2, 0) : i + 3])
            ) - index_vector(word)

    def context_vector(word):
        centered = (
            context_sums[word]
            - word_counts[word] * sum(context_sums.values()) / word_counts.total()
        )
        return (
            np.rint(63 * centered / np.linalg.norm(centered)) / 63
            if word_counts[word]
            else 0 * index_vector(word)
        )

    return index_vector, cache(context_vector)


def reference_pooling(text, index_fn, context_fn):
    index_vecs, context_vecs = (
        np.array(list(map(embed, TOKEN_PATTERN.findall(text))))
        for embed in (index_fn, context_fn)
    )
    rms_diffs = [
        np.sqrt(
            ((index_vecs[lag:] - index_vecs[:-lag]) ** 2).sum(axis=0) / len(index_vecs)
        )
        for lag in (1, 2)
    ]
    return np.concatenate(
        [
            context_vecs.mean(axis=0),
            context_vecs.std(axis=0),
            index_vecs.mean(axis=0),
            index_vecs.std(axis=0),
            *rms_diffs,
        ]
    )


def test_words_with_shared_context_get_similar_vectors_regardless_of_partitioning(
    spark,
):
    docs = documents(
        spark,
        ["a small cat eats fish", "a small dog eats fish", "WE 12 drive !!! northwards"]
        * 9,
    )
    vectors, coalesced_vectors = (
        WordVectors.fit(df).frequent for df in (docs, docs.coalesce(1))
    )
    indices = np.searchsorted(
        vectors.keys, build_index_vectors(pa.array(["cat", "dog", "drive"]), seed=0)[0]
    )
    cat, dog, drive = vectors.contexts[indices] / 63
    assert (
        cat @ dog > 0.6
        and cat @ drive < 0.2
        and np.array_equal(vectors.contexts, coalesced_vectors.contexts)
    )


@pytest.mark.parametrize("broadcast_words", [0, 40, 10_000])
def test_context_vectors_cover_vocabulary_and_pooling_matches_reference(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(random_indexing, "_WORDS_AT_ONCE", 7)
    monkeypatch.setattr(random_indexing, "_TASK_ENTRIES", 50)
    corpus = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 60) for seed in range(5)),
        make_corrupted_text(1, 20),
        prose(0, 60),
    ]
    vectors = WordVectors.fit(documents(spark, corpus), broadcast_words=broadcast_words)
    reference_fns = reference_vectors(corpus)
    assert vectors.table.count() == len(
        set(TOKEN_PATTERN.findall(" ".join(filter(None, corpus))))
    )
    assert len(vectors.frequent.keys) <= broadcast_words
    texts = [*corpus[3:], prose(99, 30)]
    pooled = vectors.judged_by_join(
        documents(spark, texts), lambda features, _: to_column(features), "array<float>"
    ).collect()
    assert len(pooled) == len(texts)
    for row in pooled:
        assert np.allclose(
            row.result,
            reference_pooling(texts[row.id], *reference_fns),
            rtol=1e-3,
            atol=1e-6,
        )


def test_network_learns_xor_and_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(3000, 2))
    targets = (inputs[:, 0] * inputs[:, 1] > 0).astype(int)
    network = Network.fit(inputs[:2000], targets[:2000])
    assert (
        np.mean((network.probabilities(inputs[2000:]) > 0.5) == targets[2000:]) > 0.93
    )

    def loss(weights):
        logits = (
            np.maximum(inputs @ weights[0] + weights[1], 0) @ weights[2] + weights[3]
        )
        l2_penalty = (
            WEIGHT_DECAY / 2 * ((weights[0] ** 2).sum() + (weights[2] ** 2).sum())
        )
        return np.mean(np.logaddexp(0, logits) - targets * logits) + l2_penalty

    deltas = [rng.normal(0, 1e-8, weight.shape) for weight in network.weights]
    loss_change = loss(list(map(np.add, network.weights, deltas))) - loss(
        network.weights
    )
    predicted_change = sum(
        (gradient * delta).sum()
        for gradient, delta in zip(network._gradients(inputs, targets), deltas)
    )
    assert loss_change == pytest.approx(predicted_change, rel=1e-2)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)


def test_handles_invalid_labels_and_edge_case_duplicate_and_long_texts(spark, tmp_path):
    rows = [(k, make_corrupted_text(k) if k % 3 == 0 else prose(k)) for k in range(90)]
    corrupted_tail_text = prose(1, 500) + make_corrupted_text(2, 200_000)
    long_prose = prose(3, 200_000)
    rows += [
        rows[0],
        (1, None),
        *(
            (None, text)
            for text in [*EDGE_CASE_TEXTS, corrupted_tail_text, long_prose, long_prose]
        ),
    ]
    label_rows = [(k, int(k % 3 > 0)) for k in range(60)] * 2 + [
        (None, 1),
        (61, None),
        (62, 7),
        (999, 0),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    classifier = QualityClassifier.fit(
        docs, add_conflicting_columns(labels(spark, label_rows)), max_examples=50
    )

    scored = classifier.score(docs).collect()
    scores = {row.text: row.score for row in scored}
    assert len(scored) == len(rows) and all(
        0 <= row.score == scores[row.text] <= 1 for row in scored
    )
    assert all((scores[text] >= 0.7) == (k % 3 > 0) for k, text in rows[60:90])
    assert (
        scores[None] == scores[""] == scores[" \t\n"] == 0
        and scores[corrupted_tail_text] < 0.3 < 0.7 < scores[long_prose]
    )
    assert classifier.filter(docs).count() == sum(row.score >= 0.7 for row in scored)
    assert_input_columns_preserved(scored)

    classifier.save(str(tmp_path / "model"))
    join_classifier = QualityClassifier.load(
        spark, str(tmp_path / "model"), broadcast_words=20
    )
    assert Counter(
        join_classifier.score(docs.selectExpr("*", "'own' AS SCORE")).collect()
    ) == Counter(scored)
    assert Counter(join_classifier.filter(docs).collect()) == to_multiset(
        [row for row in scored if row.score >= 0.7], *docs.columns
    )
    assert join_classifier.score(docs.limit(0)).collect() == []


def test_threshold_is_inclusive_and_empty_input_returns_no_rows(spark):
    docs = documents(spark, ["some words", None])
    empty_model = QualityClassifier.fit(docs.limit(0), labels(spark, [(0, 1), (1, 0)]))
    assert empty_model.score(docs.limit(0)).collect() == []
    assert [
        QualityClassifier(empty_model.words, None, score).filter(docs).count()
        for score in (0.7, 0.69999)
    ] == [1, 0]


@pytest.mark.parametrize("given, score", [([], 1.0), ([(0, 1)], 1.0), ([(0, 0)], 0.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, given, score):
    docs = documents(spark, ["some words", "others"])
    assert [
        row.score
        for row in QualityClassifier.fit(docs, labels(spark, given))
        .score(docs)
        .collect()
    ] == [score] * 2


def test_accuracy_and_calibration_on_held_out_labels(spark, medium_tables):
    scores = queries.quality_scores(spark, medium_tables)
    held_out = (
        scores.where("held_out")
        .join(table(spark, medium_tables, "labels"), "doc_id")
        .toPandas()
    )
    assert (held_out.predicted == (held_out.score >= 0.7)).all() and (
        (held_out.score - held_out.quality) ** 2
    ).mean() < 0.03
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.85


def test_held_out_labels_and_metadata_columns_do_not_affect_scores(
    spark, small_tables, tmp_path
):
    docs, labels_df = (
        table(spark, small_tables, name) for name in ("documents", "labels")
    )
    docs.selectExpr("doc_id", "text", "'x' AS lang", "'y' AS source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flip_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    labels_df.selectExpr("doc_id", flip_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    before, after = (
        sorted(queries.quality_scores(spark, str(path)).collect())
        for path in (small_tables, tmp_path)
    )
    assert before == after and all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in before
    )
