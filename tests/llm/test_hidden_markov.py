"""Test the hidden Markov model against path enumeration, a reference Baum-Welch, SQL and held-out texts."""

import math
import re
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from redloom.llm import hidden_markov, trellis, word_shards
from redloom.llm.hidden_markov import HiddenMarkovModel, TokenBlocks, initialize_model
from redloom.llm.queries import document_likelihoods
from redloom.llm.queries_sql import UNIGRAM_LIKELIHOODS
from redloom.llm.texts import sizes_to_offsets, hash_words
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

END = b""


def tokens_of(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), END]


def reference_scores(training_texts, texts, states, iterations):
    """Train with textbook Baum-Welch and return each text's log10 likelihood from the forward algorithm."""
    token_counts = Counter(
        token for text in training_texts for token in tokens_of(text)
    )
    total = sum(token_counts.values()) + len(token_counts) + 1
    transitions, initial_emissions = initialize_model(
        hash_words(pa.array(list(token_counts))), states, seed=0
    )
    emissions = dict(zip(token_counts, initial_emissions))

    def forward(tokens):
        alphas, scales = [], []
        for token in tokens:
            alpha = (
                alphas[-1] @ transitions[:-1] if alphas else transitions[-1]
            ) * emissions.get(token, 1 / total)
            scales.append(alpha.sum())
            alphas.append(alpha / alpha.sum())
        return alphas, scales

    for _ in range(iterations):
        transition_counts, emission_counts = np.zeros_like(transitions), {
            token: np.zeros(states) for token in token_counts
        }
        for tokens in map(tokens_of, training_texts):
            (alphas, scales), beta = forward(tokens), np.ones(states)
            for t in reversed(range(len(tokens))):
                emission_counts[tokens[t]] += alphas[t] * beta
                weighted_beta = emissions[tokens[t]] * beta / scales[t]
                if t:
                    transition_counts[:-1] += transitions[:-1] * np.outer(
                        alphas[t - 1], weighted_beta
                    )
                else:
                    transition_counts[-1] += transitions[-1] * weighted_beta
                beta = transitions[:-1] @ weighted_beta
        state_priors = transition_counts.sum(axis=0) / transition_counts.sum()
        transitions = (transition_counts + state_priors) / (
            transition_counts.sum(axis=1, keepdims=True) + 1
        )
        emissions = {
            token: (counts / state_priors + 1) / total
            for token, counts in emission_counts.items()
        }
    return [np.log10(forward(tokens_of(text))[1]).sum() for text in texts]


def scores_by_id(model, docs):
    return {row.doc_id: row for row in model.score(TokenBlocks.of(docs)).collect()}


def test_forward_backward_matches_brute_force_path_enumeration(monkeypatch):
    monkeypatch.setattr(trellis, "TOKENS_AT_ONCE", 8)
    rng = np.random.default_rng(1)
    transitions = rng.dirichlet(np.ones(3), 4)
    emissions = rng.dirichlet(np.ones(5), 3).T
    sequences = [rng.integers(5, size=length) for length in [1, 6, 3, 3, 1, 5, 2]]
    likelihoods = []
    transition_counts = np.zeros_like(transitions)
    emission_counts = np.zeros_like(emissions)
    for codes in sequences:
        path_probs = {
            path: math.prod(transitions[step] for step in pairwise([-1, *path]))
            * emissions[codes, path].prod()
            for path in product(range(3), repeat=len(codes))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            np.add.at(
                transition_counts,
                ([-1, *path[:-1]], path),
                probability / likelihoods[-1],
            )
            np.add.at(emission_counts, (codes, path), probability / likelihoods[-1])
    args = (
        np.concatenate(sequences),
        sizes_to_offsets(list(map(len, sequences))),
        transitions,
        emissions,
    )
    np.testing.assert_allclose(trellis.log10_likelihoods(*args), np.log10(likelihoods))
    for actual, expected in zip(
        trellis.expected_counts(*args), [transition_counts, emission_counts]
    ):
        np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize("in_small_parts", [False, True])
def test_training_across_blocks_and_shards_matches_reference(
    spark, monkeypatch, session_settings, in_small_parts
):
    if in_small_parts:
        monkeypatch.setattr(hidden_markov, "BLOCK_TOKENS", 300)
        monkeypatch.setattr(word_shards, "SHARD_WORDS", 50)
        monkeypatch.setattr(word_shards, "_WAITING_KEYS", 20)
        session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    training_texts = [
        *(prose(k, letters=["etaoin", "KLMuvw"][k % 2]) for k in range(30)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *training_texts,
        *(prose(k, letters="etaoin") for k in range(50, 55)),
        prose(99, words=30_000),
    ]
    model = HiddenMarkovModel.fit(
        TokenBlocks.of(documents(spark, training_texts)), states=3, iterations=3
    )
    scored = scores_by_id(model, add_conflicting_columns(documents(spark, texts)))
    expected = reference_scores(training_texts, texts, states=3, iterations=3)
    assert [scored[k].score for k in range(len(texts))] == pytest.approx(
        expected, rel=1e-6
    )
    vocabulary = {token for text in training_texts for token in tokens_of(text)}
    assert model.chain.vocabulary_size == len(vocabulary)
    assert all(
        scored[k].n_known == sum(map(vocabulary.__contains__, tokens_of(text)))
        for k, text in enumerate(texts)
    )


def test_query_matches_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_tables
):
    actual = document_likelihoods(spark, medium_tables).toArrow()
    held_out_ids = [
        doc_id
        for doc_id in actual["doc_id"].to_pylist()
        if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    expected = run_duckdb_query(
        medium_tables,
        f"CREATE VIEW held_out AS SELECT unnest({held_out_ids}); {UNIGRAM_LIKELIHOODS}",
    )
    assert_same_rows(actual.drop_columns("score"), expected)
    held_out = actual.filter(actual["held_out"]).to_pandas()
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.1


def test_held_out_texts_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(40)]
    results = []
    for name, held_out_text in [
        ("copied", prose(0)),
        ("strange", "words of no other text"),
    ]:
        texts = [
            held_out_text if is_held_out else prose(doc_id)
            for doc_id, is_held_out in enumerate(held_out)
        ]
        (tmp_path / name).mkdir()
        pq.write_table(
            pa.table({"doc_id": range(40), "text": texts}),
            tmp_path / name / "documents.parquet",
        )
        results.append(document_likelihoods(spark, str(tmp_path / name)))
    assert (
        any(held_out)
        and [row.held_out for row in sorted(results[0].collect())] == held_out
    )
    assert_same_rows(
        results[0].where("NOT held_out"),
        results[1].where("NOT held_out").toArrow(),
        rel=1e-6,
    )


def test_single_state_model_matches_unigram_model_after_save_and_load(spark, tmp_path):
    docs = documents(
        spark, [(7, prose(1)), (7, prose(1)), (None, prose(2)), (None, None)]
    )
    HiddenMarkovModel.fit(TokenBlocks.of(docs), states=1, iterations=1).save(
        str(tmp_path / "model")
    )
    scored = (
        HiddenMarkovModel.load(spark, str(tmp_path / "model"))
        .score(TokenBlocks.of(docs))
        .collect()
    )
    assert Counter((row.doc_id, row.n_tokens, row.n_known) for row in scored) == {
        (7, 81, 81): 2,
        (None, 81, 81): 1,
        (None, 1, 1): 1,
    }
    assert [row.score for row in scored] == pytest.approx(
        [row.base_score for row in scored]
    )


def test_fit_and_score_handle_empty_input(spark):
    model = HiddenMarkovModel.fit(TokenBlocks.of(documents(spark, [])), iterations=2)
    assert scores_by_id(model, documents(spark, [])) == {}
    assert tuple(
        scores_by_id(model, documents(spark, ["two words"]))[0]
    ) == pytest.approx((0, 3, 0, 0, 0))
