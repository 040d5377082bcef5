"""Test language identification against a reference implementation and on held-out documents."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from redloom.llm import queries
from redloom.llm.language_id import UNKNOWN_PENALTY, LanguageIdentifier
from redloom.plans.tables import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)

ALPHABETS = {"el": "αβγδεζηθικ", "xa": "aeioumnpst", "xb": "aeiyklmnrz"}
TRAINING_DOCS = [
    (lang, prose(seed, 150, letters))
    for lang, letters in ALPHABETS.items()
    for seed in range(4)
]


@pytest.fixture(scope="module")
def training(spark):
    langs, texts = zip(
        *TRAINING_DOCS, (None, "qqq qqq qqq"), ("xa", None), ("silent", "1 2 3")
    )
    return add_conflicting_columns(documents(spark, list(texts), lang=langs))


@pytest.fixture(scope="module")
def identifier(training):
    return LanguageIdentifier.fit(training)


def reference_prediction(text):
    def extract_ngrams(word, n):
        return (
            [f" {word} "[k : k + n] for k in range(len(word) + 3 - n)] if n else [word]
        )

    counts = defaultdict(Counter)
    for lang, training_text in TRAINING_DOCS:
        for n in range(6):
            counts[n, lang].update(
                ngram
                for word in re.findall(r"\w+", training_text)
                for ngram in extract_ngrams(word, n)
            )
    log_probs = {
        key: {ngram: math.log(count / freqs.total()) for ngram, count in freqs.items()}
        for key, freqs in counts.items()
    }
    words = re.findall(r"[^\W\d]+", text.lower())
    totals = np.zeros(len(ALPHABETS))
    for word in words:
        for n in (0, 5, 4, 3, 2, 1):
            if ngrams := [
                ngram
                for ngram in extract_ngrams(word, n)
                if any(ngram in log_probs[n, lang] for lang in ALPHABETS)
            ]:
                oov_log_prob = (
                    min(min(log_probs[n, lang].values()) for lang in ALPHABETS)
                    - UNKNOWN_PENALTY
                )
                totals += [
                    np.mean(
                        [
                            log_probs[n, lang].get(ngram, oov_log_prob)
                            for ngram in ngrams
                        ]
                    )
                    for lang in ALPHABETS
                ]
                break
    return (
        list(ALPHABETS)[totals.argmax()],
        1 / np.exp((totals - totals.max()) / math.sqrt(len(words))).sum(),
    )


def test_word_scoring_with_ngram_backoff_matches_reference(spark, identifier):
    texts = [
        TRAINING_DOCS[5][1][:30],
        "Mean 4 NAME",
        "qaq",
        "ΑΒΓ ein",
        *(prose(90 + k, 3, "aeimnprz") for k in range(6)),
    ]
    for row in identifier.predict(documents(spark, texts)).collect():
        language, score = reference_prediction(row.text)
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, rel=1e-5))


def test_handles_edge_case_duplicate_and_long_texts(spark, identifier):
    undetermined = [None, "", " \n", "12 + 34", "😀 — ́"]
    mostly_xb = prose(1, 2000, ALPHABETS["xa"]) + prose(2, 200_000, ALPHABETS["xb"])
    expected = dict.fromkeys(undetermined, ("und", 0.0)) | {
        "qqq": ("el", pytest.approx(1 / 3, abs=0.02))
    }
    expected |= {
        mostly_xb: ("xb", 1.0),
        "pots" * 50_000: ("xa", pytest.approx(0.7, abs=0.3)),
    }
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in expected] * 2)
    )
    actual = identifier.predict(docs).collect()
    assert len(actual) == 2 * len(expected)
    assert all(row.score == expected[row.text][1] for row in actual)
    assert all(
        row.lang_pred == expected[row.text][0] for row in actual if row.text != "qqq"
    )
    assert_input_columns_preserved(actual)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = documents(spark, ["same words", "same words"], lang=["zz", "aa"])
    assert LanguageIdentifier.fit(docs).predict(docs).first()[-2:] == ("aa", 0.5)
    empty_model = LanguageIdentifier.fit(docs.limit(0))
    assert (
        empty_model.predict(docs).first()[-2:] == ("und", 0.0)
        and empty_model.predict(docs.limit(0)).collect() == []
    )


def test_keeps_full_vocabulary_with_many_languages(spark):
    rows = TRAINING_DOCS + [(f"tiny{i}", "one row") for i in range(96)]
    model = LanguageIdentifier.fit(
        documents(spark, [text for _, text in rows], lang=[lang for lang, _ in rows])
    )
    words = {(lang, word) for lang, text in rows for word in re.findall(r"\w+", text)}
    assert model.entries.where("n = 0").count() == len(words)


@pytest.mark.parametrize("broadcast_entries", [0, 100])
def test_join_based_prediction_matches_broadcast_after_save_and_load(
    spark, identifier, tmp_path, monkeypatch, broadcast_entries
):
    monkeypatch.setattr("redloom.operators.joins.ROWS_PER_TASK", 20)
    texts = [
        *EDGE_CASE_TEXTS,
        TRAINING_DOCS[5][1],
        "qaq qaq",
        "ΑΒΓ ein",
        *(prose(90 + k, 5, "aeimnprz") for k in range(20)),
    ]
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts * 2] + [(7, "same row")] * 50)
    )
    identifier.save(str(tmp_path / "model"))
    predict_with_joins = LanguageIdentifier.load(spark, str(tmp_path / "model")).predict
    actual = predict_with_joins(
        docs.selectExpr("*", "1 AS lang_pred", "'own' AS score"), broadcast_entries
    )
    assert Counter(actual.collect()) == Counter(identifier.predict(docs).collect())


def test_held_out_labels_and_sources_do_not_affect_predictions(
    spark, small_tables, tmp_path
):
    override_exprs = [
        "if(crc32(string(doc_id)) % 5 = 0, 'xx', lang) AS lang",
        "'elsewhere' AS source",
    ]
    docs = table(spark, small_tables, "documents").selectExpr(
        "doc_id", "text", *override_exprs
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        sorted(queries.document_languages(spark, str(path)).collect())
        for path in (small_tables, tmp_path)
    )
    assert before == after and all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in before
    )


def test_accuracy_on_held_out_documents(spark, medium_tables):
    docs = table(spark, medium_tables, "documents")
    results = (
        queries.document_languages(spark, medium_tables).join(docs, "doc_id").toPandas()
    )
    held_out = results[results.held_out]
    assert (
        len(results) == docs.count()
        and 0.15 < len(held_out) / len(results) < 0.25
        and results.score.between(0, 1).all()
    )
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98
