"""Test byte-pair encoding against a per-word reference implementation and the tokenizers package."""

import hashlib
import json
import os
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from redloom.llm import queries
from redloom.llm.bpe import BpeTokenizer, decode, encode, round_trip
from redloom.llm.pair_index import MergeRules, apply_merges
from redloom.llm.texts import sizes_to_offsets
from tests.brute_force import read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)

MERGE_RULES = [
    (0, 0, 2),
    (0, 1, 3),
    (2, 2, 4),
    (1, 1, 5),
    (3, 3, 6),
    (2, 0, 7),
    (1, 2, 8),
    (4, 4, 9),
]
TEXT_FRAGMENTS = [
    *" \n\t\v\x1c\x85\xa0 　aAΣİé'1!<日😀\0",
    "'s",
    "  ",
    "the",
    "</w>",
    "<|endoftext|>",
    "<|startoftext|>",
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    return BpeTokenizer.from_file(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


def expected_round_trips(reference, texts):
    ids = [reference.encode(text or "", add_special_tokens=False).ids for text in texts]
    return ids, reference.decode_batch(ids, skip_special_tokens=False)


def merged_directly(word):
    ranks = {rule[:2]: rank for rank, rule in enumerate(MERGE_RULES)}
    while candidates := [
        (ranks[pair], position)
        for position, pair in enumerate(pairwise(word))
        if pair in ranks
    ]:
        rank, position = min(candidates)
        word = [*word[:position], MERGE_RULES[rank][2], *word[position + 2 :]]
    return word


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 1]), min_size=1, max_size=25), max_size=12
    )
)
def test_batched_merges_match_per_word_merges(words):
    symbols, offsets = np.array(sum(words, []), int), sizes_to_offsets(
        list(map(len, words))
    )
    tokens, offsets = apply_merges(
        symbols, offsets, MergeRules(*np.array(MERGE_RULES).T)
    )
    assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(merged_directly, words)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)),
        min_size=1,
        max_size=20,
    )
)
def test_encode_and_decode_match_reference_on_arbitrary_text(tokenizers, texts):
    tokenizer, reference = tokenizers
    ids = tokenizer.encode(pa.array(texts))
    assert (ids.to_pylist(), tokenizer.decode(ids).to_pylist()) == expected_round_trips(
        reference, texts
    )


def test_handles_edge_case_duplicate_and_long_texts(spark, tokenizers):
    tokenizer, reference = tokenizers
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "ends in\n\n",
        "begins",
        prose(1, 100_000),
        "ab" * 50_000,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    actual = decode(encode(docs_df, tokenizer), tokenizer).collect()
    assert Counter(row.text for row in actual) == Counter(texts)
    expected = expected_round_trips(reference, [row.text for row in actual])
    assert (
        [row.token_ids for row in actual],
        [row.decoded for row in actual],
    ) == expected
    assert_input_columns_preserved(actual)
    assert round_trip(docs_df.limit(0), tokenizer).collect() == []


def test_decode_skips_null_and_unknown_ids_and_handles_incomplete_utf8(
    spark, tokenizers
):
    tokenizer, reference = tokenizers
    df = spark.createDataFrame(
        [(0, None), (1, [None, 64, -5, 10**6, 127])], "number int, token_ids array<int>"
    )
    assert [row.decoded for row in sorted(decode(df, tokenizer).collect())] == [
        "",
        reference.decode([64, 127]),
    ]


def test_latin_characters_match_reference_in_varied_contexts(tokenizers):
    tokenizer, reference = tokenizers
    texts = [
        f"{char} a{char}b 1{char}{char}2 !{char}? '{char}"
        for char in map(chr, range(0x260))
    ]
    assert (
        tokenizer.encode(pa.array(texts)).to_pylist()
        == expected_round_trips(reference, texts)[0]
    )


@pytest.mark.parametrize("part", ["normalizer", "pre_tokenizer", "decoder", "model"])
def test_rejects_unsupported_tokenizer_components(tmp_path, part):
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        (tmp_path / "other.json").write_text(
            json.dumps(json.load(file) | {part: {"type": "Other"}})
        )
    with pytest.raises(ValueError, match="not supported"):
        BpeTokenizer.from_file(str(tmp_path / "other.json"))


def test_rejects_merge_rules_that_depend_on_later_rules():
    with pytest.raises(ValueError, match="order of their ranks"):
        MergeRules(*np.array(MERGE_RULES[::-1]).T)


def test_document_tokens_query_matches_reference(spark, medium_tables):
    rows = read_rows(medium_tables, "documents")
    reference = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    expected = [
        (
            row["doc_id"],
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (np.array(ids, "<u4"), text.encode())
            ),
        )
        for row, ids, text in zip(
            rows, *expected_round_trips(reference, [row["text"] for row in rows])
        )
    ]
    assert sorted(queries.document_tokens(spark, medium_tables).collect()) == sorted(
        expected
    )
