"""Test detection and removal of benchmark contamination in documents. The benchmark items are synthetic."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from redloom.llm import queries, queries_sql
from redloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contamination,
)
from tests.brute_force import read_rows
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    to_multiset,
    documents,
    prose,
    add_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (10, "One two three four five"),
    (9, "two, THREE four"),
    (9, "two three four"),
    (2, "Éa b"),
]
BENCHMARK_ITEMS += [(None, "nameless"), (3, None), (4, "?!")]

CASES = [
    (1, "> ONE-two\nthree_four; and one two", [1, 2, 3, 4], [9, 10], "> and one two"),
    (2, "three four five three four five.", [1, 2, 3, 4, 5, 6], [10], ""),
    (2, "éa b but Éa B!", [4, 5], [2], "éa b but "),
    (None, "a nameless thing", [2], [], "a thing"),
    (None, "one two", [], [], "one two"),
    (5, "onetwo three four 5", [], [], "onetwo three four 5"),
]


@pytest.fixture
def benchmark(spark):
    return add_conflicting_columns(
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")
    )


@pytest.mark.parametrize("huge", [False, True], ids=["broadcast", "shuffled"])
def test_finds_removes_and_drops_contamination(spark, benchmark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    cases = [
        *CASES,
        CASES[0],
        *((20 + k, text, [], [], text) for k, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs_df = add_conflicting_columns(documents(spark, [case[:2] for case in cases]))

    annotated_rows = find_contamination(docs_df, benchmark, 3).collect()
    assert sorted(
        (str(row[:2]), row.hit_words, row.item_ids) for row in annotated_rows
    ) == sorted((str(case[:2]), *case[2:4]) for case in cases)
    cleaned_rows, filtered_rows = (
        transform(docs_df, benchmark, 3).collect()
        for transform in (remove_contamination, drop_contaminated)
    )
    assert to_multiset(cleaned_rows, "doc_id", "text") == Counter(
        (case[0], case[4]) for case in cases
    )
    assert to_multiset(filtered_rows, "doc_id", "text") == Counter(
        case[:2] for case in cases if not case[2]
    )
    assert_input_columns_preserved(annotated_rows + cleaned_rows + filtered_rows)


def test_hash_collisions_do_not_cause_false_positives(spark, benchmark, monkeypatch):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda column: xxhash64(column) % 2)
    result_df = find_contamination(
        documents(spark, [prose(1), "one two three"]), benchmark, 3
    ).orderBy("doc_id")
    assert [row.hit_words for row in result_df.collect()] == [[], [1, 2, 3]]


def test_finds_match_at_end_of_long_text(spark, benchmark):
    (row,) = find_contamination(
        documents(spark, ["word " * 200_000 + "three four five"]), benchmark, 3
    ).collect()
    assert (row.n_words, row.hit_words) == (200_003, [200_001, 200_002, 200_003])


def test_splits_words_only_on_non_alphanumeric_ascii(spark, benchmark):
    code_points = [*range(0x180), 0x2028, 0x3000, 0x1F600]
    rows = find_contamination(
        documents(spark, [(code, f"a{chr(code)}b") for code in code_points]), benchmark
    ).collect()
    delimiters = {
        *range(0x30),
        *range(0x3A, 0x41),
        *range(0x5B, 0x61),
        *range(0x7B, 0x80),
    }
    assert {row.doc_id: row.n_words for row in rows} == {
        code: 1 + (code in delimiters) for code in code_points
    }


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    assert find_contamination(
        documents(spark, ["a b"]), benchmark.limit(0)
    ).collect() == [(0, "a b", 2, [], [])]


def test_benchmark_overlap_query_matches_duckdb(spark, medium_tables):
    expected = run_duckdb_query(medium_tables, queries_sql.BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, medium_tables), expected)


def test_benchmark_overlap_query_matches_brute_force_ngram_search(spark, medium_tables):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = defaultdict(set)
    for item in read_rows(medium_tables, "benchmark"):
        for start in range(max(len(words := tokenize(item["text"])) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(str(item["item_id"]))
    expected = []
    ngram_lengths = set(map(len, ngram_index))
    for row in read_rows(medium_tables, "documents"):
        words = tokenize(row["text"])
        spans = [
            (k, k + n)
            for n in ngram_lengths
            for k in range(len(words) - n + 1)
            if words[k : k + n] in ngram_index
        ]
        hit_positions = {position for span in spans for position in range(*span)}
        matched_ids = {
            item_id for start, end in spans for item_id in ngram_index[words[start:end]]
        }
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert sorted(queries.benchmark_overlap(spark, medium_tables).collect()) == sorted(
        expected
    )
