"""Test suffix sorting and repeated-passage removal against brute-force reference implementations."""

import bisect
import hashlib
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from redloom.llm import anchors, queries, repeats
from redloom.llm.anchors import TextSpans, find_anchor_runs, count_windows
from redloom.llm.repeats import find_repeats, remove_repeats
from redloom.llm.suffix_sort import rank_suffixes
from redloom.session import shared_folder
from tests.brute_force import read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    to_multiset,
    documents,
    prose,
    add_conflicting_columns,
)


def reference_removed_bytes(texts, length):
    """Yield each text's bytes, in order, with a mask of the bytes covered by a previously seen window."""
    seen = set()
    for data in ((text or "").encode() for text in texts):
        mask = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                mask[start : start + length] = True
            seen.add(window)
        yield np.frombuffer(data, np.uint8), mask


def mask_to_spans(mask):
    return [
        tuple(pair)
        for pair in np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
    ]


def make_overlapping_texts():
    rng = random.Random(3)
    base = prose(0, 300)
    shared_line = prose(1, 14)
    edited = [
        base[:pos] + "#" + base[pos + 1 :] for pos in rng.sample(range(len(base)), 8)
    ]
    embedded = [
        f"{prose(seed, 9)} {shared_line} {prose(-seed, 9)}" for seed in range(10, 40)
    ]
    boundary_cases = [
        base[500 : 500 + size] + "~" for size in (15, 16, 17, 99, 100, 101)
    ]
    halves = [prose(5, 40), prose(5, 40)[:60], prose(5, 40)[60:120]]
    periodic = [
        "ab" * 400,
        "ba" * 60,
        "é" * 333,
        prose(6, 5) * 30,
        "".join(rng.choices("01", k=3000)),
    ]
    return [
        *EDGE_CASE_TEXTS,
        *edited,
        base,
        *embedded,
        *boundary_cases,
        *halves,
        *periodic,
        base,
        prose(7, 60) + base[:700] * 2,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 20, b"a" * 33]), max_size=30
    ),
    st.integers(1, 90),
)
def test_suffix_ranks_match_lexicographic_order(chunks, length):
    data = b"".join(chunks).ljust(length)
    starts = np.arange(len(data) - length + 1)
    keys = [(start % 3, data[start : start + length]) for start in starts]
    sorted_keys = sorted(keys)
    ranks = rank_suffixes(np.frombuffer(data, np.uint8), starts, starts % 3, length)
    assert ranks.tolist() == [bisect.bisect_left(sorted_keys, key) for key in keys]


@pytest.mark.parametrize("length", [16, 37, 100])
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    monkeypatch, length
):
    monkeypatch.setattr(anchors, "BLOCK_WINDOWS", 500)
    texts = pa.array([text or "" for text in make_overlapping_texts()], pa.binary())
    counts = count_windows(texts, length)
    coverage = Counter()
    window_anchors = {}
    for runs in find_anchor_runs(
        texts, TextSpans(np.arange(len(counts)), np.zeros_like(counts), counts), length
    ):
        for row, start, end, anchor, offset in zip(
            *runs.windows, runs.anchors, runs.leads
        ):
            data = texts[row].as_py()
            for step, pos in enumerate(range(start, end)):
                coverage[row, pos] += 1
                assert window_anchors.setdefault(
                    data[pos : pos + length], (anchor, offset - step)
                ) == (anchor, offset - step)
    assert len(coverage) == counts.sum() and set(coverage.values()) == {1}


@pytest.mark.parametrize("length, crowd", [(100, 2048), (100, 2), (16, 3)])
def test_find_repeats_matches_brute_force(
    spark, monkeypatch, session_settings, length, crowd
):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    texts = make_overlapping_texts()
    docs = documents(spark, [(k * 2**56 - 2**62, text) for k, text in enumerate(texts)])
    actual = find_repeats(docs, length).orderBy("doc_id").collect()
    expected = [
        (mask_to_spans(mask), data[~mask].tobytes())
        for data, mask in reference_removed_bytes(texts, length)
    ]
    assert [(row.removed, row.kept) for row in actual] == expected


def test_long_texts_are_not_truncated(spark):
    text = prose(9, 250_000)
    repeats_df = find_repeats(
        documents(spark, [text + "|" + text[:5000], "z" * 10**6, "!" + text[-150:]])
    ).orderBy("doc_id")
    expected_spans = [[(len(text) + 1, len(text) + 5001)], [(1, 10**6)], [(1, 151)]]
    assert [
        row.removed for row in repeats_df.select("removed").collect()
    ] == expected_spans


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    first, second, third = (prose(seed, 40) for seed in range(3))
    rows = [
        (None, f"<{first}>"),
        (7, first),
        (7, first),
        (8, first),
        (9, second),
        (9, third),
        (None, None),
        (3, ""),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows).selectExpr("*", "-1L AS n_chars")
    )
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.dtypes == docs.dtypes
    expected = [(None, "<>"), *rows[1:3], *rows[4:]]
    assert to_multiset(actual := cleaned_df.collect(), "doc_id", "text") == Counter(
        expected
    )
    assert all(row.n_chars == (2 if row.text == "<>" else -1) for row in actual)
    assert_input_columns_preserved(actual)


def test_remove_repeats_does_not_split_multibyte_characters(spark):
    # In UTF-8, the characters before the passage share their last byte, and those after it share their first byte.
    docs = documents(spark, [f"é{prose(1)}ä", f"xĩ{prose(1)}öy"])
    assert find_repeats(docs).filter("doc_id = 1").first().kept == b"x\xc4\xb6y"
    assert remove_repeats(docs).filter("doc_id = 1").first().text == "xy"


def test_handles_empty_input_and_rejects_invalid_min_length(spark):
    assert find_repeats(documents(spark, [])).collect() == []
    assert not list(Path(shared_folder(spark)).glob("interim-*"))
    with pytest.raises(ValueError, match="min_length"):
        find_repeats(documents(spark, []), 8)


def test_repeated_passages_report_matches_reference(spark, small_tables):
    rows = sorted(read_rows(small_tables, "documents"), key=lambda row: row["doc_id"])
    expected = [
        (
            row["doc_id"],
            len(data),
            mask.sum(),
            len(mask_to_spans(mask)),
            hashlib.sha256(data[~mask]).hexdigest(),
        )
        for row, (data, mask) in zip(
            rows, reference_removed_bytes([row["text"] for row in rows], 100)
        )
    ]
    assert sorted(queries.repeated_passages(spark, small_tables).collect()) == expected
