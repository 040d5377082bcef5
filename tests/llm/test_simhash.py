"""Test Golay keys, connected components and near-duplicate groups against an all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from redloom.llm import queries, simhash
from redloom.llm.components import connected_components
from redloom.llm.golay import find_nearby_codewords
from redloom.llm.simhash import (
    drop_near_duplicates,
    generate_fuzzy_keys,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.brute_force import read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    to_multiset,
    documents,
    prose,
    add_conflicting_columns,
)


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match.group().lower(), text or ""),
    )
    shingles = [
        " ".join(words[k : k + shingle_size])
        for k in range(max(len(words) - shingle_size + 1, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    """Return the lowest index in each fingerprint's connected component, linking pairs by Hamming distance."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def to_duplicate_groups(pairs):
    groups = defaultdict(set)
    for member, group in pairs:
        groups[group].add(member)
    return {frozenset(members) for members in groups.values() if len(members) > 1}


def test_golay_code_is_perfect_and_each_word_has_one_or_six_nearby_codewords():
    words_per_codeword = np.zeros(4096, int)
    neighbor_histogram = Counter()
    for words in np.split(np.arange(2**23), 16):
        codewords = find_nearby_codewords(words)
        words_per_codeword += np.bincount(codewords[:, 0], minlength=4096)
        neighbor_histogram.update(
            dict(zip(*np.unique((codewords >= 0).sum(axis=1), return_counts=True)))
        )
    assert set(words_per_codeword) == {2048} and neighbor_histogram == {
        1: 277 * 4096,
        6: 1771 * 4096,
    }


@pytest.mark.parametrize(
    "centre",
    [0, 2**64 - 1, *(random.Random(seed).getrandbits(64) for seed in range(6))],
)
def test_fingerprints_within_hamming_distance_three_share_a_key(centre):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    fingerprints = (np.array(flip_masks, np.uint64) ^ np.uint64(centre)).view(np.int64)
    keys, key_fingerprints = generate_fuzzy_keys(fingerprints)
    assert (
        len(
            np.unique(
                key_fingerprints[
                    np.isin(keys, keys[key_fingerprints == fingerprints[0]])
                ]
            )
        )
        == len(fingerprints)
        == 43_745
    )


@pytest.mark.parametrize("max_distance, crowd", [(3, 4096), (3, 5), (1, 4096)])
def test_linked_components_match_all_pairs_reference(
    spark, monkeypatch, session_settings, max_distance, crowd
):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng, fingerprints = random.Random(1), [0]
    for _ in range(150):
        fingerprints.append(
            fingerprints[-1]
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 3, 3, 4]))
            )
        )
    dense_cluster = [
        fingerprints[40] ^ (rng.getrandbits(64) & 0x8888_8888_8888_8888)
        for _ in range(150)
    ]
    fingerprints = list(
        {*fingerprints, *dense_cluster, *(rng.getrandbits(64) for _ in range(100))}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    edges = link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": signed})), max_distance
    )
    expected = to_duplicate_groups(
        zip(signed.tolist(), reference_components(fingerprints, max_distance))
    )
    assert to_duplicate_groups(connected_components(edges).collect()) == expected


def test_connected_components_of_long_path_and_star_graphs(spark):
    edges = (
        spark.range(600)
        .selectExpr("id AS a", "if(id < 300, id + 1, 1000) AS b")
        .filter("a != 300")
    )
    path = frozenset(range(301))
    star = frozenset([*range(301, 600), 1000])
    assert to_duplicate_groups(connected_components(edges).collect()) == {path, star}


@pytest.mark.parametrize("size", [1, 3])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark, size):
    texts = [
        *EDGE_CASE_TEXTS,
        "A\vb\x1cC\r\nd  E",
        "tie one",
        "a b c d",
        prose(1, 70_000),
    ]
    actual = (
        documents(spark, texts)
        .select("doc_id", simhash.fingerprint(F.col("text"), size))
        .collect()
    )
    assert [value % 2**64 for _, value in sorted(actual)] == [
        reference_fingerprint(text, size) for text in texts
    ]


def test_keeps_one_row_per_group_with_null_ids_duplicate_ids_and_conflicting_columns(
    spark,
):
    long_text = prose(1, 3000)
    other_text = prose(2)
    null_id_text = prose(3)
    rows = [
        (5, long_text),
        (5, long_text),
        (6, long_text.upper()),
        (4, long_text + " more"),
        (None, long_text),
        (8, other_text),
        (8, other_text),
    ]
    rows += [
        (8, prose(4)),
        (None, null_id_text),
        (None, null_id_text),
        (2, None),
        (1, " "),
        (3, ""),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    component_ids = [4] * 5 + [8] * 3 + [None] * 2 + [1] * 3
    expected = Counter(zip([doc_id for doc_id, _ in rows], component_ids))
    assert (
        to_multiset(near_duplicate_groups(docs).collect(), "doc_id", "component_id")
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_multiset(
        actual := deduplicated_df.collect(), "doc_id", "text"
    ) == Counter(rows[k] for k in (3, 5, 7, 8, 11))
    assert_input_columns_preserved(actual)


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="distances from 0 to 3"):
        near_duplicate_groups(documents(spark, ["a"]), max_distance=4)


def test_near_duplicates_report_matches_reference(spark, medium_tables):
    rows = sorted(read_rows(medium_tables, "documents"), key=lambda row: row["doc_id"])
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    expected = [
        (row["doc_id"], f"{value:016x}", rows[root_index]["doc_id"])
        for row, value, root_index in zip(
            rows, fingerprints, reference_components(fingerprints)
        )
    ]
    assert sorted(queries.near_copies(spark, medium_tables).collect()) == expected


def test_intermediate_search_tables_are_deleted_after_grouping(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("redloom.session.shared_folder", lambda spark: str(tmp_path))
    text = prose(1, 3000)
    groups = near_duplicate_groups(
        documents(spark, [text, f"{text} and some more words"])
    )
    assert sorted(path.name.split("-")[0] for path in tmp_path.iterdir()) == [
        "components",
        "fingerprints",
        "leaders",
    ]
    assert [row.component_id for row in groups.collect()] == [0, 0]
