"""Test the conversation prefix trie against a dictionary-based reference. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from redloom.llm import path_forest, prefix_trie
from redloom.llm.path_forest import STEP, PathForest
from redloom.llm.prefix_trie import MEASURES, build_trie
from tests.llm.corpora import add_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PATH_SEGMENTS = [[1], [2, 0, 3], [2, 0, 3, 5, 4]]


def reference_trie(conversations):
    """Return the expected node rows for a mapping of conversation ID to a list of ``(role, text)`` turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    rows, leaf_counts, saved_tokens = [], {}, {}
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_nodes = ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_tokens[node] = sum(saved_tokens[child] for child in child_nodes) + (
            len(ids) - 1
        ) * len(node[-1][1].encode() if node else b"")
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent_conv_id = ids_by_prefix[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                ids[0],
                len(node),
                parent_conv_id,
                len(ids),
                len(child_nodes),
                leaf_counts[node],
                saved_tokens[node],
                digest,
            )
        )
    return sorted(rows)


def build_test_trie(spark, conversations):
    rows = [
        (conv_id, 10 * k, *turn)
        for conv_id, turns in conversations.items()
        for k, turn in enumerate(turns)
    ]
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    return build_trie(spark.createDataFrame(rows, TURNS_SCHEMA).repartition(3), ids_df)


def collect_trie_rows(trie):
    return sorted(
        map(tuple, trie.with_end_digests().select(*MEASURES, "ends_sha256").collect())
    )


def make_overlapping_conversations():
    """Generate conversations from a few distinct turns, so many prefixes are shared. A third are identical; two are very long."""
    rng = random.Random(5)
    turns = [
        (role, text)
        for role in ["user", "assistant"]
        for text in ["", "hi", "ça va? 😀"]
    ]
    conversations = [
        rng.choices(turns, [9, 5, 1, 3, 1, 1], k=rng.randint(0, 6)) for _ in range(300)
    ]
    conversations += [turns[:3]] * 150 + [
        turns * 40,
        turns * 39 + turns[::-1],
        [("user", "long " * 100_000)] * 2,
    ]
    return dict(zip(rng.sample(range(-500, 2000), len(conversations)), conversations))


def test_nodes_match_reference_trie(spark):
    conversations = make_overlapping_conversations()
    assert collect_trie_rows(build_test_trie(spark, conversations)) == reference_trie(
        conversations
    )


def test_merges_forests_across_blocks_partitions_and_levels(
    spark, as_if_huge, monkeypatch, session_settings
):
    monkeypatch.setattr(prefix_trie, "FAN_IN", 6)
    session_settings({"spark.sql.shuffle.partitions": "17"})
    conversations = make_overlapping_conversations()
    trie = build_test_trie(spark, conversations)
    assert collect_trie_rows(trie) == reference_trie(conversations)
    files_per_node = (
        trie.ends.selectExpr("node_id", "input_file_name()")
        .distinct()
        .groupBy("node_id")
        .count()
    )
    assert max(row["count"] for row in files_per_node.collect()) >= 5

    nodes = {bytes(row.node_id): row for row in trie.nodes.collect()}
    edges = [(nodes[bytes(row.parent_id)], row) for row in nodes.values() if row.depth]
    assert all(
        (parent.conv_id, parent.depth + 1) == (row.parent_conv_id, row.depth)
        for parent, row in edges
    )


def make_forest(paths, conv_ids):
    """Build a forest from integer paths, where each integer is both the step's key and its text size."""
    packed = [
        np.array([((size, 1), size) for size in path], STEP).tobytes() for path in paths
    ]
    return PathForest.of_conversations(
        pa.array(packed, pa.binary()), np.array(conv_ids)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(PATH_SEGMENTS), max_size=4), min_size=1),
    st.integers(1, 9),
)
def test_paths_with_chains_match_reference_for_any_block_size(
    segment_lists, block_size
):
    paths, ids = zip(
        *sorted(
            (sum(segments, []), conv_id)
            for conv_id, segments in enumerate(segment_lists)
        )
    )
    node_tables, carryover = [], None
    for start in range(0, len(paths), block_size):
        forest = make_forest(
            paths[start : start + block_size], ids[start : start + block_size]
        )
        finalized, carryover = (
            carryover.followed_by(forest) if carryover else forest
        ).contract()
        node_tables.append(pa.table(finalized))
    nodes = pa.concat_tables(
        [*node_tables, pa.table(carryover.contract(is_whole=True)[0])]
    ).to_pylist()
    parent_conv_ids = {
        node["node_id"]: node["conv_id"] for node in nodes if node["has_orphans"]
    }
    for node in nodes:
        if node["depth"] and node["parent_conv_id"] is None:
            node["parent_conv_id"] = parent_conv_ids[node["parent_id"]]
    expected = reference_trie(
        {
            conv_id: [("", "x" * size) for size in path]
            for path, conv_id in zip(paths, ids)
        }
    )
    assert sorted(tuple(node[name] for name in MEASURES) for node in nodes) == [
        row[:-1] for row in expected
    ]


def test_merge_count_is_independent_of_conversation_length(monkeypatch):
    original_merge, depths = path_forest._merged, []
    monkeypatch.setattr(
        path_forest,
        "_merged",
        lambda parts, depth: depths.append(depth) or original_merge(parts, depth),
    )
    nodes, _ = make_forest([[2] * 7, [2] * 50_000, [2] * 50_000], [5, 6, 7]).contract(
        is_whole=True
    )
    assert depths == [50_000, 7, 0] and nodes["depth"].to_pylist() == list(
        range(50_000, -1, -1)
    )
    assert nodes["saved_tokens"][-1].as_py() == 2 * (50_000 + 7)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, 5, "b", "x"),
        (1, 5, "a", "x"),
        (1, None, None, None),
        (1, 5, "a", "x"),
        (None, 0, "a", "lost"),
    ]
    rows += [(2, -3, "", ""), (2, 0, "a", "x"), (3, 0, "ax", ""), (4, 0, "a", "x")]
    expected = {
        1: [("", ""), ("a", "x"), ("a", "x"), ("b", "x")],
        2: [("", ""), ("a", "x")],
    }
    expected |= {3: [("ax", "")], 4: [("a", "x")]}
    assert collect_trie_rows(
        build_trie(add_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA)))
    ) == reference_trie(expected)


@pytest.mark.parametrize("conversations", [{}, {4: [], 2: []}, {1: [("user", "only")]}])
def test_handles_empty_and_single_turn_input(spark, conversations):
    assert collect_trie_rows(build_test_trie(spark, conversations)) == reference_trie(
        conversations
    )
