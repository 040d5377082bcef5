"""Build a trie over conversation turns to find shared prefixes and measure the savings from prefix caching.

Each conversation is encoded as a *path* of 20 bytes per turn, so no text is shuffled. Paths are sorted globally with
the id as a tiebreaker, which spreads a very common prefix or conversation over many partitions and avoids skew. Each
partition builds its part of the trie with union-find and contracts it to two boundary paths (see ``path_forest``).
These are merged across partitions in the same way, level by level, until the remainder fits in a single task.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from redloom.llm.path_forest import PathForest
from redloom.llm.rows import project, text_or_empty
from redloom.llm.texts import blocks
from redloom.operators.joins import lookup_join
from redloom.session import Materializer, stored

# Approximate number of contracted paths merged per task.
FAN_IN = 4096

MEASURES = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]

# Output schema of each level. Rows are of three kinds: nodes, lists of conversations ending at a node, and contracted paths.
_FOUND = pa.schema(
    {"kind": pa.string(), "has_orphans": pa.bool_(), "conv_ids": pa.list_(pa.int64())}
    | dict.fromkeys(["node_id", "parent_id", "path", "loads"], pa.binary())
    | dict.fromkeys(MEASURES, pa.int64())
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which each node is a distinct prefix of turns, and its members are the conversations with that prefix.

    In addition to ``node_id`` and ``parent_id``, ``nodes`` has these columns:

    * ``conv_id`` (the smallest member id) and ``depth``, which together also identify the node;
    * ``parent_conv_id``, the parent's smallest member id. Like ``parent_id``, it is null for the root;
    * ``n_convs``, ``n_children`` and ``n_leaves``, the counts of members, children and leaves in the subtree;
    * ``saved_tokens``, the bytes of text in the subtree that can be skipped if each node is processed only once.

    ``ends`` lists the ``conv_ids`` that end at each ``node_id`` in ascending order; long lists span several rows.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated ids that end at each node.

        SHA-256 cannot be partially aggregated, so the chunks of a long list are streamed in order through one task.
        """
        chunks = self.ends.selectExpr(
            "node_id", "conv_ids[0] AS first", "array_join(conv_ids, ',') AS listed"
        )
        sorted_chunks = (
            chunks.repartition("node_id")
            .sortWithinPartitions("node_id", "first")
            .drop("first")
        )
        digests = sorted_chunks.mapInArrow(
            _hash_lists, "node_id binary, ends_sha256 string"
        )
        nodes = self.nodes.join(digests.hint("merge"), "node_id", "left")
        return nodes.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    store: Materializer = stored,
) -> PrefixTrie:
    """Build the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``). Other columns are ignored.

    ``conversations`` may supply additional ``conv_id`` values. Conversations without turns end at the root.

    A null role or text is treated as empty, and texts of any length are compared in full by a 128-bit digest. Null turn
    numbers sort first, ties are broken by role and then by digest, and a duplicate row counts as an extra turn. Rows
    with a null ``conv_id`` are dropped. An input with no conversations produces no nodes, not even a root.
    """
    sorted_paths = (
        _build_paths(turns, conversations)
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    levels = [
        store(
            sorted_paths.mapInArrow(
                partial(_build_partition_trie, False), from_arrow_schema(_FOUND)
            ),
            "trie",
        )
    ]
    n_partitions = None
    while n_partitions != 1:
        contracted = levels[-1].where("kind = 'path'").select("path", "loads")
        n_partitions = max(math.ceil(contracted.count() / FAN_IN), 1)
        sorted_paths = contracted.repartitionByRange(
            n_partitions, "path", "loads"
        ).sortWithinPartitions("path")
        levels.append(
            store(
                sorted_paths.mapInArrow(
                    partial(_build_partition_trie, n_partitions == 1),
                    from_arrow_schema(_FOUND),
                ),
                "trie",
            )
        )

    nodes = reduce(DataFrame.union, levels).where("kind = 'node'")
    parents = nodes.where("has_orphans").selectExpr(
        "node_id AS parent_id", "conv_id AS smallest"
    )
    nodes = nodes.select("node_id", "parent_id", *MEASURES)
    nodes = lookup_join(
        nodes, parents, ["parent_id"], entries=parents.count(), entry_bytes=48
    )
    parent_cols = {
        "parent_id": F.col("parent_id"),
        "parent_conv_id": F.coalesce("parent_conv_id", "smallest"),
    }
    nodes = nodes.withColumns(
        {name: F.when(F.col("depth") > 0, value) for name, value in parent_cols.items()}
    )
    ends = levels[0].where("kind = 'ends'").select("node_id", "conv_ids")
    return PrefixTrie(nodes.select("node_id", "parent_id", *MEASURES), ends)


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    role = text_or_empty("role")
    text = text_or_empty()
    conv_id = F.col("conv_id").cast("long")
    digest = F.sha2(
        F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256
    ).substr(1, 32)
    step = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0")).alias("step")
    steps = project(
        turns, conv_id=conv_id, entry=F.struct("turn", role.alias("role"), step)
    )
    if conversations is not None:
        steps = steps.unionByName(
            project(conversations, conv_id=conv_id), allowMissingColumns=True
        )
    path = F.unhex(F.array_join(F.sort_array(F.collect_list("entry"))["step"], ""))
    return steps.where("conv_id IS NOT NULL").groupBy("conv_id").agg(path.alias("path"))


def _build_partition_trie(
    is_whole: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Process a sorted partition block by block, merging each block into the contracted forest of the preceding ones."""
    contracted = None
    for block in (block for batch in batches for block in blocks(batch, "path")):
        if "loads" in block.column_names:
            forest = PathForest.of_contracted(block["path"], block["loads"])
        else:
            forest = PathForest.of_conversations(
                block["path"], block["conv_id"].to_numpy()
            )
            yield _build_output_batch("ends", _get_terminal_nodes(forest))
        nodes, contracted = (
            contracted.followed_by(forest) if contracted else forest
        ).contract()
        yield _build_output_batch("node", nodes)
    if contracted and is_whole:
        yield _build_output_batch("node", contracted.contract(is_whole)[0])
    elif contracted:
        yield _build_output_batch(
            "path", {"path": contracted.paths, "loads": contracted.packed_loads()}
        )


def _get_terminal_nodes(forest: PathForest) -> dict[str, pa.Array]:
    is_new_path = pc.not_equal(forest.paths[1:], forest.paths[:-1]).to_numpy(
        zero_copy_only=False
    )
    offsets = np.flatnonzero(np.concatenate([[True], is_new_path, [True]]))
    conv_ids = pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.array(forest.loads["conv_id"])
    )
    return {
        "node_id": forest.node_ids(offsets[:-1], forest.loads["depth"][offsets[:-1]]),
        "conv_ids": conv_ids,
    }


def _build_output_batch(kind: str, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    columns = columns | {"kind": pa.repeat(kind, n_rows)}
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in _FOUND],
        schema=_FOUND,
    )


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        chunks = (
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )
        for node_id, node_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, joined_ids) in enumerate(node_chunks):
                digest.update(f"{',' if i else ''}{joined_ids}".encode())
            yield {"node_id": node_id, "ends_sha256": digest.hexdigest()}

    digests = iter_digests()
    while rows := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(rows)
