"""Distributed storage for forests of any size, with in-memory and join-based leaf lookup.

Only the top of each tree (its *trunk*) is stored as an array on the driver. It consists of the nodes that held too
many rows for one task, about two per 50,000 training rows of the tree. Each trunk leaf is the root of a *subtree*
built by a single task. Subtrees are stored in two DataFrames:

* ``branches`` has one row per subtree: the ID of its trunk node (``branch``), its ``tree``, and its ``nodes``.
* ``leaves`` has one row per ``tree`` and ``leaf``. A leaf covers the points with ``lows`` < attribute <= ``highs``
  for every attribute. ``bins`` lists the grid points nearest to its training redshifts in ascending order, and
  ``counts`` gives the count at each.

A *cell* is the combination of an object's bin indices across all attributes, so objects in the same cell reach the
same leaves. Their *leaf distribution* is the sum of those leaves' normalized histograms over the redshift grid.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add, itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redloom.batches import iter_key_ranges, to_column, to_matrix
from redloom.estimators import trees
from redloom.estimators.parcels import (
    decode_cell_keys,
    encode_cell_keys,
    pack_cells,
    pack_integers,
    unpack_cells,
    unpack_integers,
)
from redloom.estimators.training import Block, TrainingSet
from redloom.functions.expressions import total
from redloom.operators.joins import SALT, salt_hot_keys
from redloom.session import stored

# Name of the column added by ``DistributedForest.with_pools``.
LEAF_DISTRIBUTION_COLUMN = "_pool"

# Maximum number of leaf lookups (cells times trees) per chunk of cells.
LOOKUPS_PER_CHUNK = 400_000
# Target number of objects or subtrees per join task, small enough to sort in memory.
OBJECTS_PER_TASK, BRANCHES_PER_TASK = 100_000, 64
# Number of cells whose leaf distributions are expanded to the dense grid at a time.
_AGGREGATION_BATCH_CELLS = 1_024

# A leaf ID is its subtree ID followed by this many bits for the node index within the subtree.
_NODE_BITS = 32
_ENTRY_DTYPE = np.dtype([("node", np.int32), ("point", np.int32), ("count", np.int64)])
_SUBTREE_SCHEMA = "branch int, tree int, nodes binary, box binary, entries binary"
_LEAF_SCHEMA = "tree int, leaf bigint, lows array<double>, highs array<double>, bins array<int>, counts array<bigint>"
_LOOKUP_REQUEST_SCHEMA = "branch int, parcel bigint, visitors bigint, cells binary"
_LOOKUP_RESPONSE_SCHEMA = "branch int, parcel bigint, leaves binary"
_DISTRIBUTION_SCHEMA = f"_cell binary, {LEAF_DISTRIBUTION_COLUMN} struct<points: array<int>, shares: array<double>>"


@dataclass(frozen=True)
class InMemoryForest:
    """A complete forest in memory. The histogram entries of all nodes are concatenated in ``points`` and ``shares``."""

    edges: np.ndarray
    nodes: np.ndarray
    n_trees: int
    n_points: int
    first_entries: np.ndarray
    points: np.ndarray
    shares: np.ndarray

    def pools(self, attributes: np.ndarray) -> np.ndarray:
        """Return each object's leaf distribution, with one column per grid point."""
        leaf_indices = trees.find_leaves(
            trees.to_bins(attributes, self.edges), self.nodes, np.arange(self.n_trees)
        ).T
        return _aggregate_leaf_distributions(
            leaf_indices, self.first_entries, self.points, self.shares, self.n_points
        )


@dataclass(frozen=True)
class DistributedForest:
    """A forest stored as per-attribute bin ``edges``, trunk nodes (roots first), and the subtree and leaf DataFrames."""

    edges: np.ndarray
    trunks: np.ndarray
    n_trees: int
    n_points: int
    branches: DataFrame
    leaves: DataFrame

    @classmethod
    def grow(
        cls,
        training: TrainingSet,
        trunks: trees.Trunks,
        edges: np.ndarray,
        grid: np.ndarray,
    ) -> Self:
        """Build the subtrees on the executors and store them with their leaves. The target of ``trunks`` must be redshift."""
        root_boxes = np.tile(
            [[0], [edges.shape[1] + 1]], (trunks.n_trees, 1, len(edges))
        )
        tree_ids, boxes = trees.compute_node_boxes(trunks.nodes, root_boxes)

        def build_subtree_row(subtree_id: int, chunks: list[tuple]) -> tuple:
            nodes, entries = _grow_subtree(trunks, subtree_id, chunks, grid)
            return (
                subtree_id,
                int(tree_ids[subtree_id]),
                nodes.tobytes(),
                boxes[subtree_id].tobytes(),
                entries.tobytes(),
            )

        map_fn = partial(_group_rows_by_subtree, trunks, grid)
        subtrees_df = stored(
            training.table_by_key(
                map_fn,
                add,
                build_subtree_row,
                trunks.tasks(training.cores),
                _SUBTREE_SCHEMA,
            ),
            "branches",
        )
        leaves_df = subtrees_df.mapInArrow(
            partial(_explode_leaves, edges), _LEAF_SCHEMA
        )
        return cls(
            edges,
            trunks.nodes,
            trunks.n_trees,
            len(grid),
            subtrees_df.select("branch", "tree", "nodes"),
            leaves_df,
        )

    def measure(self) -> tuple[int, int]:
        """Return the estimated bytes that ``fetch`` would collect to the driver, and a checksum of all leaves."""
        size_expr = "sum(size(bins) * 12L + 48)"
        checksum_expr = "xxhash64(sum(CAST(xxhash64(tree, leaf, lows, highs, bins, counts) AS decimal(28, 0))))"
        return tuple(self.leaves.selectExpr(size_expr, checksum_expr).first())

    def fetch(self) -> InMemoryForest:
        """Collect the entire forest to the driver. Callers should check its size with ``measure`` first."""
        subtrees = self.branches.toArrow().sort_by("branch")
        subtree_ids = subtrees["branch"].to_numpy()
        nodes, node_offsets = trees.attach_subtrees(
            self.trunks, subtree_ids, list(map(_unpack_nodes, subtrees["nodes"]))
        )
        leaves = self.leaves.select("leaf", "bins", "counts").toArrow()
        leaf_subtree_ids, local_ids = np.divmod(
            leaves["leaf"].to_numpy(), 2**_NODE_BITS
        )
        global_ids = np.where(
            local_ids == 0,
            leaf_subtree_ids,
            local_ids + node_offsets[np.searchsorted(subtree_ids, leaf_subtree_ids)],
        )
        bins, counts = (
            leaves[name].take(np.argsort(global_ids)).combine_chunks()
            for name in ("bins", "counts")
        )
        sizes = np.zeros(len(nodes) + 1, np.int64)
        sizes[np.sort(global_ids) + 1] = bins.value_lengths()
        points = bins.flatten().to_numpy().astype(np.min_scalar_type(self.n_points))
        shares = _shares(counts.value_lengths().to_numpy(), counts.flatten().to_numpy())
        return InMemoryForest(
            self.edges,
            nodes,
            self.n_trees,
            self.n_points,
            np.cumsum(sizes),
            points,
            shares,
        )

    def with_pools(
        self, objects_df: DataFrame, attributes: Sequence[Column]
    ) -> DataFrame:
        """Add ``LEAF_DISTRIBUTION_COLUMN`` using joins, so that no task holds more than one subtree at a time.

        Distinct cells are sorted and grouped into chunks, identified by the ``parcel`` column. Each chunk emits one
        lookup request per subtree that its cells reach, and receives one response with the deduplicated matching
        leaves. This avoids materializing a row per object and tree. Hot subtree and cell keys are salted to
        mitigate skew.
        """
        edges = self.edges
        trunks = self.trunks
        n_trees = self.n_trees

        @F.arrow_udf("binary")
        def compute_cell_key(*values: pa.Array) -> pa.Array:
            return encode_cell_keys(trees.to_bins(to_matrix(values), edges))

        # Make the join key non-nullable, or each join would rerun the UDF in a second Python worker to filter out nulls.
        keyed_df = objects_df.withColumn(
            "_cell", F.coalesce(compute_cell_key(*attributes), F.lit(b""))
        )
        cell_counts_df = keyed_df.groupBy("_cell").count().orderBy("_cell")
        chunks_df = cell_counts_df.mapInArrow(
            partial(_chunk_cells, LOOKUPS_PER_CHUNK // n_trees or 1),
            "cells binary, objects long",
        )
        chunks_df = stored(
            chunks_df.withColumn("parcel", F.monotonically_increasing_id()), "parcels"
        )
        (n_objects,), n_subtrees = (
            chunks_df.selectExpr(total("objects")).first(),
            (len(trunks) + n_trees) // 2,
        )
        n_partitions = max(
            objects_df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_objects / OBJECTS_PER_TASK),
        )

        requests_df = chunks_df.repartition(n_partitions).mapInArrow(
            partial(_emit_lookup_requests, trunks, n_trees), _LOOKUP_REQUEST_SCHEMA
        )
        responses_df = self._answers(
            requests_df, max(n_partitions, math.ceil(n_subtrees / BRANCHES_PER_TASK))
        )
        combined_df = responses_df.unionByName(
            chunks_df.drop("objects"), allowMissingColumns=True
        ).repartition(n_partitions, "parcel")
        sorted_df = combined_df.sortWithinPartitions(
            "parcel", F.asc_nulls_last("branch")
        )
        distributions_df = sorted_df.mapInArrow(
            partial(_aggregate_lookup_responses, trunks, n_trees, self.n_points),
            _DISTRIBUTION_SCHEMA,
        )
        salted_df, replicated_df = (
            df.repartition(n_partitions, "_cell", SALT)
            for df in salt_hot_keys(keyed_df, distributions_df, ["_cell"])
        )
        return salted_df.join(replicated_df.hint("merge"), ["_cell", SALT]).drop(
            "_cell", SALT
        )

    def _answers(self, requests_df: DataFrame, n_partitions: int) -> DataFrame:
        """Co-partition each subtree's leaves, nodes and lookup requests, sorted in that order, and compute the responses."""
        leaves_df = self.leaves.selectExpr(
            f"int(shiftright(leaf, {_NODE_BITS})) AS branch", "leaf", "bins", "counts"
        )
        packed_leaves_df = leaves_df.mapInArrow(
            _pack_leaves, "branch int, leaves binary"
        )
        subtrees_df = packed_leaves_df.unionByName(
            self.branches.select("branch", "nodes"), allowMissingColumns=True
        )
        salted_df, replicated_df = salt_hot_keys(
            requests_df, subtrees_df, ["branch"], load="sum(visitors)"
        )
        combined_df = salted_df.drop("visitors").unionByName(
            replicated_df, allowMissingColumns=True
        )
        sort_keys = ["branch", SALT, "parcel", F.col("leaves").isNull()]
        return (
            combined_df.repartition(n_partitions, "branch", SALT)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(_descend, _LOOKUP_RESPONSE_SCHEMA)
        )


def pool_matrix(n_points: int, columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert a batch's ``LEAF_DISTRIBUTION_COLUMN`` to the dense format returned by ``InMemoryForest.pools``."""
    points, shares = columns[0].flatten()
    row_indices = pc.list_parent_indices(points).to_numpy()
    return _scatter_add(
        row_indices,
        points.flatten().to_numpy(),
        shares.flatten().to_numpy(),
        len(points),
        n_points,
    )


def _group_rows_by_subtree(
    trunks: trees.Trunks, grid: np.ndarray, block: Block
) -> Iterator[tuple[int, list]]:
    """Yield a block's rows keyed by subtree ID.

    A subtree that cannot be split may hold arbitrarily many rows, so its rows are pre-aggregated by grid point.
    """
    # A tree with no sampled rows still needs its single leaf.
    yield from (
        (root, [])
        for root in range(trunks.n_trees)
        if trunks.is_leaf(root) and block["number"] == 0
    )
    for subtree_id, (bins, weight, redshifts) in trunks.rows_by_leaf(block):
        if not trunks.may_split(subtree_id):
            points, (weight,) = trees.sum_by_cell(
                _nearest_grid_indices(redshifts[:, 0], grid), weight[None]
            )
            bins = bins[: len(points)]
            redshifts = grid[points, None]
        yield subtree_id, [(block["number"], bins, weight, redshifts)]


def _grow_subtree(
    trunks: trees.Trunks, subtree_id: int, chunks: list[tuple], grid: np.ndarray
) -> tuple:
    """Build a subtree and return its nodes and its sample counts by leaf and grid point."""
    if not chunks:
        return trees.make_leaves(0, 1), np.empty(0, _ENTRY_DTYPE)
    bins, weight, redshifts = map(
        np.concatenate, list(zip(*sorted(chunks, key=itemgetter(0))))[1:]
    )
    nodes = trunks.grow_branch(subtree_id, bins, weight, redshifts)
    leaf_indices = trees.find_leaves(bins, nodes, np.array([0]))
    keys, (counts,) = trees.sum_by_cell(
        leaf_indices * len(grid) + _nearest_grid_indices(redshifts[:, 0], grid),
        weight[None],
    )
    entries = np.empty(len(keys), _ENTRY_DTYPE)
    (entries["node"], entries["point"]), entries["count"] = (
        np.divmod(keys, len(grid)),
        counts,
    )
    return nodes, entries


def _nearest_grid_indices(redshifts: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Return the index of the grid point nearest to each redshift, rounding half up."""
    inverse_spacing = (len(grid) - 1) / (grid[-1] - grid[0])
    return np.clip(
        np.floor(inverse_spacing * (redshifts - grid[0]) + 0.5), 0, len(grid) - 1
    ).astype(int)


def _explode_leaves(
    edges: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bounds = np.pad(edges, [(0, 0), (1, 1)], constant_values=(-np.inf, np.inf))
    for row in (row for batch in batches for row in batch.to_struct_array()):
        nodes = _unpack_nodes(row["nodes"])
        entries = np.frombuffer(row["entries"].as_py(), _ENTRY_DTYPE)
        leaves = np.flatnonzero(nodes[:, trees.LAST_LEFT] == trees.NO_SPLIT)
        boxes = trees.compute_node_boxes(
            nodes, np.frombuffer(row["box"].as_py(), np.uint8).reshape(1, 2, -1)
        )[1][leaves]
        lows, highs = bounds[np.arange(len(edges)), boxes.swapaxes(0, 1)]
        offsets = np.searchsorted(entries["node"], [*leaves, len(nodes)]).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "tree": pa.repeat(row["tree"], len(leaves)),
                "leaf": (row["branch"].as_py() << _NODE_BITS) + leaves,
                "lows": to_column(lows),
                "highs": to_column(highs),
                "bins": pa.ListArray.from_arrays(offsets, pa.array(entries["point"])),
                "counts": pa.ListArray.from_arrays(offsets, pa.array(entries["count"])),
            }
        )


def _chunk_cells(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[start : start + size]
        for batch in batches
        for start in range(0, len(batch), size)
    ):
        cells = pack_cells(decode_cell_keys(rows["_cell"]))
        yield pa.record_batch(
            {"cells": [cells], "objects": [pc.sum(rows["count"]).as_py()]}
        )


def _pack_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[start:end]
        for batch in batches
        for _, start, end in iter_key_ranges(batch, ["branch"])
    ):
        entries = [
            rows["bins"].value_lengths(),
            rows["bins"].flatten(),
            rows["counts"].flatten(),
        ]
        leaves = pack_integers(
            rows["leaf"].to_numpy() % 2**_NODE_BITS,
            *(values.to_numpy() for values in entries),
        )
        yield pa.record_batch({"branch": rows["branch"][:1], "leaves": [leaves]})


def _route_to_subtrees(
    trunks: np.ndarray, n_trees: int, bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subtree ID of each lookup in ascending order, and the lookup's flat index in the trees-by-cells matrix."""
    subtree_ids = trees.find_leaves(
        bins, trunks, np.arange(n_trees, dtype=np.int32)
    ).ravel()
    flat_indices = np.argsort(subtree_ids, kind="stable")
    return subtree_ids[flat_indices], flat_indices


def _emit_lookup_requests(
    trunks: np.ndarray, n_trees: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        bins = unpack_cells(row["cells"].as_py())
        subtree_ids, flat_indices = _route_to_subtrees(trunks, n_trees, bins)
        group_starts = np.flatnonzero(np.diff(subtree_ids, prepend=-1))
        yield pa.record_batch(
            {
                "branch": subtree_ids[group_starts],
                "parcel": pa.repeat(row["parcel"], len(group_starts)),
                "visitors": np.diff(group_starts, append=len(subtree_ids)),
                "cells": [
                    pack_cells(bins[cell_indices])
                    for cell_indices in np.split(
                        flat_indices % len(bins), group_starts[1:]
                    )
                ],
            }
        )


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Traverse the subtree for each lookup request and emit a response.

    A response holds each cell's index into the distinct leaves reached, then those leaves' sizes, points and counts.
    """
    leaf_parts = []
    for batch in batches:
        responses = []
        for row in batch.to_struct_array():
            if row["leaves"].is_valid:
                leaf_parts.append(unpack_integers(row["leaves"].as_py()))
            elif row["nodes"].is_valid:
                nodes, (leaves, lengths, points, counts) = _unpack_nodes(
                    row["nodes"]
                ), map(np.hstack, zip(*leaf_parts))
                leaf_parts, (starts, sizes) = [], np.zeros((2, len(nodes)), int)
                starts[leaves], sizes[leaves] = np.cumsum(lengths) - lengths, lengths
            else:
                leaf_indices = trees.find_leaves(
                    unpack_cells(row["cells"].as_py()), nodes, np.array([0])
                )[0]
                leaves, inverse_indices = np.unique(leaf_indices, return_inverse=True)
                entry_indices = _ranges(starts[leaves], sizes[leaves])
                responses.append(
                    pack_integers(
                        inverse_indices,
                        sizes[leaves],
                        points[entry_indices],
                        counts[entry_indices],
                    )
                )
        if responses:
            yield batch.select(["branch", "parcel"]).drop_null().append_column(
                "leaves", pa.array(responses)
            )


def _aggregate_lookup_responses(
    trunks: np.ndarray, n_trees: int, n_points: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate lookup responses into one leaf distribution per cell.

    Each chunk's responses must arrive in request order, followed by the row for the chunk itself.
    """
    responses, n_leaves = [], 0
    for row in (row for batch in batches for row in batch.to_struct_array()):
        if row["leaves"].is_valid:
            inverse_indices, sizes, points, counts = unpack_integers(
                row["leaves"].as_py()
            )
            responses.append(
                (
                    n_leaves + inverse_indices,
                    sizes,
                    points.astype(np.int32),
                    _shares(sizes, counts),
                )
            )
            n_leaves += len(sizes)
            continue
        bins, (inverse_indices, sizes, points, shares) = unpack_cells(
            row["cells"].as_py()
        ), map(np.hstack, zip(*responses))
        responses, n_leaves = [], 0
        leaf_indices = np.empty((n_trees, len(bins)), int)
        entry_offsets = np.append(0, np.cumsum(sizes))
        leaf_indices.put(_route_to_subtrees(trunks, n_trees, bins)[1], inverse_indices)
        for cell_slice in (
            slice(start, start + _AGGREGATION_BATCH_CELLS)
            for start in range(0, len(bins), _AGGREGATION_BATCH_CELLS)
        ):
            distributions = _aggregate_leaf_distributions(
                leaf_indices.T[cell_slice], entry_offsets, points, shares, n_points
            )
            yield pa.record_batch(
                {
                    "_cell": encode_cell_keys(bins[cell_slice]),
                    LEAF_DISTRIBUTION_COLUMN: _to_distribution_column(distributions),
                }
            )


def _to_distribution_column(distributions: np.ndarray) -> pa.Array:
    row_indices, points = np.nonzero(distributions)
    offsets = np.searchsorted(row_indices, np.arange(len(distributions) + 1)).astype(
        np.int32
    )
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (points.astype(np.int32), distributions[row_indices, points])
    ]
    return pa.StructArray.from_arrays(list_arrays, ["points", "shares"])


def _aggregate_leaf_distributions(
    leaf_indices: np.ndarray,
    entry_offsets: np.ndarray,
    points: np.ndarray,
    shares: np.ndarray,
    n_points: int,
) -> np.ndarray:
    """Sum the normalized histograms of the leaves in each row of ``leaf_indices``."""
    starts = entry_offsets[leaf_indices]
    sizes = entry_offsets[leaf_indices + 1] - starts
    entry_indices = _ranges(starts.ravel(), sizes.ravel())
    row_indices = np.repeat(np.arange(len(leaf_indices)), sizes.sum(axis=1))
    return _scatter_add(
        row_indices,
        points[entry_indices],
        shares[entry_indices],
        len(leaf_indices),
        n_points,
    )


def _shares(sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Normalize the counts within each leaf.

    The result is float32 so that its float64 sums are exact and independent of leaf order.
    """
    leaf_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (counts / np.bincount(leaf_indices, counts)[leaf_indices]).astype(np.float32)


def _scatter_add(
    row_indices: np.ndarray,
    points: np.ndarray,
    shares: np.ndarray,
    n_rows: int,
    n_points: int,
) -> np.ndarray:
    sums = np.bincount(row_indices * n_points + points, shares, n_rows * n_points)
    return sums.astype(float, copy=False).reshape(n_rows, n_points)


def _unpack_nodes(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_py(), np.int32).reshape(-1, 3)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )
