"""Build a trie from a sorted run of paths, using union-find over the edges between adjacent paths.

Adjacent paths in sort order are joined by an edge at the depth of their longest common prefix (LCP). Edges are
processed deepest first, so after depth d the connected components are exactly the trie nodes at depth d. A union
creates a node that branches or terminates several paths; a component with no union extends a single-child chain.
Only depths with an edge or a load (see ``LOAD``) are visited; the chains between them are emitted in bulk.

A node can have members outside the run only if it lies on the run's first or last path. All other nodes are *closed*
and can be emitted. The rest of the trie is contracted to those two boundary paths, with aggregates for what is attached
at each depth. A contracted forest is itself a sorted run of paths, so the same algorithm merges contracted forests.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from redloom.llm.texts import (
    byte_view,
    split_buffer,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)

# One conversation turn in a path: a digest of its role and text, and the text size in bytes.
STEP = np.dtype([("digest", "<u8", 2), ("size", ">u4")])
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
# Aggregates attached to a row's path at a given depth, covering conversations that end there and closed subtrees.
LOAD = np.dtype([(name, np.int64) for name in ["row", "depth", "conv_id", *_SUMS]])


@dataclass(frozen=True)
class PathForest:
    """Sorted paths, each a packed sequence of ``STEP`` records, and their ``LOAD`` aggregates."""

    paths: pa.Array
    loads: np.ndarray

    @classmethod
    def of_conversations(cls, paths: pa.Array, conv_ids: np.ndarray) -> Self:
        """Create a forest with one conversation at the end of each path."""
        loads = np.zeros(len(paths), LOAD)
        loads["row"], loads["conv_id"], loads["n_convs"] = (
            np.arange(len(paths)),
            conv_ids,
            1,
        )
        loads["depth"] = np.diff(_decode_steps(paths)[1])
        return cls(paths, loads)

    @classmethod
    def of_contracted(cls, paths: pa.Array, packed_loads: pa.Array) -> Self:
        """Create a forest from contracted paths and their serialized ``packed_loads``."""
        data, offsets = byte_view(packed_loads)
        loads = data.copy().view(LOAD)
        loads["row"] = sizes_to_segment_ids(np.diff(offsets) // LOAD.itemsize)
        return cls(paths, loads)

    def packed_loads(self) -> pa.Array:
        """Serialize the loads of a contracted forest to one binary value per path."""
        return pa.array(
            [
                self.loads[self.loads["row"] == row].tobytes()
                for row in range(len(self.paths))
            ]
        )

    def followed_by(self, other: Self) -> Self:
        """Concatenate this run with the next one in sort order."""
        loads = np.concatenate([self.loads, other.loads])
        loads["row"][len(self.loads) :] += len(self.paths)
        return type(self)(pa.concat_arrays([self.paths, other.paths]), loads)

    def node_ids(self, rows: np.ndarray, depths: np.ndarray) -> pa.Array:
        """Return a 128-bit hash of each path prefix. Hashes are stable across forests, and zero for the root."""
        steps, offsets = _decode_steps(self.paths)
        positions = concat_ranges(np.ones(len(self.paths), int), np.diff(offsets)).view(
            np.uint64
        )
        prefix_sums = np.zeros((len(steps) + 1, 2), np.uint64)
        np.cumsum(
            mix64(mix64(steps["digest"] ^ mix64(mix64(positions))[:, None])),
            axis=0,
            out=prefix_sums[1:],
        )
        ids = prefix_sums[offsets[rows] + depths] - prefix_sums[offsets[rows]]
        return split_buffer(
            ids.ravel().view(np.uint8), 16 * np.arange(len(ids) + 1)
        ).cast(pa.binary())

    def contract(self, is_whole: bool = False) -> tuple[dict[str, pa.Array], Self]:
        """Return the closed nodes and the contracted forest. If ``is_whole`` is set, every node is closed.

        ``parent_conv_id`` is null for the root and for nodes whose parent is still open.
        Such a parent is flagged with ``has_orphans`` when it is closed later.
        """
        steps, offsets = _decode_steps(self.paths)
        uf_parents = np.arange(len(self.paths))
        boundary_rows = np.array([0, len(self.paths) - 1])
        edges_by_depth = _group_indices_by_value(_common_prefix_lengths(steps, offsets))
        loads_by_depth = _group_indices_by_value(self.loads["depth"])
        children = self.loads[:0]
        open_loads = [self.loads[:0]]
        closed_nodes = []
        parent_conv_ids = []
        parent_is_open = []
        has_orphans = []
        byte_offsets = sizes_to_offsets(steps["size"].astype(np.int64))
        for depth in sorted({0, *edges_by_depth, *loads_by_depth}, reverse=True):
            if len(children) and children["depth"][0] > depth + 1:
                chains = _build_ancestor_chains(
                    children, depth + 1, offsets, byte_offsets
                )
                descendants = chains[:-1].ravel()
                children = chains[-1]
                closed_nodes.append(descendants)
                parent_conv_ids.append(descendants["conv_id"])
                parent_is_open.append(np.zeros(len(descendants), bool))
                has_orphans.append(np.zeros(len(descendants), bool))
            if depth in edges_by_depth:
                uf_parents[_find_roots(uf_parents, edges_by_depth[depth] + 1)] = (
                    _find_roots(uf_parents, edges_by_depth[depth])
                )
            if depth not in loads_by_depth and not len(children):
                continue
            parts = np.concatenate(
                [children, self.loads[loads_by_depth.get(depth, [])]]
            )
            parts["row"], parts["n_children"][: len(children)] = (
                _find_roots(uf_parents, parts["row"]),
                1,
            )
            nodes, part_to_node = _merged(parts, depth)
            on_first_path, on_last_path = (
                nodes["row"] == _find_roots(uf_parents, boundary_rows)[:, None]
            )
            is_open = (on_first_path | on_last_path) & (not is_whole)

            closed_nodes.append(children)
            parent_conv_ids.append(nodes["conv_id"][part_to_node[: len(children)]])
            parent_is_open.append(is_open[part_to_node[: len(children)]])
            open_loads.append(nodes[is_open])
            open_loads[-1]["row"] = on_last_path[is_open]
            n_newly_closed = np.bincount(
                part_to_node[: len(children)], minlength=len(nodes)
            )
            has_orphans.append((nodes["n_children"] > n_newly_closed)[~is_open])
            children = nodes[~is_open]
            children["n_leaves"] += children["n_children"] == 0
            if depth:
                last_step_sizes = steps["size"][offsets[children["row"]] + depth - 1]
                children["saved_tokens"] += (children["n_convs"] - 1) * last_step_sizes

        nodes = np.concatenate([*closed_nodes, children])
        null_mask = np.concatenate([*parent_is_open, np.ones(len(children), bool)])
        columns = {
            "node_id": self.node_ids(nodes["row"], nodes["depth"]),
            "parent_id": self.node_ids(nodes["row"], np.maximum(nodes["depth"] - 1, 0)),
            "parent_conv_id": pa.array(
                np.concatenate([*parent_conv_ids, children["conv_id"]]), mask=null_mask
            ),
            "has_orphans": pa.array(np.concatenate(has_orphans)),
        }
        columns |= {
            name: pa.array(nodes[name]) for name in ["conv_id", "depth", *_SUMS]
        }
        return columns, type(self)(
            self.paths.take(boundary_rows), np.concatenate(open_loads)
        )


def _decode_steps(paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = byte_view(paths)
    return data.view(STEP), offsets // STEP.itemsize


def _common_prefix_lengths(steps: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length, in steps, of the longest common prefix of each path and the next."""
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths[:-1], lengths[1:])
    mismatches = np.flatnonzero(
        steps[concat_ranges(offsets[:-2], lcp)]
        != steps[concat_ranges(offsets[1:-1], lcp)]
    )
    pair_ids = sizes_to_segment_ids(lcp)[mismatches]
    np.minimum.at(lcp, pair_ids, mismatches - sizes_to_offsets(lcp)[pair_ids])
    return lcp


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    unique_values, group_starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, group_starts[1:])))


def _find_roots(uf_parents: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return each row's union-find root (the first row of its component), applying path compression in place."""
    while ((ancestors := uf_parents[uf_parents[rows]]) != uf_parents[rows]).any():
        uf_parents[rows] = ancestors
    return ancestors


def _build_ancestor_chains(
    nodes: np.ndarray, min_depth: int, offsets: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Stack same-depth nodes and their ancestors, one row per depth up to ``min_depth``. Ancestors must have no other members."""
    depths = np.arange(nodes["depth"][0], min_depth - 1, -1)[:, None]
    chains = np.tile(nodes, (len(depths), 1))
    step_starts = byte_offsets[offsets[nodes["row"]] + depths - 1]
    chains["depth"], chains["n_children"][1:] = depths, 1
    chains["saved_tokens"] += (nodes["n_convs"] - 1) * (step_starts[0] - step_starts)
    return chains


def _merged(parts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate ``parts`` by row. Return one load per row, and the index of the load each part was merged into."""
    _, first_indices, part_to_node = np.unique(
        parts["row"], return_index=True, return_inverse=True
    )
    nodes = parts[first_indices]
    nodes["depth"] = depth
    if len(nodes) < len(parts):
        np.minimum.at(nodes["conv_id"], part_to_node, parts["conv_id"])
        for name in _SUMS:
            nodes[name] = 0
            np.add.at(nodes[name], part_to_node, parts[name])
    return nodes, part_to_node
