"""Main-text extraction from web pages, using gradient-boosted trees to classify DOM nodes.

The model predicts the log odds that each node is or contains main text. Independent predictions can be
inconsistent, such as a prose-like paragraph inside an obvious comments section. Each page is therefore
decoded jointly, as the most likely selection in which every selected node has a selected parent and every
selected element has a selected child. Pages are processed independently, with no shuffle.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redloom.llm.boosting import BoostedTrees
from redloom.llm.dom import Forest
from redloom.llm.dom_features import compute_node_features
from redloom.llm.model_files import load_model_parts, save_model_parts
from redloom.llm.page_layouts import generate_labelled_page
from redloom.llm.rows import project, text_or_empty
from redloom.llm.texts import block_udf, blocks, byte_view

BLOCK_BYTES = 2**19


@dataclass(frozen=True)
class MainTextExtractor:
    """Classifier that separates main text from boilerplate: menus, sidebars, adverts, notices, forms and comments."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        labelled_pages: DataFrame,
        max_nodes: int = 200_000,
        nodes_per_tree: int = 8_000,
    ) -> Self:
        """Train on pages whose ``html`` labels main text with ``data-main="1"`` and exclusions with ``"0"``.

        Training uses a hash-based sample of at most ``max_nodes`` nodes, and each tree is fitted on about
        ``nodes_per_tree`` of them.
        """
        nodes = project(labelled_pages, html=_sanitized_html()).mapInArrow(
            _build_training_examples, "draw bigint, label double, inputs binary"
        )
        sample = nodes.orderBy("draw", "label", "inputs").limit(max_nodes).toArrow()
        labels = sample["label"].to_numpy()
        if len(np.unique(labels)) < 2:
            raise ValueError(
                "The training pages must have both marked main text and other nodes"
            )
        features = (
            byte_view(sample["inputs"].combine_chunks())[0]
            .view(np.float16)
            .reshape(len(labels), -1)
        )
        return cls(BoostedTrees.fit(features, labels, rows_per_tree=nodes_per_tree))

    @classmethod
    def standard(cls, spark: SparkSession, n_layouts: int = 3000) -> Self:
        """Train the default extractor on synthetic pages from ``page_layouts``."""

        def generate_pages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "html": [
                            generate_labelled_page(seed)
                            for seed in batch["id"].to_pylist()
                        ]
                    }
                )

        return cls.fit(spark.range(n_layouts).mapInArrow(generate_pages, "html string"))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the main-text blocks of the full ``html``, one per line in document order.

        Character references are decoded and whitespace within a block is collapsed to one space. A single ``<br>``
        also becomes a space, while two end the block. Null or empty pages, and pages without main text, yield an
        empty string. The HTML may be malformed and of any length or depth. Rows are processed independently, so
        duplicates need no special handling and empty input produces no rows. An existing ``text`` column is replaced.
        """
        return pages.withColumn(
            "text", block_udf(self.main_texts, "string", BLOCK_BYTES)(_sanitized_html())
        )

    def main_texts(self, pages: pa.Array) -> pa.Array:
        """Extract the main text from a batch of HTML pages."""
        forest = Forest.parse(pages.to_pylist())
        logits = self.trees.logits(_extract_features(forest).astype(np.float32))
        return pa.array(forest.page_texts(decode_tree(forest, logits)), pa.string())

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        save_model_parts(SparkSession.active(), path, self.trees.parts())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved extractor."""
        return cls(BoostedTrees.of_parts(load_model_parts(spark, path)))


def decode_tree(forest: Forest, logits: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log odds, selecting an element if and only if a child is selected.

    Optional subtrees with zero gain are excluded. When a child is required and several tie, the first is selected.
    """
    levels, parents = forest.levels(), forest.parents
    # Bottom-up pass: compute the best total for each subtree, given that its root is selected.
    gains = logits.copy()
    positive_child_gains = np.zeros(len(logits))
    max_child_gain = np.where(forest.has("text"), 0, -np.inf)
    for depth, level in reversed(list(enumerate(levels))):
        gains[level] += positive_child_gains[level] + np.minimum(
            max_child_gain[level], 0
        )
        if depth:
            np.add.at(positive_child_gains, parents[level], np.maximum(gains[level], 0))
            np.maximum.at(max_child_gain, parents[level], gains[level])
    selected = gains > 0
    best_children = np.flatnonzero(
        (gains == max_child_gain[parents]) & (forest.depths > 0)
    )
    selected[best_children[np.unique(parents[best_children], return_index=True)[1]]] = (
        True
    )
    for level in levels[1:]:
        selected[level] &= selected[parents[level]]
    return selected


def _sanitized_html() -> Column:
    return F.make_valid_utf8(text_or_empty("html"))


def _extract_features(forest: Forest) -> np.ndarray:
    """Return node features as float16, which is still far more precise than the trees' feature bins."""
    return np.minimum(compute_node_features(forest), np.finfo(np.float16).max).astype(
        np.float16
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch, "html", BLOCK_BYTES):
            forest = Forest.parse(block["html"].to_pylist())
            features = list(map(bytes, _extract_features(forest)))
            labels = forest.subtree_sums(forest.labels) > 0
            yield pa.record_batch(
                {
                    "draw": list(map(zlib.crc32, features)),
                    "label": 1.0 * labels,
                    "inputs": features,
                }
            )
