"""Hard negative mining for contrastive training: rows with other labels that score close to an anchor's positives.

The search is exact. Anchors are broadcast in batches sized to a memory budget, and each task scans its own partition
(see ``vertical_scan``), first for positives and then for negatives. Candidate vectors are never shuffled. Each task
emits only its top-k rows per score range, so frequent labels and duplicate vectors do not cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redloom.llm.rows import project
from redloom.llm.texts import blocks
from redloom.llm.vertical_scan import UNBOUNDED, VerticalBlock, TopKWindow
from redloom.session import scratch_path, stored

# Per-task memory budget for a batch of anchors, and the overhead of a top-k window excluding its rows.
BATCH_BYTES = 64 * 2**20
_WINDOW_BYTES = 600
BLOCK_VALUES = 2**20

_HITS = "anchor_id bigint, slot int, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class MiningOptions:
    """Options for hard negative mining.

    Each of an anchor's top ``positives`` is paired with the top ``negatives`` that score between ``least_share``
    and ``greatest_share`` times that positive's score.
    """

    positives: int = 5
    negatives: int = 10
    least_share: float = 0.3
    # Rows scoring above this fraction of the positive's score are likely to be mislabelled positives.
    greatest_share: float = 0.9
    # Each component x is quantized to floor(scale * x), so scores and ties are exact.
    scale: float = 256

    def __post_init__(self) -> None:
        if self.positives < 1 or self.negatives < 1:
            raise ValueError("At least one positive and one negative must be asked for")

    def negative_range(self, positive_score: int) -> tuple[int, int]:
        """Return inclusive integer bounds on a negative's score, treating the two fractions as exact decimals."""
        low, high = (
            Fraction(str(ratio)) * positive_score
            for ratio in (self.least_share, self.greatest_share)
        )
        return max(math.ceil(low), -UNBOUNDED), min(math.floor(high), UNBOUNDED)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, options: MiningOptions = MiningOptions()
) -> DataFrame:
    """Mine triplets from ``vec_id``, ``embedding`` and ``label``. Other columns are only used by ``is_anchor``.

    Returns ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Scores are inner products with the anchor, ranked in descending order with ties broken by the
    smaller id. Positives have the anchor's label and a different id. Anchors without positives, positives without
    negatives in range, and empty input produce no rows.

    A row is skipped if its id, label or vector is null, or if a component is null, non-finite or large enough for
    scores to overflow 64 bits (above 740,000 for 64 dimensions by default). Short vectors are zero-padded. Rows with
    duplicate ids are separate candidates, but anchors are deduplicated by id, keeping the minimum (label, vector).
    """
    spark = embeddings.sparkSession
    vector = F.col("embedding").cast("array<double>")
    columns = {
        "vec_id": F.col("vec_id").cast("long"),
        "label": F.col("label").cast("string"),
        "vector": vector,
    }
    rows = project(embeddings, **columns, is_anchor=is_anchor).dropna(
        subset=list(columns)
    )
    anchors = (
        rows.filter("is_anchor")
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "vector")).alias("own"))
    )
    n_anchors, n_values = (
        rows.filter("is_anchor")
        .selectExpr("count(*)", "coalesce(sum(size(vector)), 0)")
        .first()
    )
    estimated_bytes = 16 * n_values + n_anchors * options.positives * (
        _WINDOW_BYTES + 16 * options.negatives
    )

    n_batches = max(math.ceil(estimated_bytes / BATCH_BYTES), 1)
    folder = scratch_path(spark, "hard-negatives")
    for batch_id in range(n_batches):
        batch = (
            anchors.filter(F.pmod(F.xxhash64("vec_id"), n_batches) == batch_id)
            .select("vec_id", "own.*")
            .toArrow()
        )
        triplets = _mine_batch(rows.drop("is_anchor"), batch, options, folder)
    return (
        spark.read.schema(triplets.schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def _mine_batch(
    rows: DataFrame, anchors: pa.Table, options: MiningOptions, folder: str
) -> DataFrame:
    """Mine one anchor batch in two scans, materializing the result so its broadcasts and shuffles can be released."""
    sc = rows.sparkSession.sparkContext
    unbounded_ranges = {
        anchor: [(0, 0, -UNBOUNDED, UNBOUNDED)]
        for anchor in anchors["vec_id"].to_pylist()
    }
    broadcast = sc.broadcast((anchors, unbounded_ranges))
    positives = _top_k_per_range(
        rows, broadcast, True, options.positives, options.scale
    ).select("anchor_id", "vec_id", "score")
    ranges = {}
    for anchor, positive, score in zip(*positives.toArrow().to_pydict().values()):
        low, high = options.negative_range(score)
        if low <= high:
            ranges.setdefault(anchor, []).append((positive, score, low, high))
    broadcast.destroy()

    broadcast = sc.broadcast((anchors, ranges))
    negatives = _top_k_per_range(
        rows, broadcast, False, options.negatives, options.scale
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
    triplets = stored(negatives, "batch", folder)
    broadcast.destroy()
    return triplets


def _top_k_per_range(
    rows: DataFrame, broadcast: Broadcast, same_label: bool, size: int, scale: float
) -> DataFrame:
    """Return the top ``size`` rows per anchor and score range. A range is (positive id, positive score, low, high)."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, ranges = broadcast.value
        ids, labels, vectors = _filter_and_quantize(
            *(column.combine_chunks() for column in anchors.columns), scale
        )
        queries = [
            (
                anchor,
                label,
                vector,
                [TopKWindow(low, high, size) for *_, low, high in ranges[anchor]],
            )
            for anchor, label, vector in zip(ids.tolist(), labels.to_pylist(), vectors)
            if anchor in ranges
        ]
        for chunk in (
            chunk
            for batch in batches
            for chunk in blocks(batch, "vector", BLOCK_VALUES)
        ):
            ids, labels, vectors = _filter_and_quantize(*chunk.columns, scale)
            if len(ids):
                block = VerticalBlock(ids, vectors)
                encoded = labels.dictionary_encode()
                codes = encoded.indices.to_numpy()
                label_to_code = dict(zip(encoded.dictionary.to_pylist(), count()))
                for anchor, label, vector, windows in queries:
                    label_matches = codes == label_to_code.get(label, -1)
                    block.search(
                        vector,
                        (
                            label_matches & (ids != anchor)
                            if same_label
                            else ~label_matches
                        ),
                        windows,
                    )
        if queries:
            yield _build_hits_batch(queries, ranges)

    rank = F.expr(
        "row_number() OVER (PARTITION BY anchor_id, slot ORDER BY score DESC, vec_id)"
    )
    return (
        rows.mapInArrow(scan_partition, _HITS)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= size)
    )


def _filter_and_quantize(
    ids: pa.Array, labels: pa.Array, vectors: pa.Array, scale: float
) -> tuple:
    """Return the ids and labels of valid rows, and their vectors quantized into an integer matrix."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    limits = np.sqrt(UNBOUNDED / 2 / np.maximum(lengths, 1)) / scale
    valid_rows = np.flatnonzero((np.abs(matrix) < limits[:, None]).all(axis=1))
    return (
        ids.to_numpy()[valid_rows],
        labels.take(valid_rows),
        np.floor(scale * matrix[valid_rows]).astype(np.int64),
    )


def _build_hits_batch(
    queries: list[tuple], ranges: dict[int, list[tuple]]
) -> pa.RecordBatch:
    windows = [window for *_, anchor_windows in queries for window in anchor_windows]
    metadata = [
        (anchor, slot, *entry[:2])
        for anchor, *_ in queries
        for slot, entry in enumerate(ranges[anchor])
    ]
    anchor_id, slot, positive_id, positive_score = np.repeat(
        metadata, [len(window.ids) for window in windows], axis=0
    ).T
    return pa.record_batch(
        {
            "anchor_id": anchor_id,
            "slot": slot.astype(np.int32),
            "positive_id": positive_id,
            "positive_score": positive_score,
            "vec_id": np.concatenate([window.ids for window in windows]),
            "score": np.concatenate([window.scores for window in windows]),
        }
    )
