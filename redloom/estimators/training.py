"""Training data cached on the executors for iterative training.

Every trainer follows the same loop: send the current parameters to the executors, compute partial
sums in each task, aggregate them, and update the parameters. Only parameters and aggregates,
which are no larger than the model, ever leave the executors.

This is the only module that stores rows in an RDD. A fit can take hundreds of passes, and an RDD caches each
partition as NumPy arrays and supports tree aggregation without the cost of query planning on every pass.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redloom.batches import to_matrix
from redloom.functions.expressions import named
from redloom.session import materialize

log = logging.getLogger(__name__)

# One partition's rows, as arrays keyed by name. "weight" is each row's occurrence count, and
# "number" is the partition index, which trainers can use as a random seed.
Block = dict[str, Any]

ROWS_PER_BLOCK = 50_000
# Small datasets are still partitioned, into at most this many blocks of roughly this minimum size.
SMALL_BLOCKS, SMALL_BLOCK_ROWS = 8, 2_000
# Approximate maximum number of partial sums combined by one task during tree aggregation.
FAN_IN = 64
# Checkpoint the blocks after this many versions to truncate lineage, so lost blocks are quick to recompute.
VERSIONS_PER_CHECKPOINT = 25


class _Step(NamedTuple):
    result: Any
    state: Any


class KeyedStateCache:
    """Per-key state cached on the executors between passes. Lost state is recomputed from its lineage."""

    def __init__(self, first: Sequence[Any]):
        self._first, self._latest = first, None

    def advance(
        self, entries: RDD, merge: Callable, finish: Callable, tasks: int
    ) -> dict[int, Any]:
        """Merge the entries by key, update each key's state, and collect only the results.

        ``finish`` takes a key's state and merged entries, and returns a result and the next state (None when done).
        A key must have entries in every pass until it is done.
        As long as ``tasks`` is unchanged, entries are co-partitioned with the states and no state is shuffled.
        """
        initial_states = self._first

        def update_partition(
            pairs: Iterable[tuple[int, Any]],
        ) -> Iterator[tuple[int, _Step]]:
            pairs = list(pairs)
            states = {key: step.state for key, step in pairs if isinstance(step, _Step)}
            for key, value in pairs:
                if not isinstance(value, _Step):
                    yield key, _Step(
                        *finish(states.get(key, initial_states[key]), value)
                    )

        pairs = entries.reduceByKey(merge, tasks)
        if self._latest:
            pairs = pairs.union(self._latest).partitionBy(tasks)
        latest = pairs.mapPartitions(
            update_partition, preservesPartitioning=True
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return latest.mapValues(itemgetter(0)).collectAsMap()
        finally:
            self.close()
            self._latest = latest

    def close(self) -> None:
        """Unpersist the cached state."""
        if self._latest:
            self._latest.unpersist()


class TrainingSet:
    """Cached blocks of training rows. Blocks lost to an executor failure are recovered from a checkpoint."""

    def __init__(self, blocks: RDD, n_rows: int):
        self._blocks = blocks
        self._cached = []
        self._versions = 0
        self.n_rows = n_rows
        self.n_blocks = blocks.getNumPartitions()
        self.cores = blocks.context.defaultParallelism

    def total(
        self, stats_fn: Callable[[Block], Sequence[Any]], chunk_rows: int | None = None
    ) -> list[np.ndarray]:
        """Apply ``stats_fn`` to every block and sum each of the returned arrays across blocks, in one pass.

        If ``chunk_rows`` is set, process that many rows at a time so wide intermediate arrays fit in the CPU cache.
        Partial sums are tree-aggregated, so the driver collects at most ``SMALL_BLOCKS`` regardless of input size.
        """

        def sum_chunks(block: Block) -> Sequence[Any]:
            starts = range(0, max(len(block["weight"]), 1), chunk_rows)
            return reduce(
                _add_elementwise,
                (
                    stats_fn(_select_rows(block, slice(start, start + chunk_rows)))
                    for start in starts
                ),
            )

        with self._pass() as blocks:
            sums = blocks.map(sum_chunks if chunk_rows else stats_fn).mapPartitions(
                lambda partition: [reduce(_add_elementwise, partition)]
            )
            while sums.getNumPartitions() > SMALL_BLOCKS:
                sums = _sum_partition_groups(sums)
            return reduce(_add_elementwise, sums.collect())

    def extremes(self, name: str) -> np.ndarray:
        """Return the minimum and maximum of the named vector, in one pass."""
        with self._pass() as blocks:
            bounds = blocks.map(
                lambda block: np.max(
                    [-block[name], block[name]], axis=1, initial=-np.inf
                )
            )
            return bounds.reduce(np.maximum) * [-1, 1]

    def each(self, func: Callable[[Block], Any]) -> list[Any]:
        """Apply ``func`` to every block and collect the results, in one pass. Intended for use with ``copies``."""
        with self._pass() as blocks:
            return blocks.map(func).collect()

    def by_key(
        self,
        emit: Callable,
        merge: Callable,
        finish: Callable,
        tasks: int,
        states: KeyedStateCache | None = None,
    ) -> dict[int, Any]:
        """Merge statistics that are too large to collect by key, and finalize them on the executors, in one pass.

        Each core first combines its blocks map-side, so the shuffle size does not grow with the block count.
        With ``states``, ``finish`` resumes from the previous pass; see ``KeyedStateCache.advance``.
        """
        with self._pass() as blocks:
            entries = blocks.coalesce(self.cores).flatMap(emit)
            if states:
                return states.advance(entries, merge, finish, tasks)
            return entries.reduceByKey(merge, tasks).mapValues(finish).collectAsMap()

    def table_by_key(
        self, emit: Callable, merge: Callable, finish: Callable, tasks: int, schema: str
    ) -> DataFrame:
        """Like ``by_key``, but return a DataFrame with one row per key, for results that grow with the input."""
        rows = (
            self._blocks.flatMap(emit)
            .reduceByKey(merge, tasks)
            .map(lambda entry: finish(*entry))
        )
        return SparkSession.active().createDataFrame(rows, schema, verifySchema=False)

    @contextmanager
    def copies(self, count: int) -> Iterator["TrainingSet"]:
        """Yield a training set of ``count`` blocks, each a full replica. The caller must check they fit in memory."""

        def concat_partition(
            index: int, entries: Iterable[tuple[int, Block]]
        ) -> Iterator[Block]:
            yield {"number": index} | _concat_blocks(
                sorted((block for _, block in entries), key=itemgetter("number"))
            )

        replicated = self._blocks.flatMap(
            lambda block: enumerate([block] * count)
        ).partitionBy(count, int)
        replicas = TrainingSet(
            replicated.mapPartitionsWithIndex(concat_partition), self.n_rows
        )
        try:
            yield replicas
        finally:
            replicas.release()

    @contextmanager
    def regions(self, place: Callable[[Block], np.ndarray]) -> Iterator["TrainingSet"]:
        """Yield the rows range-partitioned by ``place`` into equal intervals of [0, 1], at most one per core.

        A partition may hold several blocks. Row order is nondeterministic, so only exact sums are reproducible.
        """
        n_partitions = min(self.n_blocks, self.cores)

        def split_block(block: Block) -> Iterator[tuple[int, Block]]:
            partition_ids = np.minimum(
                place(block) * n_partitions, n_partitions - 1
            ).astype(int)
            return (
                (index, _select_rows(block, np.flatnonzero(partition_ids == index)))
                for index in range(n_partitions)
            )

        def merge_chunks(
            index: int, entries: Iterable[tuple[int, Block]]
        ) -> Iterator[Block]:
            chunks, n_rows = [], 0
            for _, chunk in entries:
                if chunks and n_rows + len(chunk["weight"]) > ROWS_PER_BLOCK:
                    yield {"number": index} | _concat_blocks(chunks)
                    chunks, n_rows = [], 0
                chunks.append(chunk)
                n_rows += len(chunk["weight"])
            yield {"number": index} | _concat_blocks(chunks)

        blocks = (
            self._blocks.flatMap(split_block)
            .partitionBy(n_partitions, int)
            .mapPartitionsWithIndex(merge_chunks)
        )
        repartitioned = TrainingSet(blocks, self.n_rows)
        try:
            yield repartitioned
        finally:
            repartitioned.release()

    def keep(self, predicate: Callable[[Block], np.ndarray]) -> None:
        """Filter rows by ``predicate`` and drop all non-array block entries except ``number``, in one pass."""
        self._blocks = self._blocks.map(
            lambda block: {"number": block["number"]}
            | _select_rows(block, predicate(block))
        )
        self.n_rows = int(self.total(lambda block: [block["weight"].sum()])[0])

    def extend(self, columns: Callable[[Block], Block]) -> None:
        """Add or replace arrays in every block. They are computed lazily during the next pass and then cached."""
        self._blocks = self._blocks.map(lambda block: block | columns(block))

    @contextmanager
    def _pass(self) -> Iterator[RDD]:
        """Yield the current blocks RDD, and unpersist earlier versions once the pass has cached it."""
        if not self._blocks.is_cached:
            self._cached.append(self._blocks.persist(StorageLevel.MEMORY_AND_DISK))
            self._versions += 1
            if self._versions % VERSIONS_PER_CHECKPOINT == 0 and self.n_rows:
                self._blocks.checkpoint()
        yield self._blocks
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()

    def release(self) -> None:
        """Unpersist all cached blocks."""
        for blocks in self._cached:
            blocks.unpersist()


@contextmanager
def training_set(
    rows: DataFrame, **columns: str | Sequence[str]
) -> Iterator[TrainingSet]:
    """Cache SQL expressions over ``rows`` as a training set. A single expression becomes a vector, a list a matrix.

    Duplicate rows are collapsed into one weighted row, then rows are hash-partitioned and sorted by value.
    This makes the blocks, and therefore the model, independent of the input's ordering and partitioning.
    """
    expressions, column_indices = [], {}
    for name, column_spec in columns.items():
        start = len(expressions)
        expressions += [column_spec] if isinstance(column_spec, str) else column_spec
        column_indices[name] = (
            start if isinstance(column_spec, str) else slice(start, len(expressions))
        )
    column_indices["weight"] = n_columns = len(expressions)

    n_rows = rows.count()
    if n_rows == 0:
        log.warning("The training set has no usable rows, so the model learns nothing")
    values_df = rows.select(
        *named(
            **{
                f"v{k}": f"double({expression})"
                for k, expression in enumerate(expressions)
            }
        )
    )
    value_cols = values_df.columns
    deduplicated_df = values_df.groupBy(value_cols).count()
    partitioned_df = deduplicated_df.repartition(
        _block_count(n_rows), F.xxhash64(*value_cols)
    ).sortWithinPartitions(value_cols)

    def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"content": [to_matrix(batch.columns).tobytes()]})

    def deserialize(index: int, partition: Iterable) -> Iterator[Block]:
        matrix = np.frombuffer(b"".join(row.content for row in partition)).reshape(
            -1, n_columns + 1
        )
        yield {"number": index} | {
            name: matrix[:, indices].copy() for name, indices in column_indices.items()
        }

    empty_rdd = rows.sparkSession.sparkContext.parallelize([], 1)
    serialized_rdd = (
        materialize(partitioned_df.mapInArrow(serialize, "content binary")).rdd
        if n_rows
        else empty_rdd
    )
    training = TrainingSet(serialized_rdd.mapPartitionsWithIndex(deserialize), n_rows)
    try:
        yield training
    finally:
        training.release()


def feature_moments(training: TrainingSet) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and covariance of the ``features`` matrix."""

    def compute_moment_sums(block: Block) -> tuple:
        weighted = block["features"] * block["weight"][:, None]
        return weighted.sum(axis=0), weighted.T @ block["features"]

    mean, second_moment = (
        moment / max(training.n_rows, 1)
        for moment in training.total(compute_moment_sums)
    )
    return mean, second_moment - np.outer(mean, mean)


def _select_rows(block: Block, rows: np.ndarray | slice) -> Block:
    return {
        name: values[rows]
        for name, values in block.items()
        if isinstance(values, np.ndarray)
    }


def _concat_blocks(blocks: Sequence[Block]) -> Block:
    names = [
        name for name, values in blocks[0].items() if isinstance(values, np.ndarray)
    ]
    return {name: np.concatenate([block[name] for block in blocks]) for name in names}


def _add_elementwise(left: Sequence[Any], right: Sequence[Any]) -> list[np.ndarray]:
    return list(map(np.add, left, right))


def _sum_partition_groups(sums: RDD) -> RDD:
    """Sum each group of ``FAN_IN`` partitions, in partition order so floating-point rounding is deterministic."""

    def sum_in_order(
        entries: Iterable[tuple[int, Sequence[Any]]],
    ) -> Iterator[Sequence[Any]]:
        yield reduce(
            _add_elementwise,
            (partial_sum for _, partial_sum in sorted(entries, key=itemgetter(0))),
        )

    indexed_sums = sums.mapPartitionsWithIndex(
        lambda index, partition: ((index, partial_sum) for partial_sum in partition)
    )
    n_groups = math.ceil(sums.getNumPartitions() / FAN_IN)
    return indexed_sums.partitionBy(
        n_groups, lambda index: index // FAN_IN
    ).mapPartitions(sum_in_order)


def _block_count(n_rows: int) -> int:
    """Derive the block count from the row count alone, so cluster size does not affect the model."""
    if n_rows < SMALL_BLOCKS * SMALL_BLOCK_ROWS:
        return max(2, n_rows // SMALL_BLOCK_ROWS)
    return SMALL_BLOCKS * math.ceil(n_rows / (SMALL_BLOCKS * ROWS_PER_BLOCK))
