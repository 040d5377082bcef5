"""Word vectors by random indexing (Kanerva et al. 2000), and document-level pooling of those vectors.

Each word has a sparse *index vector* with a few +1 and -1 entries, derived from its hash, so no vocabulary lookup is
needed. Its *context vector* is the sum of its neighbours' index vectors over the whole corpus, so words used in
similar contexts get similar vectors. Every word in the corpus gets one, regardless of frequency or length. The vectors
are stored in a table, and only the frequent words are broadcast (see ``vocabulary``).

A word is a run of letters, of digits or of other visible characters. Case is preserved, since all-caps text and
decorative symbols are strong quality signals. For the same reason, each index vector has a second component that is
shared by all words with the same shape.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redloom.batches import to_column
from redloom.llm.rows import project, text_or_empty
from redloom.llm.texts import (
    WHITE_SPACE,
    TokenizedTexts,
    block_udf,
    blocks,
    build_byte_class_table,
    byte_view,
    split_buffer,
    mix64,
    sizes_to_offsets,
    release_memory,
    split_words,
    segment_sums,
    hash_words,
)
from redloom.llm.vocabulary import (
    aggregate_word_sums,
    collect_frequent_rows,
    list_rare_words,
)
from redloom.llm.word_shards import (
    SHUFFLE_PARTITIONS,
    aggregate_shard_messages,
    decompress,
    find_keys,
    shard_message_schema,
    parcels,
    sum_by_key,
)
from redloom.operators.joins import salted_join
from redloom.session import Materializer, interim_tables, stored

NONZERO_ENTRIES = 4
CONTEXT_WORDS = 2
DIMENSIONS = 24
BROADCAST_WORDS = 2**19

# Context vectors are scaled to this norm and rounded to integers. Their squares sum exactly in float32 at this chunk size.
LENGTH, _WORDS_AT_ONCE = 63, 4096
# A task flushes its partial sums to the shards once it has buffered this many entries.
_TASK_ENTRIES = 2**19
# A task aggregates one shard at a time, so several small shards use less memory and balance the load better.
_SHARDS_PER_PARTITION = 4

_NOT_ASCII = bytes(range(128, 256))
_LOWER = ascii_lowercase.encode() + _NOT_ASCII
_UPPER = ascii_uppercase.encode()
_DIGITS = digits.encode()
_WORD_CLASSES = build_byte_class_table(
    3, {WHITE_SPACE: 0, _LOWER + _UPPER: 1, _DIGITS: 2}
)
_BYTE_KINDS = build_byte_class_table(3, {_LOWER: 0, _UPPER: 1, _DIGITS: 2})

_CONTEXTS = {"uses": np.dtype(np.int64), "sums": np.dtype((np.int64, DIMENSIONS))}
_SUMS = "struct<n_words: bigint, own: binary, moments: array<bigint>, rare: array<struct<word: bigint, uses: int>>>"

# Pooled features: mean and standard deviation of both vector types, plus RMS differences between nearby index vectors.
POOLED_SIZE = (4 + CONTEXT_WORDS) * DIMENSIONS

# Maps the pooled vectors and word counts of a batch of texts to one value per text.
PooledVectorFn = Callable[[np.ndarray, np.ndarray], pa.Array]


def build_index_vectors(words: pa.Array, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash key and index vector. A word's shape is its first and last byte class and length bucket."""
    keys, (data, offsets) = hash_words(words), byte_view(words)
    length_buckets = np.minimum(np.log2(np.diff(offsets)).astype(np.uint64), 7)
    shapes = (
        _BYTE_KINDS[data[offsets[:-1]]] * 4 + _BYTE_KINDS[data[offsets[1:] - 1]]
    ) * 8 + length_buckets
    salts = np.random.default_rng(seed).integers(
        2**64, size=NONZERO_ENTRIES, dtype=np.uint64
    )
    vectors = np.zeros((len(keys), DIMENSIONS), np.int8)
    row_offsets = np.arange(len(keys), dtype=np.uint64) * DIMENSIONS
    for source in (keys, shapes):
        for i, salt in enumerate(salts):
            vectors.ravel()[
                row_offsets + ((mix64(mix64(source ^ salt)) >> 32) * DIMENSIONS >> 32)
            ] += (-1) ** i
    return keys, vectors


@dataclass(frozen=True)
class FrequentWords:
    """The lookup table sent to each task: the sorted ``keys`` of the frequent words and their context vectors."""

    keys: np.ndarray
    contexts: np.ndarray
    seed: int

    def sums(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, index vector features, frequent-word context ``moments`` and rare words."""
        words = split_words(texts, _WORD_CLASSES)
        keys, index_vectors = build_index_vectors(words.distinct, self.seed)
        (frequent, positions), vectors = find_keys(keys, self.keys), np.zeros(
            (len(keys), 2, DIMENSIONS), np.float32
        )
        is_rare = np.ones(len(keys), bool)
        vectors[:, 0], vectors[frequent, 1], is_rare[frequent] = (
            index_vectors,
            self.contexts[positions],
            False,
        )

        moments = np.zeros((len(texts), 2, 2, DIMENSIONS))
        squared_diffs = np.zeros((len(texts), CONTEXT_WORDS, DIMENSIONS))
        for text_idx, (first, end) in enumerate(
            zip(words.offsets.tolist(), words.offsets[1:].tolist())
        ):
            for start in range(first, end, _WORDS_AT_ONCE):
                chunk = vectors.take(
                    words.codes[
                        start : min(start + _WORDS_AT_ONCE + CONTEXT_WORDS, end)
                    ],
                    axis=0,
                )
                moments[text_idx, 0] += np.einsum("ijk->jk", chunk[:_WORDS_AT_ONCE])
                moments[text_idx, 1] += np.einsum(
                    "ijk,ijk->jk", chunk[:_WORDS_AT_ONCE], chunk[:_WORDS_AT_ONCE]
                )
                chunk_index_vectors = chunk[:, 0].copy()
                for lag in range(1, CONTEXT_WORDS + 1):
                    diffs = (chunk_index_vectors[lag:] - chunk_index_vectors[:-lag])[
                        :_WORDS_AT_ONCE
                    ]
                    squared_diffs[text_idx, lag - 1] += np.einsum(
                        "ij,ij->j", diffs, diffs
                    )
        n_words = np.maximum(words.counts, 1)[:, None, None]
        features = np.hstack(
            [
                _mean_and_std(moments[:, :, 0] / n_words),
                *np.sqrt(squared_diffs / n_words).swapaxes(0, 1),
            ]
        )
        columns = [
            words.counts,
            _matrix_to_binary(features.astype(np.float16)),
            to_column(moments[:, :, 1].reshape(len(texts), -1).astype(np.int64)),
            list_rare_words(words, is_rare, pa.array(keys.view(np.int64))),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_words", "own", "moments", "rare"]
        )


@dataclass(frozen=True)
class WordVectors:
    """A ``table`` of ``word`` key, ``uses`` and ``context``, its frequent subset, and whether that covers every word."""

    table: DataFrame
    frequent: FrequentWords
    are_all_frequent: bool

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        seed: int = 0,
        broadcast_words: int = BROADCAST_WORDS,
        store: Materializer = stored,
    ) -> Self:
        """Fit vectors for all words in one pass. The sums are integers, so the result is independent of partitioning."""
        spark = docs.sparkSession
        texts = project(docs, text=text_or_empty())
        n_shards = _SHARDS_PER_PARTITION * int(spark.conf.get(SHUFFLE_PARTITIONS))
        messages = texts.mapInArrow(
            partial(_sum_contexts, seed, n_shards), shard_message_schema(_CONTEXTS)
        )
        with interim_tables(spark) as store_interim:
            totals = store_interim(
                aggregate_shard_messages(messages, _CONTEXTS), "context-sums"
            )
            sum_exprs = [F.sum(F.col("sums")[i]) for i in range(1 + DIMENSIONS)]
            total_count, *sums = (
                totals.mapInArrow(_sum_shards, "sums array<bigint>")
                .agg(*sum_exprs)
                .fillna(0)
                .first()
            )
            compute_vectors = partial(
                _compute_context_vectors, np.array(sums) / max(total_count, 1)
            )
            table = store(
                totals.mapInArrow(
                    compute_vectors, "word bigint, uses bigint, context binary"
                ),
                "word-vectors",
            )
        return cls.of(table, seed, broadcast_words)

    @classmethod
    def of(
        cls, table: DataFrame, seed: int, broadcast_words: int = BROADCAST_WORDS
    ) -> Self:
        """Load word vectors from an existing table. The number of broadcast words does not affect results."""
        rows, are_all_frequent = collect_frequent_rows(table, "uses", broadcast_words)
        keys = rows["word"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        contexts = _binary_to_matrix(
            rows["context"].combine_chunks(), np.int8, DIMENSIONS
        )
        return cls(
            table, FrequentWords(keys[order], contexts[order], seed), are_all_frequent
        )

    def judged_in_place(self, score_fn: PooledVectorFn, return_type: str) -> Column:
        """Apply ``score_fn`` to each text's pooled vectors without a join. Only valid if all words are frequent."""
        frequent = self.frequent
        return block_udf(
            lambda texts: score_fn(*_pool_vectors(frequent.sums(texts))), return_type
        )(text_or_empty())

    def judged_by_join(
        self,
        docs: DataFrame,
        score_fn: PooledVectorFn,
        return_type: str,
        store: Materializer = stored,
    ) -> DataFrame:
        """Apply ``score_fn`` for any vocabulary, returning each row's key and ``result``. Unknown words have no context."""

        @F.arrow_udf(return_type)
        def finalize(sums: pa.Array, rare_moments: pa.Array) -> pa.Array:
            return score_fn(*_pool_vectors(sums, rare_moments))

        def aggregate_rare_words(rare_words: DataFrame, _: Materializer) -> DataFrame:
            joined = salted_join(
                rare_words, self.table.drop("uses"), ["word"], hint="merge"
            )
            by_text = (
                joined.select("number", "uses", "context")
                .repartition("number")
                .sortWithinPartitions("number")
            )
            partial_moments = by_text.mapInArrow(
                _compute_rare_word_moments, "number bigint, moments array<bigint>"
            )
            total_moments = F.array(
                *(F.sum(F.col("moments")[i]) for i in range(2 * DIMENSIONS))
            )
            return partial_moments.groupBy("number").agg(total_moments.alias("rest"))

        return aggregate_word_sums(
            docs,
            block_udf(self.frequent.sums, _SUMS)(text_or_empty()),
            aggregate_rare_words,
            finalize,
            store,
        )


def _sum_contexts(
    seed: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def flush() -> Iterator[pa.RecordBatch]:
        # Aggregate one key range at a time to limit memory, since the sums are upcast to int64 as they are added.
        for high_bits in range(8):
            slices = (
                np.flatnonzero(block_sums["keys"] >> 61 == high_bits)
                for block_sums in buffer
            )
            parts = [
                {name: block_sums[name].take(rows, axis=0) for name in block_sums}
                for block_sums, rows in zip(buffer, slices)
            ]
            if len((totals := sum_by_key(parts, _CONTEXTS))["keys"]):
                yield pa.record_batch(parcels(totals.pop("keys"), n_shards, **totals))
        buffer.clear()
        release_memory()

    buffer = []
    for block in (block for batch in batches for block in blocks(batch, "text")):
        buffer.append(
            _compute_block_contexts(split_words(block["text"], _WORD_CLASSES), seed)
        )
        if sum(len(block_sums["keys"]) for block_sums in buffer) >= _TASK_ENTRIES:
            yield from flush()
    if buffer:
        yield from flush()


def _compute_block_contexts(words: TokenizedTexts, seed: int) -> dict[str, np.ndarray]:
    """Return each distinct word's key, occurrence count and the sum of its neighbours' index vectors."""
    keys, index_vectors = build_index_vectors(words.distinct, seed)
    # Pad with zero-vector tokens so that context windows do not cross text boundaries.
    codes = np.insert(
        words.codes.astype(np.intp), np.repeat(words.offsets, CONTEXT_WORDS), len(keys)
    )
    centres = codes[CONTEXT_WORDS:-CONTEXT_WORDS]
    sums = np.empty((len(keys), DIMENSIONS), np.int32)
    for dimension, entries in enumerate(np.pad(index_vectors.T, [(0, 0), (0, 1)])):
        values = entries.take(codes)
        neighbour_sums = sum(
            values[start:][: len(centres)]
            for start in range(2 * CONTEXT_WORDS + 1)
            if start != CONTEXT_WORDS
        )
        sums[:, dimension] = np.bincount(centres, neighbour_sums, len(keys))[
            : len(keys)
        ]
    return {"keys": keys, "uses": np.bincount(words.codes), "sums": sums}


def _iter_shard_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the keys, counts and context sums of all words, in chunks of at most ``_WORDS_AT_ONCE``."""
    for row in (row for batch in batches for row in batch.to_struct_array()):
        columns = [
            decompress(row[name].as_py(), dtype)
            for name, dtype in {"keys": np.int64, **_CONTEXTS}.items()
        ]
        for start in range(0, len(columns[0]), _WORDS_AT_ONCE):
            yield [column[start : start + _WORDS_AT_ONCE] for column in columns]
    release_memory()


def _sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"sums": [[counts.sum(), *sums.sum(axis=0)]]})
        for _, counts, sums in _iter_shard_chunks(batches)
    )


def _compute_context_vectors(
    usual: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Subtract the corpus mean context ``usual``, which carries no signal, then normalize and quantize each vector."""
    for keys, counts, sums in _iter_shard_chunks(batches):
        contexts = sums - np.outer(counts, usual)
        contexts *= LENGTH / np.maximum(
            np.linalg.norm(contexts, axis=1, keepdims=True), 1e-9
        )
        yield pa.record_batch(
            {
                "word": keys,
                "uses": counts,
                "context": _matrix_to_binary(np.rint(contexts).astype(np.int8)),
            }
        )


def _compute_rare_word_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_ids, sizes = np.unique(batch["number"].to_numpy(), return_counts=True)
        contexts = _binary_to_matrix(batch["context"], np.int8, DIMENSIONS).astype(
            np.int64
        )
        terms = np.hstack([contexts, contexts**2]) * batch["uses"].to_numpy()[:, None]
        moments = segment_sums(terms, sizes_to_offsets(sizes), np.int64)
        yield pa.record_batch({"number": text_ids, "moments": to_column(moments)})


def _pool_vectors(
    sums: pa.Array, rare_moments: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray]:
    n_words = sums.field("n_words").to_numpy()
    moments = sums.field("moments").flatten().to_numpy().astype(float)
    moments = moments.reshape(-1, 2, DIMENSIONS)
    if rare_moments is not None:
        moments[rare_moments.value_lengths().to_numpy() > 0] += (
            rare_moments.flatten().to_numpy().reshape(-1, 2, DIMENSIONS)
        )
    context_features = (
        _mean_and_std(moments / np.maximum(n_words, 1)[:, None, None]) / LENGTH
    )
    index_features = _binary_to_matrix(
        sums.field("own"), np.float16, POOLED_SIZE - 2 * DIMENSIONS
    )
    return np.hstack([context_features, index_features]).astype(np.float32), n_words


def _mean_and_std(moments: np.ndarray) -> np.ndarray:
    return np.hstack(
        [moments[:, 0], np.sqrt(np.maximum(moments[:, 1] - moments[:, 0] ** 2, 0))]
    )


def _matrix_to_binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1) * rows.shape[1] * rows.itemsize
    return split_buffer(rows.ravel().view(np.uint8), offsets).cast(pa.binary())


def _binary_to_matrix(rows: pa.Array, dtype: type, width: int) -> np.ndarray:
    return byte_view(rows)[0].view(dtype).reshape(-1, width)
