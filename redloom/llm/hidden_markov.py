"""A hidden Markov language model with Baum-Welch training on a full corpus and exact likelihood scoring.

Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end-of-text token.
Each hidden state has an emission probability for every token in the training data, however rare. These
parameters grow with the corpus, so they stay in a sharded table (see ``word_shards``); only the transition
counts are collected to the driver.

Each iteration is one Spark job. Blocks of texts are not shuffled: each one looks up the parameters for its own words,
runs the forward-backward algorithm, and sends its expected counts back to the shards for aggregation.

Given N training tokens and a vocabulary of size V, a token with expected count c in state s has the emission
probability ``(c / share(s) + 1) / (N + V + 1)``, where ``share(s)`` is the state's fraction of all tokens. This is
add-one smoothing with one slot for all out-of-vocabulary words; with a single state it reduces to the unigram model.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from redloom.llm.model_files import load_model_parts, save_model_parts
from redloom.llm.rows import project, text_or_empty
from redloom.llm.texts import (
    blocks,
    byte_view,
    classify_bytes,
    split_buffer,
    mix64,
    sizes_to_offsets,
    release_memory,
    split_words,
    segment_sums,
    hash_words,
)
from redloom.llm.trellis import expected_counts, log10_likelihoods
from redloom.llm.word_shards import (
    SHUFFLE_PARTITIONS,
    SMALLEST_KEYS,
    ArrayLayout,
    aggregate_shard_messages,
    lookup_shard_totals,
    compress,
    decompress,
    build_shard_message,
    shard_message_schema,
    parcels,
    estimate_shard_count,
    unpack,
)
from redloom.session import Materializer, interim_tables, stored

BLOCK_TOKENS = 2**22
# Initial self-transition weight. A high value encourages neighbouring words to share a state.
INITIAL_STAY = 0.95

SCORES = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

_PIECES = pa.schema(
    {"block": pa.int64(), "dictionary": pa.binary(), "codes": pa.binary()}
    | dict.fromkeys(["doc_ids", "lengths"], pa.list_(pa.int64()))
)
_LOWER_CASE = np.frombuffer(
    bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode()), np.uint8
)
_END_KEY = np.zeros(1, np.uint64)
# Transition counts are aggregated like word counts, in a dedicated shard.
_MOVES_SHARD = -1


@dataclass(frozen=True)
class TokenBlocks:
    """Dictionary-encoded texts. One row per ``block`` holds its ``dictionary`` of word keys, most frequent first.

    Every other row holds the ``doc_ids``, ``lengths`` and ``codes`` (dictionary indices) of a chunk of texts.
    """

    pieces: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, store: Materializer = stored) -> Self:
        """Tokenize each full ``text`` once for reuse across passes. Other columns except ``doc_id`` are ignored.

        A null or empty text yields only the end-of-text token. Each row is a separate text, even if its id is null
        or duplicated.
        """
        texts = project(
            docs,
            doc_id=F.col("doc_id").cast("long"),
            text=text_or_empty(),
            task=F.spark_partition_id(),
        )
        pieces = texts.mapInArrow(_encode_blocks, from_arrow_schema(_PIECES))
        return cls(
            store(
                pieces,
                "tokens",
                buckets=(int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS)), "block"),
            )
        )

    def n_shards(self) -> int:
        """Estimate the number of shards needed for the vocabulary."""

        def take_smallest_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"key": keys[:SMALLEST_KEYS] / 2.0**64})
                for _, keys in _iter_sorted_keys(batches)
            )

        return estimate_shard_count(
            self._dictionaries().mapInArrow(take_smallest_keys, "key double")
        )

    def requests(self, n_shards: int) -> DataFrame:
        """Split each block's dictionary into per-shard lookup requests."""

        def split_by_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, keys in _iter_sorted_keys(batches):
                messages = parcels(keys, n_shards)
                yield pa.record_batch(
                    {"block": pa.repeat(block, len(messages["shard"]))} | messages
                )

        return self._dictionaries().mapInArrow(
            split_by_shard, f"block bigint, {shard_message_schema({})}"
        )

    def with_answers(
        self, responses: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup each block with its lookup responses and apply ``func``."""
        return (
            self.pieces.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(func, schema)
        )

    def _dictionaries(self) -> DataFrame:
        return self.pieces.select("block", "dictionary").dropna()


@dataclass(frozen=True)
class MarkovChain:
    """The fixed-size part of a model: transition counts (with initial-state counts in the last row), N and V."""

    move_counts: np.ndarray
    train_tokens: int
    vocabulary_size: int
    n_shards: int

    @property
    def layout(self) -> ArrayLayout:
        """The fields stored per word: its corpus frequency and its expected count in each state."""
        return {
            "uses": np.dtype(np.int64),
            "counts": np.dtype((np.float32, self.move_counts.shape[1:])),
        }

    @property
    def moves(self) -> np.ndarray:
        """Transition probabilities, smoothed with one pseudocount per row, distributed by state frequency."""
        counts = self.move_counts + self._shares()
        return counts / counts.sum(axis=1, keepdims=True)

    def emissions(self, counts: np.ndarray) -> np.ndarray:
        """Return per-state emission probabilities for words with the given expected counts."""
        return self.unigrams(counts / self._shares())

    def unigrams(self, uses: np.ndarray) -> np.ndarray:
        """Return add-one smoothed unigram probabilities for words with the given frequencies."""
        return (uses + 1) / (self.train_tokens + self.vocabulary_size + 1)

    def _shares(self) -> np.ndarray:
        visits = self.move_counts.sum(axis=0) + 1e-30
        return visits / visits.sum()


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A Markov chain over hidden states and a ``words`` table of emission counts, with one row per shard."""

    chain: MarkovChain
    words: DataFrame

    @classmethod
    def fit(
        cls,
        corpus: TokenBlocks,
        states: int = 8,
        iterations: int = 4,
        seed: int = 0,
        store: Materializer = stored,
    ) -> Self:
        """Train on every token in the corpus, without deduplicating rows.

        A model trained on an empty corpus assigns probability 1 to every text. ``store`` materializes the word table.
        """
        if states < 1 or iterations < 1:
            raise ValueError("A model needs at least one state and one iteration")
        chain = MarkovChain(np.zeros((states + 1, states)), 0, 0, corpus.n_shards())
        requests = corpus.requests(chain.n_shards)
        known = requests.select("block").limit(0)
        with ExitStack() as cleanup_stack:
            for remaining in reversed(range(iterations)):
                counts = corpus.with_answers(
                    known,
                    partial(_run_e_step, chain, seed),
                    shard_message_schema(chain.layout),
                )
                # Drop the previous iteration's table as soon as the new one is written.
                with cleanup_stack.pop_all():
                    materialize = (
                        cleanup_stack.enter_context(interim_tables(counts.sparkSession))
                        if remaining
                        else store
                    )
                    totals = materialize(
                        aggregate_shard_messages(counts, chain.layout), "word-states"
                    )
                chain, words = _chain_from_totals(totals, chain), totals.where(
                    f"shard != {_MOVES_SHARD}"
                )
                known = lookup_shard_totals(
                    requests, words, {"counts": chain.layout["counts"]}
                )
        return cls(chain, words)

    def score(self, corpus: TokenBlocks) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 likelihoods per text.

        ``score`` is the HMM likelihood, marginalized over all state sequences; ``base_score`` is the unigram baseline.
        """
        known = lookup_shard_totals(
            corpus.requests(self.chain.n_shards), self.words, self.chain.layout
        )
        return corpus.with_answers(known, partial(_score_block, self.chain), SCORES)

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        save_model_parts(
            self.words.sparkSession, path, vars(self.chain) | {"words": self.words}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model. The word table is read lazily from ``path`` at scoring time."""
        parts = load_model_parts(spark, path)
        return cls(words=parts.pop("words"), chain=MarkovChain(**parts))


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_index, chunks in enumerate(_tokenize_into_blocks(batches)):
        partition_ids, ids, dictionaries, codes, lengths = zip(*chunks)
        keys, indices = np.unique(np.concatenate(dictionaries), return_inverse=True)
        frequencies = [
            np.bincount(chunk_codes, minlength=len(words))
            for chunk_codes, words in zip(codes, dictionaries)
        ]
        by_frequency = np.argsort(
            -np.bincount(indices, np.concatenate(frequencies)), kind="stable"
        )
        ranks = np.argsort(by_frequency).astype(np.int32)
        indices = np.split(
            ranks[indices], np.cumsum(list(map(len, dictionaries[:-1])), dtype=int)
        )
        rows = [{"dictionary": compress(keys[by_frequency])}] + [
            {
                "doc_ids": chunk_ids,
                "lengths": chunk_lengths,
                "codes": compress(chunk_indices[chunk_codes]),
            }
            for chunk_ids, chunk_indices, chunk_codes, chunk_lengths in zip(
                ids, indices, codes, lengths
            )
        ]
        yield pa.RecordBatch.from_pylist(
            [{"block": (partition_ids[0] << 32) + block_index} | row for row in rows],
            _PIECES,
        )


def _tokenize_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Tokenize texts in chunks, each with its own dictionary, and group them into blocks of about ``BLOCK_TOKENS``."""
    chunks, n_tokens = [], 0
    for batch in batches:
        for rows in blocks(batch, "text"):
            data, offsets = byte_view(rows["text"])
            words = split_words(
                split_buffer(classify_bytes(data, _LOWER_CASE), offsets)
            )
            keys = np.concatenate([hash_words(words.distinct), _END_KEY])
            codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
            chunks.append(
                (
                    rows["task"][0].as_py(),
                    rows["doc_id"].to_pylist(),
                    keys,
                    codes,
                    words.counts + 1,
                )
            )
            if (n_tokens := n_tokens + len(codes)) >= BLOCK_TOKENS:
                yield chunks
                chunks, n_tokens = [], 0
    if chunks:
        yield chunks


def _iter_sorted_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, np.ndarray]]:
    for batch in batches:
        for block, dictionary in zip(*batch.columns):
            yield block, np.sort(decompress(dictionary.as_py(), np.uint64))


def _assemble_sequences(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted keys, its tokens as indices into those keys, and the offsets of its texts."""
    keys, indices = np.unique(
        decompress(pieces["dictionary"].drop_null()[0].as_py(), np.uint64),
        return_inverse=True,
    )
    indices = indices.astype(np.int32)
    codes = [
        indices[decompress(packed.as_py(), np.int32)]
        for packed in pieces["codes"].drop_null()
    ]
    return (
        keys,
        np.concatenate(codes),
        sizes_to_offsets(pieces["lengths"].combine_chunks().flatten().to_numpy()),
    )


def _run_e_step(
    chain: MarkovChain, seed: int, pieces: pa.Table, known: pa.Table
) -> pa.Table:
    """Run the E-step on one block. The first iteration has no counts yet, so it initializes from the word keys."""
    keys, codes, offsets = _assemble_sequences(pieces)
    if "counts" in known.column_names:
        transitions = chain.moves
        emissions = chain.emissions(unpack(known, "counts", chain.layout["counts"]))
    else:
        transitions, emissions = initialize_model(
            keys, chain.move_counts.shape[1], seed
        )
    expected = expected_counts(codes, offsets, transitions, emissions)
    transition_counts, emission_counts = (
        counts.astype(np.float32, order="C") for counts in expected
    )
    word_messages = parcels(
        keys,
        chain.n_shards,
        uses=np.bincount(codes, minlength=len(keys)),
        counts=emission_counts,
    )
    state_keys = np.arange(len(transition_counts), dtype=np.uint64)
    transition_message = build_shard_message(
        _MOVES_SHARD,
        keys=state_keys,
        uses=np.zeros(len(transition_counts), np.int64),
        counts=transition_counts,
    )
    release_memory()
    return pa.concat_tables([pa.table(word_messages), pa.table(transition_message)])


def initialize_model(
    keys: np.ndarray, states: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return initial transitions and emissions. Emissions are hashed from word keys, so they match across blocks.

    The emissions omit each word's overall frequency, a factor that cancels out of all expected counts.
    """
    transitions = np.vstack(
        [
            INITIAL_STAY * np.eye(states) + (1 - INITIAL_STAY) / states,
            np.full(states, 1 / states),
        ]
    )
    salts = np.random.default_rng(seed).integers(2**64, size=states, dtype=np.uint64)
    return transitions, 0.01 + mix64(mix64(keys[:, None] ^ salts)) / 2.0**64


def _chain_from_totals(totals: DataFrame, previous: MarkovChain) -> MarkovChain:
    is_word = f"shard != {_MOVES_SHARD}"

    def count_tokens_and_types(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for frequencies in (
            decompress(packed.as_py(), np.int64)
            for batch in batches
            for packed in batch["uses"]
        ):
            yield pa.record_batch(
                {"tokens": [frequencies.sum()], "kinds": [len(frequencies)]}
            )

    sizes = (
        totals.where(is_word)
        .select("uses")
        .mapInArrow(count_tokens_and_types, "tokens bigint, kinds bigint")
    )
    stats = sizes.unionByName(totals.where(f"NOT {is_word}").select("counts"), True)
    n_tokens, n_types, transition_counts = stats.selectExpr(
        "sum(tokens)", "sum(kinds)", "max(counts)"
    ).first()
    if transition_counts is None:
        return previous
    return MarkovChain(
        decompress(transition_counts, previous.layout["counts"]).astype(float),
        n_tokens,
        n_types,
        previous.n_shards,
    )


def _score_block(chain: MarkovChain, pieces: pa.Table, known: pa.Table) -> pa.Table:
    _, codes, offsets = _assemble_sequences(pieces)
    frequencies, counts = (
        unpack(known, name, dtype) for name, dtype in chain.layout.items()
    )
    scores = {
        "doc_id": pieces["doc_ids"].combine_chunks().flatten(),
        "n_tokens": np.diff(offsets),
        "n_known": segment_sums((frequencies > 0)[codes], offsets, np.int64),
        "base_score": segment_sums(
            np.log10(chain.unigrams(frequencies))[codes], offsets
        ),
        "score": log10_likelihoods(
            codes, offsets, chain.moves, chain.emissions(counts)
        ),
    }
    release_memory()
    return pa.table(scores)
