"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file.

Each task splits a block of texts into chunks at whitespace and pre-tokenizes each distinct chunk once (see
``word_splitter``). Merges are then applied to all distinct words at once using a shared pair occurrence index (see
``pair_index``). Nothing is shuffled, and only the tokenizer is broadcast.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redloom.llm.pair_index import MergeRules, apply_merges
from redloom.llm.rows import text_or_empty
from redloom.llm.texts import (
    block_udf,
    blocks,
    byte_view,
    split_buffer,
    sizes_to_offsets,
    release_memory,
)
from redloom.llm.word_splitter import (
    SPECIAL_TOKEN_MARKER,
    WordSplitter,
    byte_alphabet,
    decode_byte_alphabet,
)

# Larger blocks deduplicate more words and need fewer passes over the merge rules, but use more memory.
BLOCK_BYTES = 6 * 2**20
BLOCK_TOKENS = 2**17

_CHUNKS_PER_BATCH = 2**14


def encode(docs: DataFrame, tokenizer: "BpeTokenizer") -> DataFrame:
    """Add ``token_ids``: the tokens of the full text, without truncation, padding or template tokens.

    A special token's literal text is encoded as that token. Null and empty texts produce no tokens.
    Rows are encoded independently, so ids, duplicate rows and empty tables need no special handling.
    """
    return docs.withColumn(
        "token_ids",
        block_udf(tokenizer.encode, "array<int>", BLOCK_BYTES)(text_or_empty()),
    )


def decode(df: DataFrame, tokenizer: "BpeTokenizer") -> DataFrame:
    """Add ``decoded``: the text of ``token_ids``, including special tokens. Null and unknown ids are skipped."""
    decode_udf = block_udf(tokenizer.decode, "string", BLOCK_TOKENS)
    return df.withColumn(
        "decoded", decode_udf(F.coalesce("token_ids", F.array()).cast("array<bigint>"))
    )


def round_trip(docs: DataFrame, tokenizer: "BpeTokenizer") -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass to show each text as a model will see it.

    Adds ``decoded`` and ``token_bytes``, which packs the ids as little-endian 32-bit integers, the format that
    trainers memory-map.
    """

    def round_trip_block(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        data = ids.values.to_numpy().astype("<u4").view(np.uint8)
        offsets = ids.offsets.to_numpy().astype(np.int64)
        decoded = [
            tokenizer.decode(batch["ids"])
            for batch in blocks(pa.record_batch({"ids": ids}), "ids", BLOCK_TOKENS)
        ]
        columns = [
            split_buffer(data, 4 * offsets).cast(pa.binary()),
            pa.concat_arrays(decoded),
        ]
        return pa.StructArray.from_arrays(columns, ["token_bytes", "decoded"])

    result = block_udf(
        round_trip_block, "struct<token_bytes: binary, decoded: string>", BLOCK_BYTES
    )(text_or_empty())
    return docs.withColumns({name: result[name] for name in ["token_bytes", "decoded"]})


@dataclass(frozen=True)
class BpeTokenizer:
    """A byte-level BPE model with an optional end-of-word suffix.

    ``byte_ids`` maps each byte to a token id: the first row applies within a word, the second at the end of a word.
    ``spellings`` holds the decoded bytes of each token, and ``joiner`` is the separator between decoded tokens.
    """

    splitter: WordSplitter
    special_ids: dict[str, int]
    byte_ids: np.ndarray
    rules: MergeRules
    spellings: pa.Array
    joiner: bytes

    @classmethod
    def from_file(cls, path: str) -> "BpeTokenizer":
        """Load a local tokenizer file. Reject options whose output would differ from the reference implementation."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _check_supported(spec)
        splitter = WordSplitter.from_spec(spec)
        vocabulary = spec["model"]["vocab"]
        alphabet = byte_alphabet()
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        suffixes = ["", spec["model"].get("end_of_word_suffix") or ""]
        byte_ids = np.array(
            [[vocabulary[char + suffix] for char in alphabet] for suffix in suffixes],
            np.int32,
        )
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        rules = np.array(
            [[vocabulary[token] for token in (a, b, a + b)] for a, b in pairs], np.int32
        ).reshape(-1, 3)

        # Without a decoder, tokens decode to their literal vocabulary entries, separated by spaces.
        bytes_by_id = {
            token_id: decode_byte_alphabet(token) if spec["decoder"] else token.encode()
            for token, token_id in vocabulary.items()
            if token not in special_ids
        } | {token_id: token.encode() for token, token_id in special_ids.items()}
        decode_table = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.large_binary()
        )
        return cls(
            splitter,
            special_ids,
            byte_ids,
            MergeRules(*rules.T),
            decode_table,
            b"" if spec["decoder"] else b" ",
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks, chunk_offsets = self._chunks(texts)
        words, word_offsets = self._words(chunks.dictionary)
        release_memory()
        chunk_tokens = _gather_and_concat(
            self._encode_words(words.dictionary), words.indices, word_offsets
        )
        release_memory()
        return _gather_and_concat(chunk_tokens, chunks.indices, chunk_offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Invalid UTF-8 bytes become replacement characters."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        pieces = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        offsets = sizes_to_offsets(pc.list_value_length(token_ids).to_numpy())
        if pieces.null_count:
            offsets = sizes_to_offsets(np.asarray(pieces.is_valid()))[offsets]
            pieces = pieces.drop_null()
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, pieces),
            pa.scalar(self.joiner, pieces.type),
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into dictionary-encoded chunks, and return them with per-text offsets."""
        data, offsets = byte_view(texts)
        boundaries = self.splitter.chunk_cuts(data, offsets)
        return split_buffer(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def _words(self, chunks: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split chunks into dictionary-encoded words, and return them with per-chunk offsets.

        Chunks are processed in batches to limit the number of live Python objects.
        """
        batches, counts = [], []
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            words, sizes = self.splitter.split(
                chunks[start : start + _CHUNKS_PER_BATCH].to_pylist()
            )
            batches.append(pa.array(words, pa.large_binary()))
            counts += sizes
        return pa.chunked_array(
            batches, pa.large_binary()
        ).combine_chunks().dictionary_encode(), sizes_to_offsets(counts)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        special_indices = pc.index_in(
            words,
            pa.array(
                [SPECIAL_TOKEN_MARKER + name.encode() for name in self.special_ids],
                words.type,
            ),
        )
        is_special = special_indices.is_valid()
        data, offsets = byte_view(pc.if_else(is_special, SPECIAL_TOKEN_MARKER, words))
        symbols = self.byte_ids[0, data]
        word_ends = offsets[1:] - 1
        symbols[word_ends] = self.byte_ids[1, data[word_ends]]
        symbols[word_ends[np.asarray(is_special)]] = np.array(
            [*self.special_ids.values()]
        )[special_indices.drop_null().to_numpy()]
        tokens, offsets = apply_merges(symbols, offsets, self.rules)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens)


def _gather_and_concat(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather ``lists`` by ``indices`` and concatenate the results between each pair of consecutive offsets."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    unsupported = [
        option
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(option)
    ]
    unsupported += [] if model.get("type") == "BPE" else ["a model other than BPE"]
    unsupported += (
        ["this decoder"]
        if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel"
        else []
    )
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}"
        )
