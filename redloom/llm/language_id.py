"""Word-based language identification with backoff to shorter character n-grams (Jauhiainen et al. 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean log frequency of its longest n-grams seen in any language. A language that lacks the
word or n-gram gets a fixed low value. The prediction is the language with the highest sum over all words.

Words are lowercased runs of letters. Words and n-grams are stored as 64-bit hashes, and the model table holds every
one seen in training. A model whose row count is small enough is broadcast in full. For a larger model, only frequent
words are broadcast and the rest are looked up with joins (see ``vocabulary``). Both plans give the same results.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_letters
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redloom.batches import to_column
from redloom.llm.model_files import load_model_parts, save_model_parts
from redloom.llm.rows import project, text_or_empty, unpack_rows
from redloom.llm.texts import (
    TokenizedTexts,
    block_udf,
    blocks,
    build_byte_class_table,
    byte_view,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    split_words,
    segment_sums,
)
from redloom.llm.vocabulary import (
    aggregate_word_sums,
    collect_frequent_rows,
    list_rare_words,
    join_results,
)
from redloom.operators.joins import salted_join
from redloom.session import Materializer, interim_tables, stored

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
BROADCAST_ENTRIES = 2**19

# Penalty (natural log) for an unknown word or n-gram, relative to the rarest known one.
UNKNOWN_PENALTY = 1.0
# Log values are stored in fixed point, as integer multiples of this, so sums are exact and order-independent.
RESOLUTION = 2.0**-20

_WHOLE_WORD = 0
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double>"
_PARTIAL_SUMS_SCHEMA = "n_words bigint, lettered boolean, totals array<bigint>, rare array<struct<word: string, uses: int>>"
_LETTER_CLASSES = build_byte_class_table(
    0, {ascii_letters.encode() + bytes(range(128, 256)): 1}
)


@dataclass(frozen=True)
class _FrequencyTable:
    """Lookup table sorted by hash. Each entry holds a language and its gain: log frequency above the unknown baseline."""

    hashes: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def set_means(
        self, scores: np.ndarray, word_indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Write the floored mean gain of each word's known hashes to ``scores``. Return a mask of the matched words."""
        order = np.argsort(hashes)
        word_indices = word_indices[order]
        hashes = hashes[order]
        starts = np.searchsorted(self.hashes, hashes)
        sizes = np.searchsorted(self.hashes, hashes, side="right") - starts
        match_counts = np.bincount(word_indices[sizes > 0], minlength=len(scores))
        entry_indices = concat_ranges(starts, sizes)
        word_indices = np.repeat(word_indices, sizes)
        flat_indices = word_indices * scores.shape[1] + self.languages[entry_indices]
        np.add.at(
            scores.ravel(), flat_indices, self.gains[entry_indices].astype(np.int64)
        )
        scores[match_counts > 1] //= match_counts[match_counts > 1, None]
        return match_counts > 0


@dataclass(frozen=True)
class _BroadcastModel:
    """Model data sent to each task: word frequencies, plus n-gram frequencies from n = 1 if ``is_all`` (the full model)."""

    n_languages: int
    frequencies: tuple[_FrequencyTable, ...]
    is_all: bool

    def sums(self, texts: pa.Array) -> pa.Array:
        """Return each text's per-language ``totals`` for words that can be scored locally, and its remaining rare words."""
        words = _tokenize_words(texts)
        scores = np.zeros((len(words.distinct), self.n_languages), np.int64)
        unscored = np.arange(len(words.distinct))
        for n in [_WHOLE_WORD, *range(len(self.frequencies) - 1, 0, -1)]:
            word_indices, hashes = _hash_features(
                *_to_code_points(words.distinct.take(unscored)), n
            )
            unscored = unscored[
                ~self.frequencies[n].set_means(scores, unscored[word_indices], hashes)[
                    unscored
                ]
            ]
        totals = np.column_stack(
            [
                segment_sums(gains[words.codes], words.offsets, np.int64)
                for gains in scores.T
            ]
        )
        is_rare = np.zeros(len(scores), bool)
        is_rare[unscored] = not self.is_all
        rare_words = list_rare_words(words, is_rare, words.distinct.cast(pa.string()))
        columns = [
            words.counts,
            pc.match_substring_regex(texts, r"\pL"),
            to_column(totals),
            rare_words,
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_words", "lettered", "totals", "rare"]
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language ID model. ``entries`` holds the ``gain`` per ``language`` and ``hash`` of a word (``n`` = 0) or n-gram.

    Entries with the same hash share ``uses``, its count across all languages, and exactly one is flagged ``is_first``.
    """

    languages: Sequence[str]
    longest_ngram: int
    entries: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, longest_ngram: int = 5, store: Materializer = stored
    ) -> Self:
        """Count all words and n-grams in ``text`` for rows with a non-null ``lang``. Duplicate rows count each time.

        The counts are not pruned. The model table is materialized with ``store``.
        """
        texts = project(
            docs, lang=F.col("lang").cast("string"), text=_sanitized_text()
        ).filter("lang IS NOT NULL")
        words = texts.mapInArrow(_count_words, "lang string, word string, uses bigint")
        words = (
            words.groupBy("lang", "word")
            .agg(F.sum("uses").alias("uses"))
            .sortWithinPartitions("lang", "word")
        )
        features = words.mapInArrow(
            partial(_count_features, longest_ngram),
            "lang string, n int, hash long, uses long",
        )
        with interim_tables(docs.sparkSession) as interim:
            counts = interim(
                features.groupBy("lang", "n", "hash").agg(F.sum("uses").alias("uses")),
                "language-counts",
            )
            languages = sorted(
                row.lang
                for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
            )
            if len(languages) > MAX_LANGUAGES:
                raise ValueError(f"A model can hold at most {MAX_LANGUAGES} languages")
            return cls(
                languages,
                longest_ngram,
                store(_compute_model_entries(counts, languages), "language-model"),
            )

    def predict(
        self, docs: DataFrame, broadcast_entries: int = BROADCAST_ENTRIES
    ) -> DataFrame:
        """Add ``lang_pred`` and its ``score`` (0 to 1), based only on each row's full ``text``.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties are broken by language name. Rows are scored independently, so duplicate rows and
        empty DataFrames need no special handling. Existing columns with the output names are overwritten.
        ``broadcast_entries`` affects only the query plan, not the results.
        """
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        languages = self.languages
        broadcast_all = self.entries.count() <= broadcast_entries
        lengths = range(self.longest_ngram + 1 if broadcast_all else 1)
        rows, _ = collect_frequent_rows(
            self.entries.filter(F.col("n") < len(lengths)), "uses", broadcast_entries
        )
        model = _BroadcastModel(
            len(languages),
            tuple(
                _to_frequency_table(rows.filter(pc.field("n") == n)) for n in lengths
            ),
            broadcast_all,
        )
        if broadcast_all:
            prediction = block_udf(
                lambda texts: _predict_languages(languages, model.sums(texts)),
                _PREDICTION_SCHEMA,
            )(_sanitized_text())
            return docs.withColumns(
                {name: prediction[name] for name in ["lang_pred", "score"]}
            )

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_from_sums(
            partial_sums: pa.Array, rare_totals: pa.Array
        ) -> pa.Array:
            return _predict_languages(languages, partial_sums, rare_totals)

        predictions = aggregate_word_sums(
            docs,
            block_udf(model.sums, _PARTIAL_SUMS_SCHEMA)(_sanitized_text()),
            self._rare_totals,
            predict_from_sums,
        )
        return unpack_rows(
            join_results(docs, predictions),
            lang_pred=F.col("result.lang_pred"),
            score=F.col("result.score"),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        save_model_parts(self.entries.sparkSession, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model. Its entries are read lazily from ``path`` at prediction time."""
        return cls(**load_model_parts(spark, path))

    def _rare_totals(self, rare_words: DataFrame, store: Materializer) -> DataFrame:
        """Sum rare-word gains per text and language.

        Each distinct word is scored once: as a whole word, falling back to its longest n-grams, then to shorter ones.
        """
        unscored = store(
            rare_words.select("word")
            .distinct()
            .withColumn("word_id", F.xxhash64("word")),
            "rare-words",
        )
        gains = store(self._word_gains(unscored), "word-gains")
        for lengths in ([self.longest_ngram], range(1, self.longest_ngram)):
            unscored = store(
                unscored.join(gains.select("word_id"), "word_id", "left_anti"),
                "unknown-words",
            )
            gains = gains.union(
                store(self._ngram_gains(unscored, lengths), "word-gains")
            )
        joined = salted_join(
            project(rare_words, "number", "uses", word_id=F.xxhash64("word")),
            gains,
            ["word_id"],
            hint="merge",
        )
        totals = joined.groupBy("number", "language").agg(
            F.sum(F.col("uses") * F.col("gain")).alias("total")
        )
        return totals.groupBy("number").agg(
            F.collect_list(F.struct("language", "total")).alias("rest")
        )

    def _word_gains(self, words: DataFrame) -> DataFrame:
        entries = self.entries.filter(F.col("n") == _WHOLE_WORD)
        return (
            _explode_features(words, [_WHOLE_WORD])
            .join(entries, "hash")
            .selectExpr("word_id", "language", "bigint(gain)")
        )

    def _ngram_gains(self, words: DataFrame, lengths: Sequence[int]) -> DataFrame:
        """Return the mean gains of each word's known n-grams, using the longest of ``lengths`` that has a match."""
        entries = self.entries.filter(F.col("n").isin(*lengths)).drop("uses")
        joined = salted_join(
            _explode_features(words, lengths), entries, ["n", "hash"]
        ).repartition("word_id")
        aggregations = F.sum("gain").alias("gain"), F.count_if("is_first").alias(
            "known"
        )
        by_length = joined.groupBy("word_id", "n", "language").agg(*aggregations)
        means = by_length.selectExpr(
            "word_id",
            "language",
            "gain div sum(known) OVER (PARTITION BY word_id, n) AS gain",
            "n = max(n) OVER (PARTITION BY word_id) AS is_longest",
        )
        return means.filter("is_longest").drop("is_longest")


def _predict_languages(
    languages: Sequence[str],
    partial_sums: pa.Array,
    rare_totals: pa.Array | None = None,
) -> pa.Array:
    totals = (
        partial_sums.field("totals")
        .flatten()
        .to_numpy()
        .reshape(-1, len(languages))
        .copy()
    )
    if rare_totals is not None:
        language_ids, rare_gains = (
            column.to_numpy() for column in rare_totals.flatten().flatten()
        )
        totals[
            pc.list_parent_indices(rare_totals).to_numpy(), language_ids
        ] += rare_gains
    n_words, has_letters = (
        partial_sums.field(name).to_numpy(zero_copy_only=False)
        for name in ("n_words", "lettered")
    )
    # Words in a text are not independent, so assume the evidence grows with the square root of the word count.
    logits = (
        (totals - totals.max(axis=1, keepdims=True))
        * RESOLUTION
        / np.sqrt(np.maximum(n_words, 1))[:, None]
    )
    labels = pa.array([*languages, UNDETERMINED]).take(
        np.where(has_letters, totals.argmax(axis=1), len(languages))
    )
    return pa.StructArray.from_arrays(
        [labels, has_letters / np.exp(logits).sum(axis=1)], ["lang_pred", "score"]
    )


def _sanitized_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\x00-\x7F]+", " "),
        _LETTER_CLASSES,
    )


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the concatenated code points and the word offsets."""
    words = words.cast(pa.string())
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    code_points = np.frombuffer(
        byte_view(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points.astype(np.uint64), sizes_to_offsets(
        pc.utf8_length(padded).to_numpy()
    )


def _hash_features(
    code_points: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash whole words (``n`` = 0) or all of their n-grams. Return the word index of each hash, and the hashes."""
    sizes = np.diff(offsets)
    if n == _WHOLE_WORD:
        position_encoded = code_points | concat_ranges(
            np.zeros_like(sizes), sizes
        ).astype(np.uint64) << np.uint64(21)
        return np.arange(len(sizes)), segment_sums(
            mix64(mix64(position_encoded)), offsets, np.uint64
        ).view(np.int64)
    ngram_counts = np.maximum(sizes - n + 1, 0)
    starts = concat_ranges(offsets[:-1], ngram_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(n):
        hashes = mix64(hashes ^ code_points[starts + i])
    return sizes_to_segment_ids(ngram_counts), hashes.view(np.int64)


def _iter_language_blocks(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            for block in blocks(
                batch.filter(pc.equal(batch["lang"], language)), column
            ):
                yield language, block


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, block in _iter_language_blocks(batches, "text"):
        words = _tokenize_words(block["text"])
        columns = [
            pa.repeat(language, len(words.distinct)),
            words.distinct.cast(pa.string()),
            np.bincount(words.codes),
        ]
        yield pa.record_batch(columns, names=["lang", "word", "uses"])


def _count_features(
    longest_ngram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for language, block in _iter_language_blocks(batches, "word"):
        code_points, offsets = _to_code_points(block["word"])
        for n in range(longest_ngram + 1):
            word_indices, hashes = _hash_features(code_points, offsets, n)
            hashes, inverse = np.unique(hashes, return_inverse=True)
            counts = np.bincount(
                inverse, block["uses"].to_numpy()[word_indices]
            ).astype(np.int64)
            columns = [
                pa.repeat(language, len(hashes)),
                np.full(len(hashes), n, np.int32),
                hashes,
                counts,
            ]
            yield pa.record_batch(columns, names=["lang", "n", "hash", "uses"])


def _explode_features(words: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return one row per whole-word or n-gram ``hash`` of each ``word``, along with its ``word_id``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in blocks(batch, "word")):
            encoded_words = _to_code_points(block["word"])
            for n in lengths:
                word_indices, hashes = _hash_features(*encoded_words, n)
                columns = [
                    block["word_id"].take(word_indices),
                    np.full(len(word_indices), n, np.int32),
                    hashes,
                ]
                yield pa.record_batch(columns, names=["word_id", "n", "hash"])

    return words.mapInArrow(hash_batches, "word_id bigint, n int, hash bigint")


def _compute_model_entries(counts: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Convert counts to gains: log frequency minus the unknown baseline, ``UNKNOWN_PENALTY`` below the rarest entry."""
    totals = counts.groupBy("lang", "n").agg(
        F.sum("uses").alias("total"), F.min("uses").alias("least")
    )
    totals = totals.withColumn(
        "rarest", F.min(F.col("least") / F.col("total")).over(Window.partitionBy("n"))
    )
    gain = F.log(F.col("uses") / F.col("total") / F.col("rarest")) + UNKNOWN_PENALTY
    language_id = (
        F.array_position(F.lit(list(languages)).cast("array<string>"), F.col("lang"))
        - 1
    )
    entries = project(
        counts.join(F.broadcast(totals), ["lang", "n"]),
        *["n", "hash", "uses"],
        language=language_id.cast("short"),
        gain=F.round(gain / RESOLUTION).cast("int"),
    )
    hash_window = Window.partitionBy("n", "hash")
    is_first = F.col("language") == F.min("language").over(hash_window)
    return entries.withColumns(
        {"uses": F.sum("uses").over(hash_window), "is_first": is_first}
    )


def _to_frequency_table(entries: pa.Table) -> _FrequencyTable:
    entries = entries.sort_by("hash")
    return _FrequencyTable(
        *(entries[name].to_numpy() for name in ["hash", "language", "gain"])
    )
