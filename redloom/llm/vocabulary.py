"""Helpers for models that cover a corpus's full vocabulary: frequent words are broadcast, and rare words are joined.

A text's result is an integer sum over its words, so it does not depend on which words count as frequent.
Each task sums the frequent words as it reads the texts, and stores these partial sums with a list of the rare words.
This step shuffles no text, and the join carries only the few percent of words that are rare.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redloom.llm.rows import DOC_KEY, document_key, pack_rows, project
from redloom.llm.texts import TokenizedTexts
from redloom.operators.joins import salted_join
from redloom.session import Materializer, interim_tables, stored

# Resolution of the log-scale frequency histogram, in bins per doubling of the count.
_LEVELS_PER_DOUBLING = 8


def collect_frequent_rows(
    df: DataFrame, count_col: str, max_rows: int
) -> tuple[pa.Table, bool]:
    """Return the most frequent rows by ``count_col``, and whether all rows were collected.

    A histogram sets the cutoff, so there is no sort, bins are never split, and at most ``max_rows`` reach the driver.
    """
    bin_id = F.floor(_LEVELS_PER_DOUBLING * F.log2(count_col))
    bins, bin_sizes = (
        np.array(sorted(df.groupBy(bin_id).count().collect(), reverse=True), int)
        .reshape(-1, 2)
        .T
    )
    excluded_bins = bins[np.cumsum(bin_sizes) > max_rows]
    return (
        df.filter(bin_id > int(excluded_bins.max(initial=-1)))
        .drop(count_col)
        .toArrow(),
        len(excluded_bins) == 0,
    )


def list_rare_words(
    words: TokenizedTexts, is_rare: np.ndarray, word_keys: pa.Array
) -> pa.Array:
    """List each text's distinct rare words as structs of ``word`` (its entry in ``word_keys``) and ``uses`` (its count)."""
    positions = np.flatnonzero(is_rare[words.codes])
    text_indices = np.searchsorted(words.offsets, positions, side="right") - 1
    pairs, counts = np.unique(
        text_indices << 32 | words.codes[positions], return_counts=True
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(words.offsets))).astype(
        np.int32
    )
    entries = pa.StructArray.from_arrays(
        [word_keys.take(pairs & 0xFFFFFFFF), counts.astype(np.int32)], ["word", "uses"]
    )
    return pa.ListArray.from_arrays(offsets, entries)


def aggregate_word_sums(
    docs: DataFrame,
    frequent_sums: Column,
    aggregate_rare: Callable[[DataFrame, Materializer], DataFrame],
    finalize: Callable[[Column, Column], Column],
    store: Materializer = stored,
) -> DataFrame:
    """Combine the frequent-word and rare-word sums, returning the ``DOC_KEY`` columns and ``result`` for every row.

    ``frequent_sums`` is a struct of a text's partial sums, with a ``rare`` field from ``list_rare_words``.
    ``aggregate_rare`` maps rows of ``number``, ``word`` and ``uses`` to rows of ``number`` and ``rest``.
    ``finalize`` receives the partial sums and ``rest``, which defaults to an empty array.
    """
    with interim_tables(docs.sparkSession) as store_interim:
        partial_sums = project(docs, **document_key(), sums=frequent_sums).withColumn(
            "number", F.monotonically_increasing_id()
        )
        partial_sums = store_interim(
            partial_sums.selectExpr(*DOC_KEY, "number", "sums.*"), "frequent-sums"
        )
        rare_sums = store_interim(
            aggregate_rare(
                partial_sums.select("number", F.inline("rare")), store_interim
            ),
            "rare-sums",
        )
        sums = F.struct(*partial_sums.drop(*DOC_KEY, "number", "rare").columns)
        joined = partial_sums.join(rare_sums.hint("merge"), "number", "left")
        # Use empty arrays instead of nulls: Spark is very slow to write long runs of null arrays to Arrow batches.
        return store(
            project(
                joined, *DOC_KEY, result=finalize(sums, F.coalesce("rest", F.array()))
            ),
            "word-sums",
        )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Join documents, packed by ``pack_rows``, to their ``result`` from ``aggregate_word_sums``. Unused columns are not shuffled."""
    deduplicated = results.groupBy(*DOC_KEY).agg(F.min("result").alias("result"))
    return salted_join(
        pack_rows(docs, **document_key()),
        deduplicated,
        DOC_KEY,
        hint="merge",
        counted=results,
    )
