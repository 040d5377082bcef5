"""Exact substring deduplication with a partitioned suffix array (based on Lee et al. 2022).

A *window* is the first ``min_length`` bytes of a suffix of a text. A byte is removed if it lies in a
window that also occurs earlier: in a document with a smaller id, or at a lower offset in the same one.

The suffix array of a corpus is far too large to build at once, so it is built per bucket. Identical
windows land in the same bucket because they share an anchor (see ``anchors``).

1. Count anchors without shuffling their text. A bucket with a single run needs no sorting.
2. Deduplicate the remaining runs and shuffle them to their buckets along with their bytes.
3. Sort each bucket's suffixes with deep-shallow sorting (see ``suffix_sort``). Among suffixes that tie
   over a whole window, the earliest is the first occurrence.
4. Join the first occurrences back to their documents. All other windows are repeats.

Only first occurrences are joined back, so content is never used as a join key. A passage with a billion
copies is reduced by partial aggregation, and no bucket has more than ``CROWD`` runs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redloom.llm.anchors import (
    SHORTEST_WINDOW,
    TextSpans,
    find_anchor_runs,
    count_windows,
)
from redloom.llm.rows import (
    DOC_KEY,
    document_key,
    pack_rows,
    project,
    text_or_empty,
    unpack_rows,
    with_updated_text,
)
from redloom.llm.suffix_sort import rank_suffixes
from redloom.llm.texts import (
    blocks,
    byte_view,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    rebatch_by_key,
)
from redloom.session import interim_tables, stored

# Skew threshold: an anchor with more distinct runs than this (e.g. boilerplate) is bucketed by whole window instead.
CROWD = 2048

# A span is a range of window start offsets packed into one bigint: start * 2**32 + end.
_SPANS = "id bigint, variant bigint, span bigint"


def find_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Add each document's repeated ranges and remaining content, both in terms of its UTF-8 bytes.

    ``removed`` holds the maximal removed ranges as zero-based, half-open ``(start, end)`` pairs, and ``kept``
    holds the remaining bytes. Matches are found in the original input, may overlap, and never span documents.

    Every row gets a result. A null text is treated as empty, and a text shorter than a window is unchanged.
    Texts may be of any length. Null and duplicate ids are ordered by ``document_key``: in particular,
    a row that appears twice is not a repeat of itself. An empty input produces an empty result.
    """
    stripped = _strip_repeated_spans(docs, min_length, whole_characters=False)
    return unpack_rows(stripped, removed=F.col("cut.removed"), kept=F.col("cut.kept"))


def remove_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove the ranges found by ``find_repeats``, and drop documents that consist entirely of repeats.

    A multi-byte character is removed entirely if any of its bytes is removed. Null and empty texts are unchanged.
    """
    stripped = _strip_repeated_spans(docs, min_length, whole_characters=True).filter(
        "size(cut.removed) = 0 OR length(cut.kept) > 0"
    )
    return with_updated_text(
        stripped, F.size("cut.removed") > 0, F.col("cut.kept").cast("string")
    )


def _strip_repeated_spans(
    docs: DataFrame, length: int, whole_characters: bool
) -> DataFrame:
    if not SHORTEST_WINDOW <= length <= 2**16:
        raise ValueError(f"min_length must be between {SHORTEST_WINDOW} and {2**16}")

    @F.arrow_udf(
        "struct<removed: array<struct<start: bigint, end: bigint>>, kept: binary>"
    )
    def strip_repeats(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, first_spans in batches:
            for block in blocks(
                pa.record_batch({"text": texts, "spans": first_spans}), "text"
            ):
                yield _strip_block_repeats(block, length, whole_characters)

    docs_with_spans = pack_rows(docs, **document_key()).join(
        _find_first_occurrences(docs, length), DOC_KEY, "left"
    )
    # Mark the UDF as nondeterministic so that a downstream filter on its result does not make Spark evaluate it twice.
    return project(
        docs_with_spans,
        "row",
        cut=strip_repeats.asNondeterministic()(text_or_empty("row.text"), "spans"),
    )


def _find_first_occurrences(docs: DataFrame, length: int) -> DataFrame:
    """Return, per document key, the ``spans`` of the windows that have no earlier occurrence."""
    texts = project(docs, **document_key(), text=text_or_empty())
    with interim_tables(docs.sparkSession) as store_interim:
        unique_spans = store_interim(
            _group_spans_by_document(_find_unique_anchor_runs(texts, length)),
            "unique-windows",
        )
        # Adjacent runs overlap, so they compress well. Materializing them frees the text shuffle before the run shuffle starts.
        runs = store_interim(
            _extract_remaining_runs(texts.join(unique_spans, DOC_KEY, "left"), length),
            "runs",
        )
        runs = store_interim(_deduplicate_runs(runs), "distinct-runs")
        hot_anchors = store_interim(
            runs.groupBy("anchor")
            .count()
            .filter(F.col("count") > CROWD)
            .select("anchor"),
            "crowds",
        )
        buckets = (
            _split_hot_anchors(runs, hot_anchors, length)
            .repartition("anchor")
            .sortWithinPartitions("anchor", *DOC_KEY, "start")
        )
        earliest_spans = _group_spans_by_document(
            buckets.mapInArrow(partial(_find_first_spans_in_buckets, length), _SPANS)
        )
        first_spans = (
            unique_spans.union(earliest_spans)
            .groupBy(*DOC_KEY)
            .agg(F.flatten(F.collect_list("spans")).alias("spans"))
        )
        return stored(first_spans, "first-windows")


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return (
        spans.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(F.collect_list("span").alias("spans"))
    )


def _find_unique_anchor_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return the spans of the runs whose anchor is not shared with any other run."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            window_counts = count_windows(batch["text"], length)
            all_windows = TextSpans(
                np.arange(len(window_counts)),
                np.zeros_like(window_counts),
                window_counts,
            )
            for runs in find_anchor_runs(batch["text"], all_windows, length):
                anchors, first_indices, run_counts = np.unique(
                    runs.anchors, return_index=True, return_counts=True
                )
                yield pa.record_batch(
                    _pack_spans(batch, runs.windows, first_indices)
                    | {"anchor": anchors, "copies": run_counts}
                )

    anchors = texts.mapInArrow(count_anchors, f"{_SPANS}, anchor bigint, copies bigint")
    location_aggs = [F.max(name).alias(name) for name in [*DOC_KEY, "span"]]
    return (
        anchors.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"), *location_aggs)
        .filter("copies = 1")
    )


def _extract_remaining_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return the runs outside the given spans with their bytes, keeping the earliest of any duplicates in a block."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                block = block.sort_by([(name, "ascending") for name in DOC_KEY])
                for runs in find_anchor_runs(
                    block["text"], _find_uncovered_windows(block, length), length
                ):
                    contexts = runs.contexts(length).dictionary_encode()
                    first_indices = np.unique(
                        contexts.indices.to_numpy(), return_index=True
                    )[1]
                    content = [
                        runs.anchors[first_indices],
                        runs.leads[first_indices],
                        contexts.dictionary.cast(pa.binary()),
                    ]
                    location = [
                        *(
                            block[name].take(runs.windows.rows[first_indices])
                            for name in DOC_KEY
                        ),
                        runs.windows.starts[first_indices],
                    ]
                    yield pa.record_batch(
                        [*content, *location],
                        names=["anchor", "lead", "context", *DOC_KEY, "start"],
                    )

    schema = "anchor bigint, lead bigint, context binary, id bigint, variant bigint, start bigint"
    return texts.mapInArrow(extract_runs, schema)


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Keep the earliest of each set of identical runs, since only that one can contain a first occurrence."""
    content_columns = ["anchor", "lead", "context"]
    return (
        runs.groupBy(*content_columns)
        .agg(F.min(F.struct(*DOC_KEY, "start")).alias("place"))
        .select(*content_columns, "place.*")
    )


def _split_hot_anchors(
    runs: DataFrame, hot_anchors: DataFrame, length: int
) -> DataFrame:
    """Explode the runs of hot anchors into single windows, each anchored by its own hash, to avoid skew."""
    window_offsets = F.explode(F.sequence(F.lit(0), F.length("context") - length))
    window = F.substring("context", F.col("step") + 1, length)
    exploded = runs.join(hot_anchors, "anchor", "left_semi").withColumn(
        "step", window_offsets
    )
    start = F.col("start") + F.col("step")
    single_windows = project(
        exploded,
        *DOC_KEY,
        start=start,
        anchor=F.xxhash64(window),
        lead=F.lit(0),
        context=window,
    )
    return runs.join(hot_anchors, "anchor", "left_anti").unionByName(
        _deduplicate_runs(single_windows)
    )


def _find_first_spans_in_buckets(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of first occurrences. The input runs must be sorted by anchor, then by corpus position."""
    for runs in rebatch_by_key(batches, "anchor"):
        data, offsets = byte_view(runs["context"])
        counts = count_windows(runs["context"], length)
        leads = runs["lead"].to_numpy()
        run_ids = sizes_to_segment_ids(counts)
        window_offsets = concat_ranges(np.zeros_like(counts), counts)
        anchor_ids = np.unique(runs["anchor"].to_numpy(), return_inverse=True)[1]
        ranks = rank_suffixes(
            data,
            offsets[run_ids] + window_offsets,
            (anchor_ids * (leads.max() + 1) + leads)[run_ids] - window_offsets,
            length,
        )

        suffixes = np.arange(len(ranks))
        earliest = np.full(len(ranks), len(ranks))
        np.minimum.at(earliest, ranks, suffixes)
        is_first = earliest[ranks] == suffixes
        starts = (runs["start"].to_numpy()[run_ids] + window_offsets)[is_first]
        yield pa.record_batch(
            _pack_spans(
                runs, _merge_intervals(TextSpans(run_ids[is_first], starts, starts + 1))
            )
        )


def _strip_block_repeats(
    block: pa.RecordBatch, length: int, whole_characters: bool
) -> pa.Array:
    repeats = _find_uncovered_windows(block, length)
    removed = _merge_intervals(repeats._replace(ends=repeats.ends + length - 1))
    offsets = np.searchsorted(removed.rows, np.arange(block.num_rows + 1))
    starts = removed.starts.tolist()
    ends = removed.ends.tolist()
    stripped_texts = []
    for text, (low, high) in zip(
        block["text"].cast(pa.large_binary()).to_pylist(), pairwise(offsets.tolist())
    ):
        pieces = [
            text[start:end]
            for start, end in zip([0, *ends[low:high]], [*starts[low:high], len(text)])
        ]
        if whole_characters and high > low:
            pieces = [piece.decode(errors="ignore").encode() for piece in pieces]
        stripped_texts.append(b"".join(pieces))
    spans = pa.StructArray.from_arrays([removed.starts, removed.ends], ["start", "end"])
    columns = [
        pa.ListArray.from_arrays(offsets.astype(np.int32), spans),
        pa.array(stripped_texts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])


def _pack_spans(
    rows: pa.RecordBatch, spans: TextSpans, chosen: np.ndarray | slice = slice(None)
) -> dict:
    keys = {name: rows[name].take(spans.rows[chosen]) for name in DOC_KEY}
    return keys | {"span": (spans.starts[chosen] << 32) | spans.ends[chosen]}


def _find_uncovered_windows(block: pa.RecordBatch, length: int) -> TextSpans:
    """Return the windows of each ``text`` that are not covered by its ``spans``, which must not overlap."""
    # Number the windows of all texts consecutively, and mark each boundary between texts with an empty span.
    boundaries = sizes_to_offsets(count_windows(block["text"], length))
    spans = block["spans"].flatten().to_numpy()
    text_offsets = np.repeat(
        boundaries[:-1], pc.list_value_length(block["spans"]).fill_null(0).to_numpy()
    )
    starts = np.sort(np.concatenate([boundaries, text_offsets + (spans & 0xFFFFFFFF)]))[
        :-1
    ]
    ends = np.sort(np.concatenate([boundaries, text_offsets + (spans >> 32)]))[1:]
    starts, ends = starts[starts < ends], ends[starts < ends]
    rows = np.searchsorted(boundaries, starts, side="right") - 1
    return TextSpans(rows, starts - boundaries[rows], ends - boundaries[rows])


def _merge_intervals(spans: TextSpans) -> TextSpans:
    """Merge adjacent or overlapping spans within each row. Both starts and ends must be sorted."""
    rows, starts, ends = spans
    is_boundary = np.ones(len(rows) + 1, dtype=bool)
    is_boundary[1:-1] = (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1])
    return TextSpans(
        rows[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]
    )
