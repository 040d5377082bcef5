"""Detect benchmark contamination in training documents by matching word windows (n-grams) with native Spark functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased, so matching
ignores case, punctuation and spacing. The benchmark window hashes are broadcast, and every document
window is looked up during the scan. Only the few candidate matches are shuffled and verified
word for word, so hash collisions never cause false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redloom.llm.bloom import bloom_left_join
from redloom.llm.rows import (
    DOC_KEY,
    document_key,
    lower_ascii,
    pack_rows,
    project,
    text_or_empty,
    unpack_rows,
    with_updated_text,
)
from redloom.operators.joins import fits_broadcast
from redloom.session import interim_tables, stored

# Listed individually so Java's regex engine uses a lookup table. It tests ranges sequentially, several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Annotate each document with its matches against the benchmark items ``(item_id, text)``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. The new
    columns are ``n_words``; ``hit_words``, the 1-based positions of the words in any matching window; and
    ``item_ids``, the items those windows belong to. Both arrays are sorted and deduplicated.

    Null and empty texts have no words, in either input. Texts are never truncated. Duplicate rows each
    get a result, and null or duplicate ids do not mix up results. An item with a null id contributes to ``hit_words``
    but not to ``item_ids``. An empty benchmark matches nothing, and empty ``docs`` gives an empty result.
    """
    packed = pack_rows(
        docs,
        **document_key(),
        n_words=F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long"),
    )
    joined = bloom_left_join(
        packed, _find_matches(docs, benchmark, window_words), DOC_KEY
    )
    match_columns = {
        name: F.coalesce(name, F.array()) for name in ["hit_words", "item_ids"]
    }
    return unpack_rows(joined, n_words=F.col("n_words"), **match_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no matches, unchanged."""
    hits = _find_matches(docs, benchmark, window_words).selectExpr(
        *DOC_KEY, "true AS is_hit"
    )
    return unpack_rows(
        bloom_left_join(pack_rows(docs, **document_key()), hits, DOC_KEY).filter(
            "is_hit IS NULL"
        )
    )


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return all rows, removing the words flagged by ``find_contamination`` and their trailing separators."""
    joined = bloom_left_join(
        pack_rows(docs, **document_key()),
        _find_matches(docs, benchmark, window_words),
        DOC_KEY,
    )
    text = F.col("row.text")
    is_hit = F.col("hit_words").isNotNull()
    pieces = F.regexp_extract_all(text, F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    clean_pieces = F.expr(
        "transform(array_except(sequence(1, size(pieces)), hit_words), word -> element_at(pieces, word))"
    )
    clean_text = F.concat(
        F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0), F.array_join(clean_pieces, "")
    )
    return with_updated_text(
        joined.withColumn("pieces", F.when(is_hit, pieces)), is_hit, clean_text
    )


def _words() -> Column:
    return F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(_WORD), 0)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return ``hit_words`` and ``item_ids`` by document key, for documents with at least one match."""
    word_positions = F.expr("sequence(start, start + size(window) - 1)")
    aggregations = [
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(values)))).alias(name)
        for name, values in [("hit_words", word_positions), ("item_ids", "item_ids")]
    ]
    with interim_tables(docs.sparkSession) as store:
        benchmark_windows = store(
            _benchmark_windows(benchmark, window_words), "benchmark-windows"
        )
        verified = _candidate_windows(
            project(docs, "text", **document_key()), benchmark_windows
        ).join(benchmark_windows, "window")
        return stored(verified.groupBy(*DOC_KEY).agg(*aggregations), "benchmark-hits")


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = project(benchmark, "item_id", words=_words()).filter("size(words) > 0")
    windows = _explode_windows(
        items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    )
    return windows.groupBy("window").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )


def _candidate_windows(texts: DataFrame, benchmark_windows: DataFrame) -> DataFrame:
    """Return the document windows whose hash matches that of a benchmark window."""
    n_windows, lengths = benchmark_windows.agg(
        F.count("*"), F.collect_set(F.size("window"))
    ).first()
    hashes = project(benchmark_windows, hash=F.xxhash64("window"))

    def tokenize(rows: DataFrame) -> DataFrame:
        return rows.withColumn("words", _words()).drop("text")

    if len(lengths) > 1 and fits_broadcast(n_windows, entry_bytes=32):
        # Short items add window lengths. Try each only at words that start a benchmark window of that length.
        first_words = benchmark_windows.groupBy(
            F.xxhash64(F.col("window")[0]).alias("opening")
        )
        first_words = F.broadcast(
            first_words.agg(F.collect_set(F.size("window")).alias("lengths"))
        )
        positions = (
            tokenize(texts)
            .selectExpr("*", "posexplode(words)")
            .withColumn("opening", F.xxhash64("col"))
        )
        spans = positions.join(first_words, "opening").selectExpr(
            *DOC_KEY, "words", "pos + 1 start", "explode(lengths) length"
        )
        windows = spans.filter("start + length <= size(words) + 1").selectExpr(
            "*", "slice(words, start, length) window"
        )
    else:
        windows = _explode_windows(
            tokenize(texts).withColumn(
                "length", F.explode(F.lit(lengths).cast("array<int>"))
            )
        )
    windows = windows.withColumn("hash", F.xxhash64("window"))
    if fits_broadcast(n_windows, entry_bytes=8):
        return windows.join(F.broadcast(hashes), "hash", "left_semi").select(
            *DOC_KEY, "start", "window"
        )

    # Too many to broadcast: shuffle only the hashes, then fetch the words at the matching positions.
    matches = windows.select(*DOC_KEY, "start", "length", "hash").join(
        hashes, "hash", "left_semi"
    )
    positions = matches.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "length")).alias("places")
    )
    candidates = tokenize(texts.join(positions, DOC_KEY)).select(
        *DOC_KEY, "words", F.inline("places")
    )
    return project(
        candidates, *DOC_KEY, "start", window=F.slice("words", "start", "length")
    )


def _explode_windows(rows: DataFrame) -> DataFrame:
    """Return one row per ``window`` of ``length`` consecutive ``words``, with its 1-based ``start``."""
    starts = F.expr(
        "if(size(words) >= length, sequence(1, size(words) - length + 1), NULL)"
    )
    return rows.withColumn("start", F.explode(starts)).withColumn(
        "window", F.slice("words", "start", "length")
    )
