"""Near-duplicate detection with SimHash (Charikar 2002), using Golay-code fuzzy hashing to generate candidates.

A 64-bit fingerprint is split into three segments. If two fingerprints differ in at most three bits,
then by the pigeonhole principle one of two cases holds, and each has its own type of bucket key.

* One segment is equal and the next (cyclically) differs in at most two bits. The key combines the
  first segment, unchanged, with a nearby codeword of the second.
* Every segment differs in exactly one bit. Its parity then differs too, and the home codeword of the
  even-parity segment is a nearby codeword of the odd one. The key combines one such codeword per segment.

This finds every close pair, using about 48 keys of 33 to 36 bits per fingerprint. Identical fingerprints
are deduplicated first. Fingerprints that share a key are joined and verified within a task, which emits
a spanning forest of its edges instead of all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from redloom.llm.bloom import bloom_left_join
from redloom.llm.components import connected_components, union_edges
from redloom.llm.golay import INDEX_BITS, find_nearby_codewords
from redloom.llm.rows import (
    DOC_KEY,
    document_key,
    pack_rows,
    project,
    text_or_empty,
    unpack_rows,
)
from redloom.llm.texts import block_udf, rebatch_by_key
from redloom.operators.joins import salted_join
from redloom.session import Materializer, interim_tables, stored

HASH_SEED = 42
MAX_DISTANCE = 3

# Skew threshold: fingerprints in a bucket larger than this are compared using masked keys instead.
CROWD = 4096

# The bit offset and width of each segment.
_SEGMENTS = [(0, 22), (22, 21), (43, 21)]
_SHINGLES_AT_ONCE = 2**16


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text: a bit is set if it is set in the XXH64 of over half of the word shingles.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than ``shingle_words``
    is a single shingle. A null text, or one without words, has fingerprint 0.
    """

    def fingerprint_block(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _simhash(text or b"", shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(digests, np.int64))

    return block_udf(fingerprint_block, "bigint")(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. The component
    id is the smallest ``doc_id`` in the connected component, or null if all of its ids are null.

    Texts are never truncated. Null and empty texts all fall in the same component. Duplicate rows each
    get a result, and sharing an id does not connect two texts. An empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    joined = salted_join(
        fingerprints, _find_representatives(fingerprints, max_distance), ["fingerprint"]
    )
    return project(joined, "doc_id", "fingerprint", component_id=F.col("leader.doc_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``: the first by ``document_key``.

    Ties between rows with the same id and text are broken by a row hash. Rows without a near duplicate are not shuffled.
    """
    with interim_tables(docs.sparkSession) as store:
        fingerprints = _compute_fingerprints(docs, shingle_words, store)
        representatives = (
            _find_representatives(fingerprints, max_distance, store)
            .filter("leads")
            .select("leader.id", "leader.variant", "leads")
        )
        key_counts = (
            fingerprints.groupBy(*DOC_KEY)
            .count()
            .join(representatives, DOC_KEY, "left")
            .fillna({"leads": False})
        )
        duplicate_keys = stored(
            key_counts.filter("`count` > 1 OR NOT leads").drop("count"), "near-copies"
        )
    rows = bloom_left_join(pack_rows(docs, **document_key()), duplicate_keys, DOC_KEY)
    deduplicated = rows.filter("leads IS NULL").select("row")
    if not duplicate_keys.filter("leads").isEmpty():
        tiebreaker = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
        deduplicated = deduplicated.union(
            rows.filter("leads")
            .groupBy(*DOC_KEY)
            .agg(F.min_by("row", tiebreaker))
            .drop(*DOC_KEY)
        )
    return unpack_rows(deduplicated)


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int = 3,
    store: Materializer = stored,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values that give the same components as all close pairs."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The keys cover distances from 0 to {MAX_DISTANCE} bits")

    def generate_key_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(generate_fuzzy_keys(batch["fingerprint"].to_numpy())),
                names=["key", "fingerprint"],
            )

    keyed = distinct_fingerprints.select("fingerprint").mapInArrow(
        generate_key_batches, "key bigint, fingerprint bigint"
    )
    hot_keys = store(
        keyed.groupBy("key").count().filter(F.col("count") > CROWD).select("key"),
        "crowded-keys",
    )
    if not hot_keys.isEmpty():
        hot_fingerprints = (
            keyed.join(hot_keys, "key", "left_semi").select("fingerprint").distinct()
        )
        keyed = keyed.join(hot_keys, "key", "left_anti").unionByName(
            _generate_masked_keys(hot_fingerprints)
        )
    buckets = keyed.repartition("key").sortWithinPartitions("key")
    return buckets.mapInArrow(
        partial(_self_join_buckets, max_distance), "a bigint, b bigint"
    )


def generate_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all bucket keys for the fingerprints, and a parallel array with the fingerprint of each key."""
    segments = [
        (fingerprints >> offset) & (2**width - 1) for offset, width in _SEGMENTS
    ]
    nearby_codewords = [find_nearby_codewords(segment).T for segment in segments]
    parity_codewords = [
        [codewords[0], *np.where(np.bitwise_count(segment) % 2, codewords[1:], -1)]
        for segment, codewords in zip(segments, nearby_codewords)
    ]
    # The two lowest bits tag the four key families. A missing codeword makes the key negative.
    keys = [
        (segment << INDEX_BITS | codeword) << 2 | segment_index
        for segment_index, segment in enumerate(segments)
        for codeword in nearby_codewords[(segment_index + 1) % 3]
    ]
    keys += [
        ((a << INDEX_BITS | b) << INDEX_BITS | c) << 2 | 3
        for a, b, c in product(*parity_codewords)
    ]
    return np.concatenate([key[key >= 0] for key in keys]), np.concatenate(
        [fingerprints[key >= 0] for key in keys]
    )


def _generate_masked_keys(fingerprints: DataFrame) -> DataFrame:
    """Generate keys for dense clusters by masking every combination of three of a fingerprint's sixteen hex digits.

    This gives 560 keys per fingerprint, but limits each bucket to 16**3 distinct fingerprints.
    """
    masks = [
        sum(15 << 4 * digit for digit in digits)
        for digits in combinations(range(16), MAX_DISTANCE)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64)
    masked = fingerprints.withColumn(
        "mask",
        F.explode(F.expr(f"array({', '.join(f'{mask}L' for mask in signed_masks)})")),
    )
    return masked.selectExpr("xxhash64(mask, fingerprint | mask) AS key", "fingerprint")


def _self_join_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Self-join rows sorted by key, filter the pairs by Hamming distance and reduce them to a spanning forest."""
    for batch in rebatch_by_key(batches, "key"):
        keys = batch["key"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        distinct, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct))
        bucket_ends = np.searchsorted(keys, keys, side="right")
        left, offset = np.arange(len(keys)), 1
        while len(left := left[left + offset < bucket_ends[left]]):
            matches = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
                )
                <= max_distance
            ]
            union_edges(roots, nodes[matches], nodes[matches + offset])
            offset += 1
        has_parent = roots != np.arange(len(distinct))
        yield pa.record_batch(
            {"a": distinct[roots[has_parent]], "b": distinct[has_parent]}
        )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, store: Materializer = stored
) -> DataFrame:
    fingerprints = project(
        docs,
        "doc_id",
        **document_key(),
        fingerprint=fingerprint(text_or_empty(), shingle_words),
    )
    return store(fingerprints, "fingerprints")


def _find_representatives(
    fingerprints: DataFrame, max_distance: int, store: Materializer = stored
) -> DataFrame:
    """Map each distinct fingerprint to the key of its component's first document, and flag that document's fingerprint."""
    first_doc = F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
    with interim_tables(fingerprints.sparkSession) as store_interim:
        distinct = store_interim(
            fingerprints.groupBy("fingerprint").agg(first_doc), "distinct-fingerprints"
        )
        components = connected_components(
            link_fingerprints(distinct, max_distance, store_interim), store_interim
        )
        members = distinct.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        members = store(
            members.withColumn("component", F.coalesce("component", "fingerprint")),
            "components",
        )
    representatives = store(
        members.groupBy("component").agg(F.min("first").alias("leader")), "leaders"
    )
    return salted_join(members, representatives, ["component"]).selectExpr(
        "fingerprint", "leader", "first = leader AS leads"
    )
