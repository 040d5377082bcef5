"""A blocked Bloom filter (Putze, Sanders and Singler 2007), built and probed with native Spark functions.

A value's hash sets one bit in each of the eight 64-bit words of a single block, so a probe is one lookup.
The filter is stored as a table of non-empty blocks. It is sized to the number of values, so it never saturates.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redloom.operators.joins import salted_join
from redloom.session import Materializer, stored

log = logging.getLogger(__name__)

# Caps the size of the broadcast filter, at 64 bytes per block.
MAX_BLOCKS = 2**20
# Up to this size, ``bloom_left_join`` broadcasts the right table directly.
FEW_BYTES = 32 * 2**20

_WORDS = [f"word{number}" for number in range(8)]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter with ``size`` blocks, stored as rows of ``(block, word0, ..., word7)``."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        column: str,
        bits_per_value: int = 16,
        store: Materializer = stored,
    ) -> Self:
        """Build a filter from a column's values. At 16 bits per value, the false positive rate is about 0.1%."""
        return cls._of_hashes(
            _hash_column(rows, column),
            _required_blocks(rows.count(), bits_per_value),
            store,
        )

    def probe(
        self, rows: DataFrame, column: str, result: str, store: Materializer = stored
    ) -> DataFrame:
        """Add a boolean column that is true for every value in the filter, and false for nulls and most other values.

        The input rows are never shuffled. A filter too large to broadcast stays distributed and is joined with the
        distinct value hashes only. The matching hashes form a smaller filter, which is broadcast to probe the rows.
        """
        bloom = self
        if self.size > MAX_BLOCKS:
            probed = self._tested(
                _hash_column(rows, column).distinct(),
                F.col("probe.hash"),
                self.blocks,
                "maybe",
            )
            hits = store(probed.filter("maybe").select("hash"), "bloom-hits")
            if (size := _required_blocks(hits.count(), 16)) > MAX_BLOCKS:
                log.warning(
                    "There are so many hits that their screen has only %.1f bits each",
                    16 * MAX_BLOCKS / size,
                )
            bloom = self._of_hashes(hits, min(size, MAX_BLOCKS), store)
        value = F.col(f"probe.{column}")
        return bloom._tested(
            rows,
            F.when(value.isNotNull(), F.xxhash64(value)),
            F.broadcast(bloom.blocks),
            result,
        )

    @classmethod
    def _of_hashes(cls, hashes: DataFrame, size: int, store: Materializer) -> Self:
        words = [
            F.bit_or(mask).alias(name)
            for name, mask in zip(_WORDS, _bit_masks(F.col("hash")))
        ]
        return cls(
            store(
                hashes.groupBy(_block(F.col("hash"), size).alias("block")).agg(*words),
                "bloom-filter",
            ),
            size,
        )

    def _tested(
        self, rows: DataFrame, hash_col: Column, blocks: DataFrame, result: str
    ) -> DataFrame:
        join_condition = _block(hash_col, self.size) == F.col("bloom.block")
        joined = rows.alias("probe").join(blocks.alias("bloom"), join_condition, "left")
        is_set = [
            F.col(f"bloom.{name}").bitwiseAND(mask) != 0
            for name, mask in zip(_WORDS, _bit_masks(hash_col))
        ]
        return joined.select(
            "probe.*", F.coalesce(reduce(and_, is_set), F.lit(False)).alias(result)
        )


def bloom_left_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with a materialized table that matches few of the rows, without shuffling the rest.

    The right table is broadcast if its measured size is small. Otherwise a Bloom filter of its join keys is
    broadcast, and only candidate matches are shuffled.
    """
    if (
        right.selectExpr(
            "coalesce(sum(2 * octet_length(to_json(struct(*))) + 64), 0)"
        ).first()[0]
        <= FEW_BYTES
    ):
        return rows.join(F.broadcast(right), list(keys), "left")
    bloom = BlockedBloomFilter.of(right.select(F.xxhash64(*keys).alias("_key")), "_key")
    probed = bloom.probe(rows.withColumn("_key", F.xxhash64(*keys)), "_key", "_maybe")
    joined = salted_join(probed.filter("_maybe"), right, keys, "left", hint="merge")
    return joined.unionByName(
        probed.filter("NOT _maybe"), allowMissingColumns=True
    ).drop("_key", "_maybe")


def _hash_column(rows: DataFrame, column: str) -> DataFrame:
    return rows.dropna(subset=column).select(F.xxhash64(column).alias("hash"))


def _required_blocks(n_values: int, bits_per_value: int) -> int:
    return max(ceil(n_values * bits_per_value / (64 * len(_WORDS))), 1)


def _block(hash_col: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(hash_col), F.lit(size))


def _bit_masks(hash_col: Column) -> list[Column]:
    bit_positions = [
        F.shiftright(hash_col, 6 * word).bitwiseAND(63).cast("int")
        for word in range(len(_WORDS))
    ]
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
