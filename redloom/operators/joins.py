"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from redloom.functions.expressions import with_columns, named, quoted
from redloom.session import materialize

BROADCAST_BYTES = 512 * 2**20
ROWS_PER_TASK = 1_000_000

# Only this many of the most frequent keys are salted. Any other key has less than 1 / HOT_KEYS of all rows.
HOT_KEYS = 10_000

# Per-entry overhead of a broadcast hash table.
ENTRY_BYTES = 64

SALT = "_salt"


def fits_broadcast(entries: int, entry_bytes: int) -> bool:
    """Return whether a table of ``entries`` rows, each at most ``entry_bytes``, is small enough to broadcast."""
    return entries * (entry_bytes + ENTRY_BYTES) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    entries: int,
    entry_bytes: int,
    how: str = "left",
) -> DataFrame:
    """Join a lookup table of known size, broadcasting it to avoid a shuffle if it is small enough.

    ``entries`` and ``entry_bytes`` are upper bounds measured by the caller. Above ``BROADCAST_BYTES``
    this falls back to a sort-merge join, with hot keys salted unless ``rows`` is a stream.
    """
    if fits_broadcast(entries, entry_bytes):
        return rows.join(F.broadcast(lookup), list(keys), how)
    if rows.isStreaming:
        return rows.join(lookup.hint("merge"), list(keys), how)
    return salted_join(rows, lookup, keys, how, hint="merge")


def size_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize the lookup table, measure its size and join it with ``lookup_join``."""
    lookup = materialize(lookup)
    entries, max_row_bytes = lookup.selectExpr(
        "count(*)", "coalesce(max(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return lookup_join(
        rows, lookup, keys, entries=entries, entry_bytes=2 * max_row_bytes, how=how
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hint: str | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting each hot key across a number of tasks proportional to its row count."""
    salted_rows, salted_lookup = salt_hot_keys(rows, lookup, keys, counted)
    return salted_rows.join(
        salted_lookup.hint(hint) if hint else salted_lookup, [*keys, SALT], how
    ).drop(SALT)


def salt_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    counted: DataFrame | None = None,
    load: str = "count(*)",
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both sides of a join, splitting each hot key into task-sized buckets.

    Only the lookup rows of hot keys are replicated. The salt is a hash of the row's values, so a retried
    task sends every row to the same partition. If ``rows`` is expensive to compute twice, pass as
    ``counted`` a cheaper table in which every key occurs at least as often. If one row represents
    many, ``load`` is the aggregate expression for a key's effective row count.
    """
    keys = list(keys)
    hot_keys = F.broadcast(
        (rows if counted is None else counted)
        .groupBy(*keys)
        .agg(*named(_salts=f"ceil({load} / {ROWS_PER_TASK})"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), *keys)
        .limit(HOT_KEYS)
    )
    hash_columns = ", ".join(
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
    )
    salt_expr = f"if(_salts IS NULL, 0, pmod(xxhash64({hash_columns}), _salts))"
    salted_rows = with_columns(rows.join(hot_keys, keys, "left"), **{SALT: salt_expr})
    salted_lookup = with_columns(
        lookup.join(hot_keys, keys, "left"),
        **{SALT: "explode(sequence(0L, coalesce(_salts, 1) - 1))"},
    )
    return salted_rows.drop("_salts"), salted_lookup.drop("_salts")


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a table to the driver for use in a model, raising ``ValueError`` if it exceeds ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"A model can hold at most {max_rows} {description}")
    return table


def spread(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core before expensive work, unless there are already at least that many."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows
