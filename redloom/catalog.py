"""A multi-file dataset exposed as a single table."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType, StructType

from redloom.functions.expressions import with_columns, named, quoted, total
from redloom.operators.joins import lookup_join
from redloom.schemas import find_field
from redloom.session import materialize

# The row's position within its source file.
POSITION_COLUMN = "_position"
# The key of the source file's schema.
LAYOUT_COLUMN = "_layout"
# Rows scanned from files have contiguous zero-based positions and two extra columns: the file's row count,
# and whether a single task reads the whole file, in which case its rows are contiguous and in order.
FILE_ROWS_COLUMN = "_file_rows"
IN_ORDER_COLUMN = "_in_order"
METADATA_COLUMNS = (POSITION_COLUMN, LAYOUT_COLUMN, FILE_ROWS_COLUMN, IN_ORDER_COLUMN)


@dataclass(frozen=True)
class Layout:
    """A schema shared by some of a catalog's files, with an example file name for error messages."""

    key: int
    schema: StructType
    n_rows: int
    example: str


def layout_filter(
    layouts: Sequence[Layout], predicate: Callable[[Layout], object]
) -> str:
    """Build a SQL condition for rows from files whose layout satisfies ``predicate``. Empty layouts are skipped."""
    non_empty = [layout for layout in layouts if layout.n_rows]
    keys = [str(layout.key) for layout in non_empty if predicate(layout)]
    return (
        f"({LAYOUT_COLUMN} IN ({', '.join(keys)}))"
        if 0 < len(keys) < len(non_empty)
        else str(bool(keys))
    )


def missing_column_filter(layouts: Sequence[Layout], name: str) -> str:
    """Build a SQL condition for rows from files that lack the named column."""
    return layout_filter(layouts, lambda layout: not find_field(layout.schema, name))


@dataclass(frozen=True)
class Extent:
    """Size statistics for a set of files, used to choose join strategies and task counts."""

    n_files: int
    n_empty: int
    n_rows: int
    largest_file: int
    longest_name: int

    @classmethod
    def measure(cls, files: DataFrame) -> "Extent":
        """Compute the statistics from a DataFrame with ``source_file`` and ``n_rows`` columns."""
        aggregates = named(
            n_files="count(*)",
            n_empty="count_if(n_rows = 0)",
            n_rows=total("n_rows"),
            largest_file="coalesce(max(n_rows), 0)",
            longest_name="coalesce(max(octet_length(source_file)), 0)",
        )
        return cls(**files.agg(*aggregates).first().asDict())


@dataclass(frozen=True)
class Catalog:
    """The rows of all files in a dataset, together with file-level metadata.

    ``rows`` has ``source_file``, ``row_no``, the data columns and the ``METADATA_COLUMNS``.
    ``files`` has one row per file, with ``source_file``, ``n_rows`` and a ``stamp`` that changes when the file does.
    """

    rows: DataFrame
    files: DataFrame
    layouts: tuple[Layout, ...]
    extent: Extent
    file_format: str = "parquet"
    # The fully qualified directory that ``source_file`` paths are relative to, if the rows were scanned from files.
    root: str | None = None
    # The glob patterns that selected the files, and a function that scans only the files listed in a DataFrame.
    patterns: tuple[str, ...] = ()
    scan: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def from_table(
        cls, table: DataFrame, all_files: DataFrame | None = None
    ) -> "Catalog":
        """Build a catalog from a table with ``source_file`` and per-file ``row_no`` columns.

        ``all_files`` may list additional files, which are treated as empty.
        """
        files = table.groupBy("source_file").agg(
            *named(n_rows="count(*)", stamp=_content_checksum_expr(table.schema))
        )
        if all_files is not None:
            files = materialize(
                files.join(
                    all_files.select("source_file"), "source_file", "full"
                ).fillna(0)
            )
        extent = Extent.measure(files)
        rows = with_columns(table, **{POSITION_COLUMN: "row_no", LAYOUT_COLUMN: "0L"})
        return cls(
            rows,
            files,
            (Layout(0, table.schema, extent.n_rows, "the input table"),),
            extent,
        )

    @property
    def is_scanned(self) -> bool:
        """Whether the rows were scanned directly from files rather than taken from an existing table."""
        return self.root is not None

    def require_same_columns(self) -> None:
        """Raise if non-empty files differ in their columns. For jobs that process all rows uniformly."""
        example_by_columns = {
            frozenset(map(str.lower, layout.schema.names)): layout.example
            for layout in self.layouts
            if layout.n_rows
        }
        if len(example_by_columns) > 1:
            first, second, *_ = example_by_columns.values()
            raise ValueError(
                f"{first} and {second} differ in their columns; preprocess, clean and estimate them"
            )

    def attach(
        self, rows: DataFrame, file_metadata: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join rows on ``source_file`` to a narrow lookup table of per-file numbers or flags."""
        entry_bytes = 2 * self.extent.longest_name + 8 * len(file_metadata.columns)
        return lookup_join(
            rows,
            file_metadata,
            ["source_file"],
            entries=self.extent.n_files,
            entry_bytes=entry_bytes,
            how=how,
        )

    def without(self, excluded_files: DataFrame) -> "Catalog":
        """Return a catalog without the files listed in the ``source_file`` column of ``excluded_files``.

        If the rows are scanned from files, the excluded files are pruned and never opened.
        """
        files = materialize(self.files.join(excluded_files, "source_file", "left_anti"))
        rows = (
            self.scan(files)
            if self.scan
            else self.attach(self.rows, files.select("source_file"), "inner")
        )
        return replace(self, rows=rows, files=files, extent=Extent.measure(files))

    def tasks(self, rows_per_task: int) -> int:
        """Return the number of tasks needed for ``rows_per_task`` rows each, with at least one task per core."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(cores, math.ceil(self.extent.n_rows / rows_per_task))


def _content_checksum_expr(schema: StructType) -> str:
    """Build an order-independent SQL checksum aggregate that detects any changed value, even in duplicate rows."""
    hash_inputs = []
    for field in schema:
        # Spark's hash functions skip nulls at any nesting depth and do not support maps.
        name = quoted(field.name)
        hash_inputs += [
            f"{name} IS NULL",
            name if isinstance(field.dataType, AtomicType) else f"string({name})",
        ]
    return f"xxhash64(sum(CAST(xxhash64({', '.join(hash_inputs)}) AS decimal(28, 0))))"
