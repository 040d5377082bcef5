"""Divide files into contiguous splits of nearly equal size, subject to a row limit.

A file of N rows needs n = ceil(N / limit) splits, and all but the last hold ceil(N / n) rows.
For example, 360,000 rows with a limit of 150,000 give three splits of 120,000 rather than two
full splits and a small remainder.
"""

from pyspark.sql import DataFrame

from redloom.catalog import FILE_ROWS_COLUMN, POSITION_COLUMN, Catalog
from redloom.functions.expressions import with_columns, named
from redloom.functions.paths import strip_extension
from redloom.operators.joins import lookup_join
from redloom.operators.ordering import BLOCK, OrderedRows, block_id_expr
from redloom.session import materialize


def validate_row_limit(max_rows: object) -> None:
    """Raise ``ValueError`` unless the row limit is a positive integer."""
    if isinstance(max_rows, bool) or not isinstance(max_rows, int) or max_rows < 1:
        raise ValueError(
            f"The row limit must be a positive whole number, not {max_rows!r}"
        )


def plan_file_splits(df: DataFrame, max_rows: int) -> DataFrame:
    """Return one row per ``source_file`` and ``piece`` with the split's default name, row count and ``row_no`` range."""
    agg_exprs = named(
        piece_name=f"concat({strip_extension('source_file')}, '-part', piece)",
        n_rows="count(*)",
        first_row_no="min(row_no)",
        last_row_no="max(row_no)",
    )
    return (
        _assign_splits_by_rank(df, max_rows)
        .groupBy("source_file", "piece")
        .agg(*agg_exprs)
    )


def assign_file_splits(
    df: DataFrame, catalog: Catalog, max_rows: int, name: str = "piece"
) -> DataFrame:
    """Add the split index to ``df``, a subset of the catalog's rows, without shuffling those rows."""
    validate_row_limit(max_rows)
    if catalog.extent.largest_file <= max_rows:
        return with_columns(df, **{name: "0L"})
    if catalog.is_scanned:
        return with_columns(
            df, **{name: _split_index_expr(POSITION_COLUMN, FILE_ROWS_COLUMN, max_rows)}
        )

    # Row numbers have gaps, so rank them (only for files over the limit) and record the split boundaries per block.
    join_keys = ["source_file", BLOCK]
    large_files_df = catalog.files.filter(f"n_rows > {max_rows}")
    ranked_df = _assign_splits_by_rank(
        catalog.attach(catalog.rows, large_files_df.select("source_file"), "inner"),
        max_rows,
    )
    split_starts_df = ranked_df.groupBy(*join_keys, "piece").agg(
        *named(first_row_no="min(row_no)")
    )
    boundaries_df = materialize(
        split_starts_df.groupBy(*join_keys).agg(
            *named(_last_piece="max(piece)", _cuts="collect_list(first_row_no)")
        )
    )
    entry_count, max_boundaries = boundaries_df.selectExpr(
        "count(*)", "max(size(_cuts))"
    ).first()
    entry_bytes = 2 * catalog.extent.longest_name + 8 * max_boundaries
    df = with_columns(df, **{BLOCK: block_id_expr("row_no")})
    df = lookup_join(
        df, boundaries_df, join_keys, entries=entry_count, entry_bytes=entry_bytes
    )
    later_boundary_count = (
        "array_position(sort_array(array_append(_cuts, row_no), false), row_no) - 1"
    )
    return with_columns(
        df, **{name: f"coalesce(_last_piece - ({later_boundary_count}), 0)"}
    ).drop(BLOCK, "_last_piece", "_cuts")


def _assign_splits_by_rank(df: DataFrame, max_rows: int) -> DataFrame:
    validate_row_limit(max_rows)
    ranked_df = (
        OrderedRows.by_number(
            df.select("source_file", "row_no"), ["source_file"], "row_no"
        )
        .rank("_rank", "_n")
        .rows
    )
    return with_columns(
        ranked_df, piece=_split_index_expr("(_rank - 1)", "_n", max_rows)
    )


def _split_index_expr(position: str, file_rows: str, max_rows: int) -> str:
    num_splits = f"(({file_rows} + {max_rows - 1}) div {max_rows})"
    return f"{position} div (({file_rows} + {num_splits} - 1) div {num_splits})"
