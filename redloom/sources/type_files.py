"""Read galaxy types stored separately from their training set, with one entry per training row."""

from pyspark.sql import DataFrame

from redloom.catalog import METADATA_COLUMNS, POSITION_COLUMN
from redloom.functions.expressions import with_columns, named, quoted
from redloom.operators.ordering import OrderedRows
from redloom.operators.preprocess import ROW_KEY
from redloom.schemas import has_columns, spellings
from redloom.sources.tree import read_tree

# Conventional column name in a type file.
TYPES_COLUMN = "types"


def join_types(training_df: DataFrame, path: str, column: str) -> DataFrame:
    """Add or replace ``column`` in the training set with types read from a Parquet or HDF5 file or directory.

    Rows are joined by position, with files ordered by path, so the two sides may be split into files differently.
    Types are read from the column named ``column`` or ``types``, or else from the file's only column.
    Raises an error if the file is missing or its row count differs from that of the training set.
    """
    if not has_columns(training_df.schema, ROW_KEY):
        raise ValueError(
            f"Types are matched by position, so the training set needs {' and '.join(ROW_KEY)}"
        )
    types_catalog = read_tree(training_df.sparkSession, path)
    if types_catalog.extent.n_rows != (n_rows := training_df.count()):
        raise ValueError(
            f"The type file {path} has {types_catalog.extent.n_rows} entries for {n_rows} training rows"
        )
    data_df = types_catalog.rows.drop(*ROW_KEY, *METADATA_COLUMNS)
    if (
        len(
            candidate_columns := spellings(data_df.schema, [column, TYPES_COLUMN])[:1]
            or data_df.columns
        )
        != 1
    ):
        raise ValueError(
            f"The type file {path} needs a single column, or one named {column} or {TYPES_COLUMN}"
        )
    types_df = _add_row_index(
        types_catalog.rows.select(
            "source_file",
            POSITION_COLUMN,
            *named(**{column: quoted(candidate_columns[0])}),
        )
    )
    return (
        _add_row_index(training_df.drop(column))
        .join(types_df.drop("source_file", POSITION_COLUMN), "_place")
        .drop("_place")
    )


def _add_row_index(df: DataFrame) -> DataFrame:
    sort_columns = [
        "source_file",
        POSITION_COLUMN if POSITION_COLUMN in df.columns else "row_no",
    ]
    ranked_df = (
        OrderedRows.by_range(with_columns(df, _all="0"), ["_all"], sort_columns)
        .rank("_place")
        .rows
    )
    return ranked_df.select(*map(quoted, df.columns), "_place")
