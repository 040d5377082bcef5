"""Helpers for comparing results against expected values from DuckDB or NumPy."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_duckdb_query(folder, sql) -> pa.Table:
    """Register each Parquet table in a directory as a DuckDB view and run the query."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def find_queries_with_sql(query_module, sql_module):
    """Return ``{name: (function, sql)}`` for each public function with a matching uppercase SQL constant."""
    public_functions = {
        name: value
        for name, value in vars(query_module).items()
        if callable(value) and not name.startswith("_")
    }
    return {
        name: (query, sql)
        for name, query in public_functions.items()
        if (sql := getattr(sql_module, name.upper(), None))
    }


def assert_same_rows(actual, expected: pa.Table, rel=1e-9, absolute=1e-10):
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name in actual_row:
            if not _close(actual_row[name], expected_row[name], rel, absolute):
                scalars = {
                    key: value
                    for key, value in actual_row.items()
                    if not isinstance(value, list)
                }
                raise AssertionError(
                    f"In the row {scalars}, {name} should be {expected_row[name]}, not {actual_row[name]}"
                )


def _sorted_rows(table):
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _close(actual, expected, rel, absolute):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _close(a, b, rel, absolute) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=absolute) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
