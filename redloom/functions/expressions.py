"""Spark SQL helpers for literals, identifiers and missing values, and for adding expressions to a DataFrame."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(*path: str) -> str:
    """Return a backtick-quoted reference to a column or nested field, safe for names with special characters."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in path)


def double(value: float) -> str:
    """Return an exact double literal. Spark would parse a bare ``2.5`` as a decimal."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Return an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_array(values: Iterable[float]) -> str:
    """Return an array of doubles, encoded as a single string token that the optimizer constant-folds to a literal."""
    return f"CAST(split({text(','.join(repr(float(value)) for value in values))}, ',') AS array<double>)"


def is_finite(value: str) -> str:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return f"({value} IS NOT NULL AND abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Cast the value to a double if it is finite, otherwise return null."""
    return f"if(abs({value}) < double('inf'), double({value}), NULL)"


def clamp(value: str, low: object, high: object) -> str:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. The result is true if there are no conditions."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def round_half_even(value: str, decimals: int) -> str:
    """Round the scaled double to match NumPy. Spark's ``round`` and ``bround`` use the decimal representation."""
    scale = double(10.0**decimals)
    return f"(rint({value} * {scale}) / {scale})"


def total(value: str) -> str:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return f"coalesce(sum({value}), 0)"


def named(**expressions: str) -> list[Column]:
    """Convert expressions to aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input DataFrame's columns."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_columns_no_pushdown(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Like ``with_columns``, but block predicate pushdown. Use for expensive columns that are filtered on later.

    The optimizer pushes a filter below a projection by inlining the projected expressions into every predicate
    that references them. It cannot do so through a generator, so these columns come from a single-row generator.
    """
    fields = ", ".join(
        f"{expression} AS _once{index}"
        for index, expression in enumerate(expressions.values())
    )
    temp_columns = {name: f"_once{index}" for index, name in enumerate(expressions)}
    return with_columns(
        rows.selectExpr("*", f"inline(array(struct({fields})))"), **temp_columns
    ).drop(*temp_columns.values())
