"""Helpers for building document keys and for adding working columns without affecting the caller's columns."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["id", "variant"]
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z, so that the result does not depend on the locale or Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> dict[str, Column]:
    """Return the ``DOC_KEY`` columns, which identify and order documents even if ids are null or duplicated.

    Null ids sort last. Different texts with the same id are separate documents, ordered by a hash of
    the text. Rows with the same id and text count as one document and all get the same result.
    """
    return {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)),
        "variant": F.xxhash64(text_or_empty()),
    }


def project(rows: DataFrame, *kept: str | Column, **columns: Column) -> DataFrame:
    """Select the ``kept`` columns unchanged, followed by ``columns`` aliased to their keyword names."""
    return rows.select(*kept, *(column.alias(name) for name, column in columns.items()))


def pack_rows(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct, so that the added working columns cannot collide with them."""
    return project(rows, row=F.struct("*"), **working_columns)


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by ``pack_rows`` and append ``results``, replacing any column with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name.lower(): column.alias(name) for name, column in results.items()}
    return rows.select(*columns.values())


def with_updated_text(rows: DataFrame, is_changed: Column, text: Column) -> DataFrame:
    """Unpack the output of ``pack_rows``, updating ``text`` and ``n_chars`` (if present) where ``is_changed`` is true."""
    original_row = F.col("row")
    row_schema = rows.schema["row"].dataType
    updates = {"text": text}
    if "n_chars" in row_schema.names:
        updates["n_chars"] = F.length(text).cast(row_schema["n_chars"].dataType)
    return unpack_rows(
        rows,
        **{
            name: F.when(is_changed, value).otherwise(original_row[name])
            for name, value in updates.items()
        }
    )
