"""Case-insensitive column resolution, matching Spark's behavior, and schema merging across files."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from redloom.functions.expressions import quoted

# Spark's Parquet reader can widen a column to any later type in the same chain.
_TYPE_WIDENING_CHAINS = (
    [ByteType(), ShortType(), IntegerType(), LongType()],
    [FloatType(), DoubleType()],
)


def find_field(schema: StructType, name: str) -> StructField | None:
    """Return the top-level field with the given name, ignoring case, or None if there is no match."""
    return next((field for field in schema if field.name.lower() == name.lower()), None)


def has_columns(schema: StructType, names: Iterable[str]) -> bool:
    """Return whether the schema contains all the given columns."""
    return all(find_field(schema, name) for name in names)


def spellings(schema: StructType, names: Iterable[str]) -> list[str]:
    """Resolve column names to the casing used in the schema, skipping missing columns."""
    return [field.name for name in names if (field := find_field(schema, name))]


def find_path(schema: StructType, name: str, group: str = "") -> list[str] | None:
    """Return a column's field path within a nested struct group such as ``photometry``, using the schema's casing."""
    path, current_type = [], schema
    for segment in [*filter(None, group.split("/")), name]:
        field = (
            find_field(current_type, segment)
            if isinstance(current_type, StructType)
            else None
        )
        if field is None:
            return None
        path.append(field.name)
        current_type = field.dataType
    return path


def find_column(schema: StructType, name: str, group: str = "") -> str | None:
    """Return a quoted reference to the column resolved by ``find_path``, or None if it is missing."""
    return quoted(*path) if (path := find_path(schema, name, group)) else None


def require_columns(
    schema: StructType, names: Iterable[str], group: str = "", source: str = "the input"
) -> list[str]:
    """Return quoted references to the given columns, or raise a ValueError listing all missing ones."""
    resolved = [(name, find_column(schema, name, group)) for name in names]
    missing = [name for name, column in resolved if column is None]
    if missing:
        location = f"the group {group!r} of {source}" if group else source
        raise ValueError(
            f"The columns {', '.join(missing)} are missing from {location}"
        )
    return [column for _, column in resolved]


def merge_types(left: DataType, right: DataType, name: str = "") -> DataType:
    """Return the narrowest type that both types can be read as. Structs merge to the union of their fields."""
    if isinstance(left, StructType) and isinstance(right, StructType):
        fields = {field.name.lower(): field for field in left}
        for field in right:
            existing_field = fields.get(field.name.lower(), field)
            merged_type = merge_types(
                existing_field.dataType, field.dataType, field.name
            )
            fields[field.name.lower()] = StructField(existing_field.name, merged_type)
        return StructType(list(fields.values()))
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(merge_types(left.elementType, right.elementType, name))
    if left == right:
        return left
    for chain in _TYPE_WIDENING_CHAINS:
        if left in chain and right in chain:
            return max(left, right, key=chain.index)
    raise ValueError(
        f"The column {name} is {left.simpleString()} in some files and {right.simpleString()} in others"
    )
