"""Read a directory tree of Parquet or HDF5 files as a single catalog.

Tasks first read each file's header to get its row count and schema without reading any row data.
A single scan then reads all files with the merged schema, using the usual input splits.
"""

import json
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from redloom.catalog import (
    METADATA_COLUMNS,
    FILE_ROWS_COLUMN,
    IN_ORDER_COLUMN,
    LAYOUT_COLUMN,
    POSITION_COLUMN,
    Catalog,
    Extent,
    Layout,
)
from redloom.functions.expressions import with_columns, named, quoted, total
from redloom.operators.joins import fits_broadcast, lookup_join
from redloom.schemas import find_field, merge_types
from redloom.session import materialize
from redloom.sources import hdf5
from redloom.sources.listing import list_files, read_headers
from redloom.sources.storage import (
    resolve_location,
    scan_files,
    scan_tree,
    resolve_input_root,
)

MAX_LAYOUTS = 10_000

# Maximum number of distinct splittable-file sizes to list explicitly in a scan filter.
MAX_FILTER_FILE_SIZES = 10_000

# A file is splittable if a scan may divide it across tasks, or if it is too large for a single task.
_IS_SPLITTABLE = f"(row_groups > 1 OR n_rows > {hdf5.ROWS_PER_RANGE})"


def read_tree(
    spark: SparkSession,
    path: str,
    patterns: Sequence[str] = (),
    group: str = "",
    columns: Collection[str] | None = None,
) -> Catalog:
    """Read a file or a directory tree, optionally filtered by glob patterns, as a single catalog.

    Columns missing from a file are null for its rows. ``row_no`` is the stored column of that name
    if present, otherwise the row's index within its file. ``columns`` lists the required columns or field
    paths, and ``group`` restricts the read to one HDF5 group. An unreadable file raises an error.
    """
    root, patterns = resolve_input_root(spark, path, patterns)
    headers_df = read_headers(
        list_files(spark, root, patterns),
        group,
        None if columns is None else [*columns, "row_no"],
    )
    headers_df = materialize(
        headers_df.drop("datasets").withColumnRenamed("rel_path", "source_file")
    )
    schema_stats = _summarize_schemas(headers_df, path)
    layouts = tuple(
        Layout(s.layout, StructType.fromJson(json.loads(s.schema)), s.n_rows, s.example)
        for s in schema_stats
    )
    extent = Extent(
        n_files=sum(stats.n_files for stats in schema_stats),
        n_empty=sum(stats.n_empty for stats in schema_stats),
        n_rows=sum(stats.n_rows for stats in schema_stats),
        largest_file=max((stats.largest_file for stats in schema_stats), default=0),
        longest_name=max((stats.longest_name for stats in schema_stats), default=0),
    )
    schema = _merge_schemas(layouts)
    file_format = schema_stats[0].file_format if schema_stats else "parquet"

    lookup_size = {
        "entries": extent.n_files,
        "entry_bytes": 3 * (len(root.uri) + extent.longest_name),
    }

    def scan(file_filter_df: DataFrame | None = None) -> DataFrame:
        selected_df = (
            headers_df
            if file_filter_df is None
            else headers_df.join(
                file_filter_df.select("source_file"), "source_file", "left_semi"
            )
        )
        if file_format == "hdf5":
            scanned_df = _scan_hdf5(selected_df, schema, schema_stats)
        elif file_filter_df is None:
            scanned_df = _add_source_position(
                scan_tree(spark, root, patterns, format="parquet", schema=schema),
                selected_df,
                schema_stats,
            )
        else:
            # Safe to collect: Spark itself holds more paths on the driver when planning a scan of the full tree.
            uris = selected_df.select("uri").toArrow()["uri"].to_pylist()
            scanned_df = _add_source_position(
                scan_files(spark, uris, format="parquet", schema=schema),
                selected_df,
                schema_stats,
            )
        if not fits_broadcast(**lookup_size):
            scanned_df = with_columns(scanned_df, **{IN_ORDER_COLUMN: "false"})
        file_lookup_df = selected_df.selectExpr(
            "_file",
            "source_file",
            f"n_rows AS {FILE_ROWS_COLUMN}",
            f"layout AS {LAYOUT_COLUMN}",
        )
        return lookup_join(
            scanned_df.withColumnRenamed("_index", POSITION_COLUMN),
            file_lookup_df,
            ["_file"],
            **lookup_size,
        ).selectExpr(
            "source_file",
            f"coalesce({'row_no' if find_field(schema, 'row_no') else 'NULL'}, {POSITION_COLUMN}) AS row_no",
            *(quoted(name) for name in schema.names if name.lower() != "row_no"),
            *METADATA_COLUMNS,
        )

    files_df = headers_df.select("source_file", "n_rows", "stamp", "properties")
    return Catalog(
        scan(), files_df, layouts, extent, file_format, root.uri, tuple(patterns), scan
    )


def read_group(
    spark: SparkSession, path: str, group: str = "", schema: StructType | None = None
) -> DataFrame:
    """Read the datasets of an HDF5 group (the root by default) as flat columns, plus ``source_file`` and ``row_no``.

    If the tree has no files, return an empty DataFrame whose data columns come from ``schema``.
    """
    catalog = read_tree(spark, path, group=group)
    if not catalog.layouts:
        return spark.createDataFrame(
            [],
            StructType([*catalog.rows.drop(*METADATA_COLUMNS).schema, *(schema or ())]),
        )
    df = catalog.rows.drop(*METADATA_COLUMNS)
    group_parts = [part for part in group.split("/") if part]
    return (
        df.selectExpr("source_file", "row_no", f"{quoted(*group_parts)}.*")
        if group_parts
        else df
    )


def scan_parquet(
    spark: SparkSession, folder: str, schema: StructType, path_column: str | None = None
) -> DataFrame:
    """Read a tree of Parquet files with a known schema, optionally adding each file's relative path as a column."""
    root = resolve_location(spark, folder)
    df = scan_tree(spark, root, format="parquet", schema=schema)
    return (
        with_columns(df, **{path_column: root.relative_path()}) if path_column else df
    )


def _add_source_position(
    df: DataFrame, headers_df: DataFrame, schema_stats: Sequence[Row]
) -> DataFrame:
    """Add the file path, row index and in-order flag to Parquet rows.

    Splittable files are identified by size, because a filter on file size enables file pruning.
    """
    in_order_expr = "true"
    if min_size := min(
        (stats.smallest_shared for stats in schema_stats if stats.smallest_shared),
        default=0,
    ):
        sizes = (
            headers_df.filter(_IS_SPLITTABLE)
            .select("size_bytes")
            .distinct()
            .take(MAX_FILTER_FILE_SIZES + 1)
        )
        size_literals = ", ".join(f"{size}L" for (size,) in sizes) or "0L"
        in_order_expr = f"_metadata.file_size {f'NOT IN ({size_literals})' if len(sizes) <= MAX_FILTER_FILE_SIZES else f'< {min_size}'}"
    return with_columns(
        df,
        _file="_metadata.file_path",
        _index="_metadata.row_index",
        **{IN_ORDER_COLUMN: in_order_expr},
    )


def _scan_hdf5(
    headers_df: DataFrame, schema: StructType, schema_stats: Sequence[Row]
) -> DataFrame:
    n_splittable_rows = sum(stats.shared_rows for stats in schema_stats)
    unsplit_df = hdf5.scan(
        headers_df.filter(f"NOT {_IS_SPLITTABLE}"),
        schema,
        sum(stats.n_rows for stats in schema_stats) - n_splittable_rows,
    )
    df = with_columns(unsplit_df, **{IN_ORDER_COLUMN: "true"})
    if n_splittable_rows:
        df = df.union(
            with_columns(
                hdf5.scan(headers_df.filter(_IS_SPLITTABLE), schema, n_splittable_rows),
                **{IN_ORDER_COLUMN: "false"},
            )
        )
    return df


def _merge_schemas(layouts: Sequence[Layout]) -> StructType:
    layouts_to_merge = [layout for layout in layouts if layout.n_rows] or layouts
    merged_schema = reduce(
        merge_types, (layout.schema for layout in layouts_to_merge), StructType()
    )
    return StructType(
        [field for field in merged_schema if field.name.lower() != "source_file"]
    )


def _summarize_schemas(headers_df: DataFrame, path: str) -> list[Row]:
    """Return one row of file statistics per distinct schema, with the largest schema first."""
    stats_df = headers_df.groupBy("file_format", "layout").agg(
        *named(
            n_files="count(*)",
            n_empty="count_if(n_rows = 0)",
            n_rows="sum(n_rows)",
            largest_file="max(n_rows)",
            longest_name="max(octet_length(source_file))",
            shared_rows=total(f"if({_IS_SPLITTABLE}, n_rows, 0)"),
            smallest_shared=f"min(if({_IS_SPLITTABLE}, size_bytes, NULL))",
            schema="max(schema)",
            example="coalesce(min(if(n_rows > 0, source_file, NULL)), min(source_file))",
            problem="min(concat(source_file, ': ', problem))",
        )
    )
    schema_stats = stats_df.coalesce(1).take(MAX_LAYOUTS + 1)
    if len(schema_stats) > MAX_LAYOUTS:
        raise ValueError(
            f"The files of {path} have more than {MAX_LAYOUTS} different schemas"
        )
    for stats in schema_stats:
        if stats.problem:
            raise ValueError(
                f"Cannot read {stats.n_files} of the files of {path}, such as {stats.problem}"
            )
    if len({stats.file_format for stats in schema_stats}) > 1:
        raise ValueError(
            f"{path} holds both Parquet and HDF5 files; choose one kind with a pattern"
        )
    return sorted(schema_stats, key=lambda stats: (-len(stats.schema), stats.example))
