"""Recursive file listings and file header metadata as DataFrames. No data rows are read."""

import hashlib
import json
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from redloom.functions.expressions import with_columns, named
from redloom.functions.paths import strip_top_folder, parent_prefix, top_folder
from redloom.operators.profiles import add_grand_total
from redloom.operators.runs import IN_PROGRESS_PREFIX
from redloom.session import materialize
from redloom.sources import hdf5
from redloom.sources.hdf5_format import SIGNATURE
from redloom.sources.storage import (
    Location,
    resolve_location,
    scan_tree,
    resolve_input_root,
)

_HEADER_SCHEMA = pa.schema(
    {
        "n_rows": pa.int64(),
        "file_format": pa.string(),
        "row_groups": pa.int32(),
        "layout": pa.int64(),
        "schema": pa.string(),
        "properties": pa.map_(pa.string(), pa.string()),
        "datasets": pa.list_(
            pa.struct({"dataset_name": pa.string(), "n_rows": pa.int64()})
        ),
        "problem": pa.string(),
    }
)
# The types that Spark's Parquet reader uses for unsigned integers, keyed by bit width.
_UNSIGNED_TO_SPARK_TYPE = {
    8: ShortType(),
    16: IntegerType(),
    32: LongType(),
    64: DecimalType(20, 0),
}


def list_files(
    spark: SparkSession, root: Location, patterns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per file with its ``rel_path``, ``size_bytes``, ``modified_at`` and ``uri``.

    ``stamp`` is a hash of the path, size and modification time, so it changes whenever the file is rewritten.
    """
    return scan_tree(spark, root, patterns, format="binaryFile").select(
        *named(
            rel_path=root.relative_path(),
            size_bytes="length",
            modified_at="CAST(modificationTime AS timestamp_ntz)",
            uri="path",
            stamp="xxhash64(path, length, unix_micros(modificationTime))",
            _file="_metadata.file_path",
        )
    )


def read_headers(
    files_df: DataFrame, group: str = "", columns: Collection[str] | None = None
) -> DataFrame:
    """Add header metadata to a file listing. Unreadable files get an error message in ``problem``.

    ``columns`` prunes the schema to the given names or nested paths, such as ``ancil/zmode``.
    ``layout`` is a hash of the schema; each distinct ``schema`` is emitted only once per task.
    """
    requested_columns = None if columns is None else {name.lower() for name in columns}

    def add_header_columns(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_hashes = set()
        for batch in batches:
            headers = [
                _read_file_header(Location(uri), group, requested_columns, seen_hashes)
                for uri in batch["uri"].to_pylist()
            ]
            header_batch = pa.RecordBatch.from_pylist(headers, _HEADER_SCHEMA)
            yield pa.record_batch(
                [*batch.columns, *header_batch.columns],
                names=[*batch.column_names, *_HEADER_SCHEMA.names],
            )

    spark = files_df.sparkSession
    schema = StructType([*files_df.schema, *from_arrow_schema(_HEADER_SCHEMA)])
    return files_df.coalesce(4 * spark.sparkContext.defaultParallelism).mapInArrow(
        add_header_columns, schema
    )


def compute_fingerprint(arguments: Mapping[str, object]) -> str:
    """Return the SHA-256 digest of a job's arguments, which is recorded in its outputs."""
    return hashlib.sha256(json.dumps(arguments, sort_keys=True).encode()).hexdigest()


def output_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lineage metadata from the headers of a job's output files.

    Each ``rel_path`` has ``n_rows``, the ``source_file`` it is named after, the ``stamp`` of that input,
    the ``fingerprint`` of the job's arguments and the ``attempt``. Unreadable files are skipped.
    """
    headers_df = read_headers(
        list_files(spark, resolve_location(spark, folder)), columns=()
    ).where("problem IS NULL")
    lineage_columns = named(
        source_file=strip_output_suffix("rel_path"),
        stamp="try_cast(properties['stamp'] AS bigint)",
        fingerprint="properties['fingerprint']",
        attempt="try_cast(properties['attempt'] AS int)",
    )
    return headers_df.select("rel_path", "n_rows", *lineage_columns)


def count_file_rows(
    spark: SparkSession, path: str, patterns: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` for each ``source_file`` under a path and the overall ``total_rows``, reading only headers."""
    headers_df = read_headers(
        list_files(spark, *resolve_input_root(spark, path, patterns)), columns=()
    )
    n_rows_expr = "if(problem IS NULL, n_rows, raise_error(concat('Cannot read ', rel_path, ': ', problem)))"
    row_counts_df = materialize(
        headers_df.select(*named(source_file="rel_path", n_rows=n_rows_expr))
    )
    return add_grand_total(row_counts_df, "n_rows", "total_rows")


def list_run(spark: SparkSession, run_folder: str, run_id: int = 0) -> DataFrame:
    """List the files in a run's ``input`` and ``output`` subfolders, in the schema that the run operators expect.

    Each output is listed under the path of its input. Temporary files left by killed tasks are listed as in progress.
    """
    run_root = resolve_location(spark, run_folder)
    headers_df = read_headers(
        list_files(spark, run_root, ["{input,output}"]), columns=()
    )
    path_columns = named(
        folder=top_folder("rel_path"),
        rel_path=strip_output_suffix(strip_top_folder("rel_path")),
    )
    files_df = materialize(
        headers_df.select(*path_columns, "size_bytes", "modified_at", "datasets")
    )
    listing_df = files_df.unionByName(
        materialize(_list_in_progress_files(run_root / "output", files_df)),
        allowMissingColumns=True,
    )
    return listing_df.selectExpr(f"bigint({int(run_id)}) AS run_id", "*")


def _list_in_progress_files(output_root: Location, files_df: DataFrame) -> DataFrame:
    """List temporary files in parallel across the existing or expected output folders of the given files."""
    schema = pa.schema(
        {
            "rel_path": pa.string(),
            "size_bytes": pa.int64(),
            "modified_at": pa.timestamp("us", "UTC"),
        }
    )

    def list_temp_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prefix in (
            prefix for batch in batches for prefix in batch["prefix"].to_pylist()
        ):
            for name, file_info in (
                output_root.data_file(prefix.rstrip("/")) if prefix else output_root
            ).drafts():
                yield pa.record_batch(
                    [
                        [prefix + IN_PROGRESS_PREFIX + name],
                        [file_info.size],
                        [file_info.mtime],
                    ],
                    schema=schema,
                )

    prefixes_df = files_df.select(*named(prefix=parent_prefix("rel_path"))).distinct()
    temp_files_df = with_columns(
        prefixes_df.mapInArrow(list_temp_files, from_arrow_schema(schema)),
        folder="'output'",
    )
    aggregations = named(
        size_bytes="sum(size_bytes)",
        modified_at="CAST(max(modified_at) AS timestamp_ntz)",
    )
    return temp_files_df.groupBy("folder", "rel_path").agg(*aggregations)


def strip_output_suffix(path: str) -> str:
    """Return a SQL expression for an output's input path, stripping any format suffix recorded in ``properties``."""
    return f"left({path}, length({path}) - length(coalesce(properties['suffix'], '')))"


def _read_file_header(
    file: Location,
    group: str,
    requested_columns: set[str] | None,
    seen_hashes: set[int],
) -> dict:
    try:
        with file.reader() as stream:
            is_hdf5 = stream.read(len(SIGNATURE)) == SIGNATURE
            header = (
                hdf5.read_header(stream, group) if is_hdf5 else _read_footer(stream)
            )
        fields = (
            list(header["schema"])
            if requested_columns is None
            else _select_fields(header["schema"], requested_columns)
        )
        schema_json = _to_spark_type(pa.struct(fields)).json()
    except (OSError, TypeError, ValueError) as error:
        return {"problem": str(error)}
    schema_hash = int.from_bytes(
        hashlib.blake2b(schema_json.encode(), digest_size=7).digest()
    )
    header |= {
        "layout": schema_hash,
        "schema": None if schema_hash in seen_hashes else schema_json,
    }
    seen_hashes.add(schema_hash)
    return header


def _select_fields(
    fields: Iterable[pa.Field], requested_columns: set[str]
) -> list[pa.Field]:
    selected_fields = []
    for field in fields:
        prefix = f"{field.name.lower()}/"
        nested_paths = {
            path.removeprefix(prefix)
            for path in requested_columns
            if path.startswith(prefix)
        }
        if field.name.lower() in requested_columns:
            selected_fields.append(field)
        elif pa.types.is_struct(field.type) and (
            nested_fields := _select_fields(field.type, nested_paths)
        ):
            selected_fields.append(pa.field(field.name, pa.struct(nested_fields)))
    return selected_fields


def _read_footer(stream: pa.NativeFile) -> dict:
    footer = pq.read_metadata(stream)
    schema = footer.schema.to_arrow_schema()
    return {
        "n_rows": footer.num_rows,
        "file_format": "parquet",
        "row_groups": footer.num_row_groups,
        "schema": schema,
        "properties": json.loads((footer.metadata or {}).get(b"redloom", "{}")),
        "datasets": [
            (hdf5.DENSITY_DATASETS.get(name, name), footer.num_rows)
            for name in schema.names
        ],
    }


def _to_spark_type(arrow_type: pa.DataType) -> DataType:
    if pa.types.is_struct(arrow_type):
        return StructType(
            [
                StructField(field.name, _to_spark_type(field.type))
                for field in arrow_type
            ]
        )
    if pa.types.is_unsigned_integer(arrow_type):
        return _UNSIGNED_TO_SPARK_TYPE[arrow_type.bit_width]
    return from_arrow_type(arrow_type, prefer_timestamp_ntz=True)
