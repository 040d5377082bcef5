"""Catalog preparation jobs: preprocessing, cleaning, standardization and export."""

import logging
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from redloom.catalog import (
    METADATA_COLUMNS,
    FILE_ROWS_COLUMN,
    IN_ORDER_COLUMN,
    POSITION_COLUMN,
    Catalog,
)
from redloom.functions.expressions import with_columns, named
from redloom.functions.paths import strip_extension
from redloom.operators.cleaning import MagnitudeCuts, flag_clean
from redloom.operators.dust import DustMap
from redloom.operators.pieces import assign_file_splits, validate_row_limit
from redloom.operators.preprocess import (
    PRIMARY_FLAG,
    ROW_KEY,
    PhotometryOptions,
    preprocess,
)
from redloom.operators.standardize import standardize
from redloom.schemas import find_field
from redloom.session import RECOMMENDED_SETTINGS, temporary_conf_default
from redloom.sources import hdf5, sink
from redloom.sources.listing import compute_fingerprint, output_files
from redloom.sources.storage import resolve_location
from redloom.sources.tree import read_tree

log = logging.getLogger(__name__)

# Files with more rows than this are split across multiple tasks.
ROWS_PER_TASK = 250_000
# Per-file open cost used when packing files into scan partitions. Spark's 4 MB default suits plain reads; when every
# row is also converted and written, it leaves tasks over small files with less work than their startup overhead.
FILE_OPEN_BYTES = 256 * 2**10

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@dataclass(frozen=True)
class PreprocessOptions(PhotometryOptions):
    """Options for processing the photometry and for sharding and naming the output files.

    The output template may use ``{fname}`` (input file name without extension), ``{idx}`` (shard index)
    and ``{ext}`` (extension of the output format). The format is 'parquet' or 'hdf5'.
    """

    max_rows: int = 150_000
    output_template: str = "{fname}-part{idx}{ext}"
    output_format: str = "parquet"

    def __post_init__(self) -> None:
        validate_row_limit(self.max_rows)
        if self.output_format not in sink.TABLE_ENCODERS:
            raise ValueError(f"Unknown output format {self.output_format!r}")
        if "{fname" not in self.output_template or "{idx" not in self.output_template:
            raise ValueError(
                "The output template needs {fname} and {idx} to give every piece its own file"
            )

    def piece_path(self, stem: str, shard_index: int) -> str:
        """Return a shard's output path, where ``stem`` is the input path without its extension."""
        folder, slash, name = stem.rpartition("/")
        return (
            folder
            + slash
            + self.output_template.format(
                fname=name, idx=shard_index, ext=f".{self.output_format}"
            )
        )

    def piece_path_of_file(self, path: str, shard_index: int) -> str:
        """Like ``piece_path``, but strip the input path's extension first, if it has one."""
        return self.piece_path(re.sub(r"\.[^./]*\Z", "", path), shard_index)


def preprocess_folder(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    options: PreprocessOptions = PreprocessOptions(),
    dust: DustMap | None = None,
    patterns: Sequence[str] = (),
) -> sink.WriteResult:
    """Preprocess a file or directory tree into shards, mirroring the input directory structure."""
    catalog = read_tree(spark, input_path, patterns, columns=options.input_columns)
    return write_shards(catalog, output_folder, options, dust)


def write_shards(
    catalog: Catalog,
    output_folder: str,
    options: PreprocessOptions = PreprocessOptions(),
    dust: DustMap | None = None,
) -> sink.WriteResult:
    """Preprocess a catalog and write one file per non-empty shard, preserving row order.

    Each file's schema determines whether its magnitudes are copied or derived from fluxes, and the
    ``photometry`` column records which. Shards are assigned before any rows are filtered out.
    Any shuffle to the writing task happens after projection, so it only moves narrow rows.

    The job is safe to rerun, including after new inputs are added. It raises ``ValueError`` if the folder has shards
    written with other options, or from modified or deleted inputs, because some would remain as duplicates.
    """
    fingerprint = compute_fingerprint(asdict(options) | {"dust": type(dust).__name__})
    _check_no_stale_shards(catalog, output_folder, fingerprint)
    _warn_missing_columns(catalog, [options.ra, options.dec, PRIMARY_FLAG])
    has_stem_collision = catalog.is_scanned and _has_duplicate_stems(catalog.files)
    if catalog.is_scanned and not has_stem_collision:
        # No two files share a shard, so strip the extension once per shard instead of once per row.
        path_expr = "source_file"
        path_fn = options.piece_path_of_file
    else:
        path_expr = strip_extension("source_file")
        path_fn = options.piece_path
    df = assign_file_splits(
        sink.add_input_stamp(catalog.rows, catalog),
        catalog,
        options.max_rows,
        sink.PART,
    )
    df = with_columns(df, **{sink.PATH: path_expr})
    df = preprocess(
        df, options, dust, [*ROW_KEY, *sink.CONTROL, *METADATA_COLUMNS], catalog.layouts
    )
    if has_stem_collision or (dust and not dust.is_broadcast):
        df = df.drop(IN_ORDER_COLUMN)
    df = sink.partition_and_sort_catalog(
        df.drop(FILE_ROWS_COLUMN), catalog.tasks(ROWS_PER_TASK)
    )
    if options.output_format == "parquet":
        df = with_columns(
            df,
            photometry=f"if({options.flux_rows(catalog.layouts)}, 'flux', 'magnitude')",
        )
    else:
        df = df.drop("source_file")
    if not has_stem_collision:
        df = sink.omit_absent_columns(df, catalog, options.optional_columns)
    encoder = sink.TABLE_ENCODERS[options.output_format]
    with (
        temporary_conf_default(
            df.sparkSession, "spark.sql.files.openCostInBytes", FILE_OPEN_BYTES
        ),
        temporary_conf_default(
            df.sparkSession,
            _HUGE_METHOD_LIMIT_KEY,
            RECOMMENDED_SETTINGS[_HUGE_METHOD_LIMIT_KEY],
        ),
    ):
        result = sink.write_files(
            df, output_folder, encoder, path_fn, {"fingerprint": fingerprint}
        )
    log.info(
        "Preprocessed %d files into %d pieces with %d rows",
        catalog.extent.n_files,
        result.files,
        result.rows,
    )
    return result


def clean_folder(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    cuts: MagnitudeCuts = MagnitudeCuts(),
    patterns: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_TASK,
) -> sink.WriteResult:
    """Write each file's clean rows under the same name and in the same format, even if no rows pass the cuts."""
    catalog = read_tree(spark, input_path, patterns)
    df = flag_clean(catalog, sink.KEEP, cuts).filter(
        f"{sink.KEEP} OR {POSITION_COLUMN} = 0"
    )
    data_columns = catalog.rows.drop(*ROW_KEY, *METADATA_COLUMNS).columns
    result = _write_mirrored(
        sink.omit_absent_columns(df, catalog, data_columns),
        catalog,
        output_folder,
        rows_per_task,
    )
    log.info(
        "Read %d files with %d rows", catalog.extent.n_files, catalog.extent.n_rows
    )
    log.info(
        "Processed them into %d files with %d clean rows", result.files, result.rows
    )
    return result


def standardize_folder(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    patterns: Sequence[str] = (),
) -> sink.WriteResult:
    """Rewrite each file with the standard flat schema, keeping its name and format."""
    catalog = read_tree(spark, input_path, patterns)
    has_row_numbers = any(
        find_field(layout.schema, "row_no") for layout in catalog.layouts
    )
    df = standardize(catalog.rows if has_row_numbers else catalog.rows.drop("row_no"))
    return _write_mirrored(df, catalog, output_folder, ROWS_PER_TASK)


def export_hdf5(
    catalog: Catalog,
    output_folder: str,
    columns: Sequence[str],
    group: str = "",
    rows_per_task: int = ROWS_PER_TASK,
) -> sink.WriteResult:
    """Export the given columns of each file as datasets in an HDF5 group, appending ``.hdf5`` to the file's path."""
    df = sink.select_data_columns(
        sink.partition_by_input_file(catalog.rows, catalog, rows_per_task), *columns
    )
    encoder = sink.ColumnarEncoder(partial(hdf5.write_table, group=group))
    return sink.write_files(df, output_folder, encoder, "{}.hdf5".format)


def _write_mirrored(
    df: DataFrame, catalog: Catalog, folder: str, rows_per_task: int
) -> sink.WriteResult:
    sink.check_output_not_input_folder(catalog, folder)
    partitioned_df = sink.partition_by_input_file(df, catalog, rows_per_task).drop(
        "source_file"
    )
    return sink.write_files(
        partitioned_df, folder, sink.TABLE_ENCODERS[catalog.file_format]
    )


def _check_no_stale_shards(catalog: Catalog, folder: str, fingerprint: str) -> None:
    spark = catalog.rows.sparkSession
    if not resolve_location(spark, folder).is_folder():
        return
    shards_df = output_files(spark, folder).filter("fingerprint IS NOT NULL")
    current_df = catalog.files.selectExpr("stamp", f"'{fingerprint}' AS fingerprint")
    if (
        stale_path := shards_df.join(current_df, ["stamp", "fingerprint"], "left_anti")
        .selectExpr("min(rel_path)")
        .first()[0]
    ):
        raise ValueError(
            f"{folder} holds {stale_path}, which comes from other options or inputs; choose another folder"
        )


def _has_duplicate_stems(files_df: DataFrame) -> bool:
    """Return whether any file paths differ only by extension, which would put their rows in the same shards."""
    return (
        not files_df.groupBy(*named(stem=strip_extension("source_file")))
        .count()
        .filter("`count` > 1")
        .isEmpty()
    )


def _warn_missing_columns(catalog: Catalog, columns: Sequence[str]) -> None:
    for layout in catalog.layouts:
        for name in columns:
            if layout.n_rows and not find_field(layout.schema, name):
                log.warning(
                    "Going on without the column %s, which is absent from %s",
                    name,
                    layout.example,
                )
