"""Quality cuts for selecting the science sample."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StructType

from redloom.bands import MAG_TEMPLATE, REFERENCE_BAND, band_columns
from redloom.catalog import METADATA_COLUMNS, Catalog, missing_column_filter
from redloom.functions.expressions import (
    all_of,
    with_columns,
    with_columns_no_pushdown,
    double,
    is_finite,
    named,
    quoted,
)
from redloom.operators.dust import DustMap
from redloom.operators.preprocess import (
    OBJECT_ID,
    PRIMARY_FLAG,
    PhotometryOptions,
    preprocess,
)
from redloom.schemas import find_field, require_columns


@dataclass(frozen=True)
class MagnitudeCuts:
    """Magnitude limits for a clean sample. All bounds are exclusive."""

    reference_limit: float = 24.5
    brightest: float = 16.0
    faintest: float = 26.0
    mag_template: str = MAG_TEMPLATE

    def bright_enough(self) -> str:
        """Return a SQL predicate that the reference band is brighter than ``reference_limit``."""
        return f"{quoted(self.mag_template.format(band=REFERENCE_BAND))} < {double(self.reference_limit)}"

    def in_range(self) -> str:
        """Return a SQL predicate that every band is between ``brightest`` and ``faintest``."""
        mags = map(quoted, band_columns(self.mag_template))
        return all_of(
            f"{mag} > {double(self.brightest)} AND {mag} < {double(self.faintest)}"
            for mag in mags
        )

    def is_clean(
        self, schema: StructType, exemptions: Mapping[str, str] | None = None
    ) -> str:
        """Combine both cuts with ``is_complete``, which skips the magnitudes since the cuts imply they are finite."""
        mag_columns = {name.lower() for name in band_columns(self.mag_template)}
        non_mag_schema = StructType(
            [field for field in schema if field.name.lower() not in mag_columns]
        )
        return all_of(
            [
                self.bright_enough(),
                self.in_range(),
                is_complete(non_mag_schema, exemptions),
            ]
        )


def is_complete(schema: StructType, exemptions: Mapping[str, str] | None = None) -> str:
    """Return a SQL predicate that no column is null, NaN or infinite.

    ``exemptions`` maps a column name to a predicate for the rows that are exempt from that column's check.
    """
    conditions = []
    for field in schema:
        column = quoted(field.name)
        has_value = (
            is_finite(column)
            if isinstance(field.dataType, (DoubleType, FloatType))
            else f"{column} IS NOT NULL"
        )
        exemption = (exemptions or {}).get(field.name)
        conditions.append(f"{has_value} OR {exemption}" if exemption else has_value)
    return all_of(conditions)


def clean(objects: DataFrame, cuts: MagnitudeCuts = MagnitudeCuts()) -> DataFrame:
    """Keep the complete rows that pass the cuts, using one filter that is pushed down to the scan and works on streams."""
    require_columns(objects.schema, band_columns(cuts.mag_template))
    return objects.filter(cuts.is_clean(objects.schema))


def select_science_sample(
    raw_df: DataFrame,
    options: PhotometryOptions,
    dust_map: DustMap | None = None,
    cuts: MagnitudeCuts = MagnitudeCuts(),
) -> DataFrame:
    """Preprocess a raw catalog or stream and keep its clean rows."""
    objects = preprocess(raw_df, options, dust_map)
    mag_exprs = {name: quoted(name) for name in options.mag_columns}
    return clean(
        with_columns_no_pushdown(objects, **mag_exprs),
        replace(cuts, mag_template=options.mag_template),
    )


def flag_clean(
    catalog: Catalog, flag_column: str, cuts: MagnitudeCuts = MagnitudeCuts()
) -> DataFrame:
    """Add a boolean column that marks clean rows, checking each row against its source file's schema.

    Columns missing from a row's file are exempt from the completeness check, as is the id if the file has no ids at all.
    """
    df = catalog.rows
    for layout in catalog.layouts:
        if layout.n_rows:
            require_columns(
                layout.schema, band_columns(cuts.mag_template), source=layout.example
            )
    schema = df.drop(*METADATA_COLUMNS).schema
    exemptions = {
        name: missing_column_filter(catalog.layouts, name) for name in schema.names
    }
    if id_field := find_field(schema, OBJECT_ID):
        id_counts = df.groupBy("source_file").agg(
            *named(_ids=f"count({quoted(id_field.name)})")
        )
        df = catalog.attach(df, id_counts.filter("_ids = 0"))
        exemptions[id_field.name] = "_ids IS NOT NULL"
    return with_columns_no_pushdown(
        df, **{flag_column: f"coalesce({cuts.is_clean(schema, exemptions)}, false)"}
    ).drop("_ids")


def count_rows_after_cuts(
    objects: DataFrame, cuts: MagnitudeCuts = MagnitudeCuts()
) -> DataFrame:
    """Count the rows remaining after each successive cut, per ``source_file``, in a single pass."""
    predicates = {
        "n_primary": PRIMARY_FLAG,
        "n_complete": is_complete(objects.drop(OBJECT_ID).schema),
        "n_bright": cuts.bright_enough(),
        "n_clean": cuts.in_range(),
    }
    when_clauses = " ".join(
        f"WHEN ({predicate}) IS NOT TRUE THEN {i}"
        for i, predicate in enumerate(predicates.values())
    )
    with_cuts_passed = with_columns(
        objects, _passed=f"CASE {when_clauses} ELSE {len(predicates)} END"
    )
    count_aggs = {name: f"count_if(_passed > {i})" for i, name in enumerate(predicates)}
    return with_cuts_passed.groupBy("source_file").agg(
        *named(n_rows="count(*)", **count_aggs)
    )
