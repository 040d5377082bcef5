"""Transform a wide raw catalog into the narrow table of magnitudes and errors used by estimators."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from redloom import bands
from redloom.catalog import Layout, layout_filter, missing_column_filter
from redloom.functions.expressions import (
    with_columns,
    finite_or_null,
    named,
    quoted,
    round_half_even,
)
from redloom.functions.photometry import flux_error_to_mag_error, flux_to_mag
from redloom.operators.dust import DustMap, deredden
from redloom.schemas import find_field, has_columns, spellings

OBJECT_ID = "objectid"
PRIMARY_FLAG = "detect_isprimary"
ROW_KEY = ("source_file", "row_no")


@dataclass(frozen=True)
class PhotometryOptions:
    """Column selection and preprocessing options for a raw catalog. Column names are case-insensitive.

    The magnitude templates name the output columns, and also the input columns if a catalog
    already contains magnitudes. Magnitudes take precedence over fluxes unless ``force_flux`` is set.
    """

    force_flux: bool = False
    flux_template: str = bands.FLUX_TEMPLATE
    flux_error_template: str = bands.FLUX_ERROR_TEMPLATE
    mag_template: str = bands.MAG_TEMPLATE
    mag_error_template: str = bands.MAG_ERROR_TEMPLATE
    ra: str = "coord_ra"
    dec: str = "coord_dec"
    primary_only: bool = False
    decimals: int | None = None

    @property
    def mag_columns(self) -> list[str]:
        """The six magnitude columns, followed by their error columns."""
        return bands.band_columns(self.mag_template) + bands.band_columns(
            self.mag_error_template
        )

    @property
    def flux_columns(self) -> list[str]:
        """The six flux columns, followed by their error columns."""
        return bands.band_columns(self.flux_template) + bands.band_columns(
            self.flux_error_template
        )

    @property
    def optional_columns(self) -> list[str]:
        """Columns retained when present in the input."""
        return [OBJECT_ID, self.ra, self.dec, PRIMARY_FLAG]

    @property
    def input_columns(self) -> list[str]:
        """All input columns that preprocessing may read."""
        return self.optional_columns + self.mag_columns + self.flux_columns

    def flux_rows(self, layouts: Sequence[Layout]) -> str:
        """Return a SQL predicate for rows that need flux conversion. Raises ``ValueError`` if a file lacks required columns."""
        return layout_filter(
            layouts, lambda layout: self._uses_flux(layout.schema, layout.example)
        )

    def _uses_flux(self, schema: StructType, source: str) -> bool:
        if has_columns(schema, self.mag_columns) and not self.force_flux:
            return False
        if has_columns(schema, self.flux_columns):
            return True
        if self.force_flux:
            raise ValueError(
                f"Fluxes are forced, but {source} lacks some of {', '.join(self.flux_columns)}"
            )
        raise ValueError(
            f"Found neither all twelve magnitude nor all twelve flux columns in {source}"
        )


def preprocess(
    raw_df: DataFrame,
    options: PhotometryOptions = PhotometryOptions(),
    dust: DustMap | None = None,
    keep_columns: Sequence[str] = ROW_KEY,
    layouts: Sequence[Layout] | None = None,
) -> DataFrame:
    """Select or compute magnitudes and errors, then filter, deredden if a dust map is given, and round.

    Non-finite values become null. The result contains the twelve magnitude columns plus any ``keep_columns``
    and optional columns present in the input, with their original casing. Requires no shuffle and supports
    streaming DataFrames.

    Pass a catalog's ``layouts`` to process each file according to its own schema.
    """
    layouts = [Layout(0, raw_df.schema, 1, "the input")] if layouts is None else layouts
    uses_flux = options.flux_rows(layouts)
    if options.primary_only and find_field(raw_df.schema, PRIMARY_FLAG):
        raw_df = raw_df.filter(
            f"{PRIMARY_FLAG} OR {missing_column_filter(layouts, PRIMARY_FLAG)}"
        )

    def column_or_null(name: str) -> str:
        return quoted(name) if find_field(raw_df.schema, name) else "double(NULL)"

    fluxes, flux_errors = (
        [column_or_null(name) for name in bands.band_columns(template)]
        for template in (options.flux_template, options.flux_error_template)
    )
    conversion_exprs = [
        *map(flux_to_mag, fluxes),
        *map(flux_error_to_mag_error, fluxes, flux_errors),
    ]
    select_exprs = {
        name: quoted(name)
        for name in spellings(raw_df.schema, [*keep_columns, *options.optional_columns])
    }
    select_exprs |= {
        name: finite_or_null(quoted(name))
        for name in spellings(raw_df.schema, [options.ra, options.dec])
    }
    for name, conversion_expr in zip(options.mag_columns, conversion_exprs):
        select_exprs[name] = (
            f"if({uses_flux}, {conversion_expr}, {finite_or_null(column_or_null(name))})"
        )
    mags_df = raw_df.select(*named(**select_exprs, _from_flux=uses_flux))

    if dust:
        for layout in layouts:
            if layout.n_rows and not has_columns(
                layout.schema, [options.ra, options.dec]
            ):
                raise ValueError(
                    f"Cannot deredden {layout.example} without its {options.ra} and {options.dec}"
                )
        with_ebv_df = dust.attach(mags_df, options.ra, options.dec)
        mags_df = deredden(
            with_ebv_df, bands.band_columns(options.mag_template), "NOT _from_flux"
        ).drop("ebv")
    if options.decimals is not None:
        rounding_exprs = {
            name: round_half_even(quoted(name), options.decimals)
            for name in options.mag_columns
        }
        mags_df = with_columns(mags_df, **rounding_exprs)
    return mags_df.drop("_from_flux")
