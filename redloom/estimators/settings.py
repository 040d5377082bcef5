"""Settings shared by all estimators, and validation of values from parameter files."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from types import UnionType
from typing import Any, Self, get_args, get_origin

import numpy as np
from pyspark.sql.types import StructType

from redloom import bands as system
from redloom.functions.expressions import double, quoted
from redloom.grid import uniform_grid
from redloom.operators.features import Photometry, is_labelled
from redloom.schemas import find_path, require_columns

log = logging.getLogger(__name__)

ID_COLUMNS = ("objectid", "id")


@dataclass(frozen=True)
class Settings:
    """Settings for the input photometry columns and the output redshift grid."""

    # The struct or HDF5 group containing the columns, and the column names. Explicit lists override the templates.
    group: str = ""
    column_template: str = system.MAG_TEMPLATE
    column_template_error: str = system.MAG_ERROR_TEMPLATE
    bands: tuple[str, ...] = ()
    err_bands: tuple[str, ...] = ()
    redshift_col: str = "redshift"
    # ref_band and the keys of mag_limits accept a band letter or a magnitude column name.
    ref_band: str = system.REFERENCE_BAND
    mag_limits: dict = field(default_factory=dict)
    nondetect_val: float = system.NON_DETECTION_MAG
    unobserved_val: float = system.UNOBSERVED_MAG
    zmin: float = 0.0
    zmax: float = 3.0
    nzbins: int = 301

    def __post_init__(self) -> None:
        uniform_grid(self.zmin, self.zmax, self.nzbins)
        self.require_per_band("mag_columns", "error_columns")
        # Normalize to band letters, which stay valid if the model is applied to a table with different column names.
        object.__setattr__(self, "ref_band", self.letter(self.ref_band))
        object.__setattr__(
            self,
            "mag_limits",
            {self.letter(name): float(v) for name, v in self.mag_limits.items()},
        )

    def updated(self, overrides: Mapping[str, Any]) -> Self:
        """Return a copy of these settings with the overrides applied."""
        return replace(self, **validate_settings(type(self), overrides))

    def require_per_band(self, *names: str) -> None:
        """Raise ``ValueError`` unless each named parameter has exactly one value per band."""
        for name in names:
            if len(getattr(self, name)) != len(system.BANDS):
                raise ValueError(
                    f"{name} needs one value for each of the bands {', '.join(system.BANDS)}"
                )

    @property
    def grid(self) -> np.ndarray:
        """The redshift grid on which densities are evaluated."""
        return uniform_grid(self.zmin, self.zmax, self.nzbins)

    @property
    def mag_columns(self) -> list[str]:
        """The names of the six magnitude columns."""
        return list(self.bands) or system.band_columns(self.column_template)

    @property
    def error_columns(self) -> list[str]:
        """The names of the six error columns."""
        return list(self.err_bands) or system.band_columns(self.column_template_error)

    @property
    def input_columns(self) -> list[str]:
        """The columns, or the single struct or HDF5 group, that scoring may read."""
        group = self.group.strip("/")
        return (
            [group.partition("/")[0]]
            if group
            else self.mag_columns + self.error_columns
        )

    @property
    def used_bands(self) -> tuple[str, ...]:
        """The bands that the algorithm uses."""
        return system.BANDS

    def photometry(self, schema: StructType, source: str = "the input") -> Photometry:
        """Resolve magnitudes and errors to double expressions, null for unused bands. Raises if a used one is missing."""
        names = self.mag_columns + self.error_columns
        required = [
            name
            for name, band in zip(names, 2 * system.BANDS)
            if band in self.used_bands
        ]
        columns = dict(
            zip(required, require_columns(schema, required, self.group, source))
        )
        exprs = [f"double({columns.get(name, 'NULL')})" for name in names]
        mags, errors = exprs[: len(system.BANDS)], exprs[len(system.BANDS) :]
        for sentinel, standard in (
            (self.nondetect_val, system.NON_DETECTION_MAG),
            (self.unobserved_val, system.UNOBSERVED_MAG),
        ):
            if sentinel != standard and math.isfinite(sentinel):
                mags = [
                    f"if({mag} = {double(sentinel)}, {double(standard)}, {mag})"
                    for mag in mags
                ]
        limits = list((system.MAGNITUDE_LIMITS | self.mag_limits).values())
        return Photometry(mags, errors, limits, system.BANDS.index(self.ref_band))

    def redshift(self, schema: StructType) -> str:
        """Return the SQL expression for the redshift label. Raises if the column is missing."""
        return f"double({require_columns(schema, [self.redshift_col], self.group)[0]})"

    def labelled(self, schema: StructType) -> str:
        """Return the SQL predicate that selects rows with a valid training label."""
        return is_labelled(self.redshift(schema), self.zmin, self.zmax)

    def nearest_point(self, schema: StructType) -> str:
        """Return the SQL expression for the grid index nearest to a training row's redshift, rounding half up."""
        points_per_unit = (self.nzbins - 1) / (self.zmax - self.zmin)
        return f"floor({double(points_per_unit)} * ({self.redshift(schema)} - {double(self.zmin)}) + 0.5D)"

    def find_all(self, schema: StructType, names: Sequence[str]) -> dict[str, str]:
        """Return references to the named columns found in the group or at the top level, keyed by their schema names."""
        paths = (
            find_path(schema, name, self.group) or find_path(schema, name)
            for name in names
        )
        return {path[-1]: quoted(*path) for path in paths if path}

    def identity(self, schema: StructType) -> list[str]:
        """Return the key expressions that identify an object: its id column, or its magnitudes if there is none."""
        return list(self.find_all(schema, ID_COLUMNS).values())[:1] or list(
            self.photometry(schema).mags
        )

    def letter(self, name: str) -> str:
        """Resolve a band letter or magnitude column name to its band letter."""
        for names in (system.BANDS, self.mag_columns, system.MAG_COLUMNS):
            if name in names:
                return system.BANDS[names.index(name)]
        raise ValueError(f"{name!r} is neither a band nor one of the magnitude columns")


def validate_settings(settings_type: type, values: Mapping[str, Any]) -> dict[str, Any]:
    """Return the non-null values that match the dataclass's fields. Warns on unknown keys and raises on wrong types."""
    field_types = {
        settings_field.name: settings_field.type
        for settings_field in fields(settings_type)
    }
    if unknown := sorted(set(values) - set(field_types)):
        log.warning("Ignoring unknown parameters: %s", ", ".join(unknown))
    provided = {
        name: value
        for name, value in values.items()
        if name in field_types and value is not None
    }
    return {
        name: _validate_value(name, value, field_types[name])
        for name, value in provided.items()
    }


def _validate_value(name: str, value: Any, expected_type: type) -> Any:
    if get_origin(expected_type) is tuple and isinstance(value, (list, tuple)):
        return tuple(
            _validate_value(name, item, get_args(expected_type)[0]) for item in value
        )
    if (
        expected_type is float
        and isinstance(value, (int, float))
        and not isinstance(value, bool)
    ):
        return float(value)
    allowed_types = (
        get_args(expected_type)
        if isinstance(expected_type, UnionType)
        else [expected_type]
    )
    if type(value) not in allowed_types:
        type_names = " or ".join(
            allowed_type.__name__ for allowed_type in allowed_types
        )
        raise ValueError(
            f"The parameter {name} must be of the type {type_names}, not {value!r}"
        )
    return value
