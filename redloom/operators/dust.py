"""Milky Way dust: look up the reddening E(B-V) at each object's position and correct magnitudes for it.

Real maps have tens of millions of cells, too many to broadcast as one row per cell. Packing cells into
small tiles removes most of the per-row overhead, so the map can be broadcast and the catalog is not shuffled.
A map that is still too large falls back to a shuffle join on the tile key, with hot tiles salted.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame

from redloom.bands import BANDS, EXTINCTION_PER_EBV, MAG_COLUMNS
from redloom.functions.expressions import (
    with_columns,
    with_columns_no_pushdown,
    double,
    named,
    quoted,
)
from redloom.functions.photometry import is_detected
from redloom.operators.joins import fits_broadcast, lookup_join
from redloom.operators.sky import (
    add_galactic_coordinates,
    add_healpix_index,
    add_polar_image_coordinates,
)


class DustMap(ABC):
    """A full-sky dust map packed into tiles. ``open_dust_map`` builds one from its ``kind`` and ``cells``."""

    kind: ClassVar[str]
    cells: DataFrame

    def __init__(self, cells: DataFrame, order: str, n_tiles: int, cells_per_tile: int):
        """Group the ``ebv`` values in ``cells`` into one array per ``_tile``, sorted by ``order``."""
        self._tiles = cells.groupBy("_tile").agg(
            *named(_cells=f"sort_array(collect_list(struct({order}, ebv))).ebv")
        )
        cell_bytes = 4 if dict(cells.dtypes)["ebv"] == "float" else 8
        self._size = {
            "entries": n_tiles,
            "entry_bytes": cells_per_tile * cell_bytes + cells_per_tile // 8,
        }

    @property
    def is_broadcast(self) -> bool:
        """Whether ``attach`` uses a broadcast join, which avoids shuffling the objects."""
        return fits_broadcast(**self._size)

    def attach(
        self, objects: DataFrame, ra: str = "coord_ra", dec: str = "coord_dec"
    ) -> DataFrame:
        """Add ``ebv``, which is null for objects without a valid position."""
        indexed, ebv_expr = self._look_up(add_galactic_coordinates(objects, ra, dec))
        joined = lookup_join(indexed, self._tiles, ["_tile"], **self._size)
        return with_columns_no_pushdown(joined, ebv=ebv_expr).selectExpr(
            *map(quoted, objects.columns), "ebv"
        )

    @abstractmethod
    def _look_up(self, galactic_df: DataFrame) -> tuple[DataFrame, str]:
        """Return the objects with the ``_tile`` join key, and a SQL expression for their reddening from ``_cells``."""


class PolarMap(DustMap):
    """Two square images with columns ``hemisphere, ix, iy, ebv``, sampled by bilinear interpolation.

    Each tile includes the first row and column of its neighbours, so the four nearest cells are always in one tile.
    """

    kind = "polar"
    SIDE = 8

    def __init__(self, cells: DataFrame):
        self.cells, n_cells = cells, cells.count()
        self.size = math.isqrt(n_cells // 2)
        if self.size < 2 or n_cells != 2 * self.size**2:
            raise ValueError(
                f"A polar dust map has two complete square images, which {n_cells} cells cannot be"
            )
        for tile_col, cell_col in (("_column", "ix"), ("_row", "iy")):
            tile_indices = (
                f"array({cell_col} div {self.SIDE}, ({cell_col} - 1) div {self.SIDE})"
            )
            cells = with_columns(
                cells, **{tile_col: f"explode(array_distinct({tile_indices}))"}
            )
        n_tiles = 2 * math.ceil(self.size / self.SIDE) ** 2
        super().__init__(
            with_columns(cells, _tile=self._tile("_column", "_row")),
            "iy, ix",
            n_tiles,
            (self.SIDE + 1) ** 2,
        )

    def _tile(self, column: str, row: str) -> str:
        tiles_per_side = math.ceil(self.size / self.SIDE)
        return f"((hemisphere + 1) div 2 * {tiles_per_side} + {row}) * {tiles_per_side} + {column}"

    def _look_up(self, galactic_df: DataFrame) -> tuple[DataFrame, str]:
        side, max_index = self.SIDE, self.size - 1
        indexed = add_polar_image_coordinates(galactic_df, self.size)
        indexed = with_columns(
            indexed,
            **{
                col: f"if({col} = {max_index}, {max_index - 1}, {col})"
                for col in ("ix", "iy")
            },
        )
        indexed = with_columns(
            indexed, _width=f"int(least({side + 1}, {self.size} - (ix - ix % {side})))"
        )
        indexed = with_columns(
            indexed,
            _tile=self._tile(f"ix div {side}", f"iy div {side}"),
            _corner=f"int(iy % {side} * _width + ix % {side})",
            _dx="x - ix",
            _dy="y - iy",
        )
        lower_row = "((1 - _dx) * _cells[_corner] + _dx * _cells[_corner + 1])"
        upper_row = "((1 - _dx) * _cells[_corner + _width] + _dx * _cells[_corner + _width + 1])"
        return indexed, f"(1 - _dy) * {lower_row} + _dy * {upper_row}"


class PixelMap(DustMap):
    """A nested HEALPix map with columns ``pixel, ebv``. Each object gets the value of the pixel that contains it."""

    kind = "pixels"
    TILE_PIXELS = 64

    def __init__(self, cells: DataFrame):
        self.cells, n_cells = cells, cells.count()
        self.nside = math.isqrt(n_cells // 12)
        if self.nside < 1 or n_cells != 12 * self.nside**2:
            raise ValueError(
                f"A HEALPix dust map has 12 * nside**2 pixels, not {n_cells}"
            )
        n_tiles = math.ceil(n_cells / self.TILE_PIXELS)
        super().__init__(
            with_columns(cells, _tile=f"pixel div {self.TILE_PIXELS}"),
            "pixel",
            n_tiles,
            self.TILE_PIXELS,
        )

    def _look_up(self, galactic_df: DataFrame) -> tuple[DataFrame, str]:
        indexed = with_columns(
            add_healpix_index(galactic_df, self.nside),
            _tile=f"pixel div {self.TILE_PIXELS}",
        )
        return indexed, f"double(_cells[int(pixel % {self.TILE_PIXELS})])"


# The two map types, with aliases for the published maps of each type and a common misspelling.
DUST_MAPS = {
    "polar": PolarMap,
    "sfd": PolarMap,
    "pixels": PixelMap,
    "planck": PixelMap,
    "plank": PixelMap,
}


def open_dust_map(name: str, cells: DataFrame) -> DustMap:
    """Build the dust map type registered under ``name`` from a table of cells."""
    if name not in DUST_MAPS:
        raise ValueError(
            f"Unknown dust map {name!r}; choose from {', '.join(DUST_MAPS)}"
        )
    return DUST_MAPS[name](cells)


def deredden(
    objects: DataFrame,
    mag_columns: Sequence[str] = MAG_COLUMNS,
    may_be_sentinel: str = "true",
) -> DataFrame:
    """Subtract each band's extinction for the row's ``ebv``. A null ``ebv`` gives a null magnitude.

    Sentinel values such as 99 and -99 are left unchanged so that downstream steps still recognise them.
    ``may_be_sentinel`` is a SQL predicate for the rows whose magnitudes can be sentinels.
    """
    corrected = {}
    for band, name in zip(BANDS, mag_columns):
        mag = quoted(name)
        dereddened = f"{mag} - ebv * {double(EXTINCTION_PER_EBV[band])}"
        corrected[name] = (
            f"if(({may_be_sentinel}) AND NOT {is_detected(mag)}, {mag}, {dereddened})"
        )
    return with_columns(objects, **corrected)
