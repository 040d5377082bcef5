"""Convert object positions to Galactic coordinates and sky map pixel indices."""

from pyspark.sql import DataFrame

from redloom.functions.expressions import (
    clamp,
    with_columns,
    with_columns_no_pushdown,
    double,
    quoted,
)
from redloom.functions.sky import (
    galactic_longitude,
    interleave_bits,
    is_valid_position,
    sin_galactic_latitude,
)


def add_galactic_coordinates(
    df: DataFrame, ra: str = "coord_ra", dec: str = "coord_dec"
) -> DataFrame:
    """Add ``glon``, ``glat`` and ``sin_glat``. These and all columns derived from them are null for invalid positions."""
    ra, dec = f"double({quoted(ra)})", f"double({quoted(dec)})"
    coordinate_exprs = {
        "glon": galactic_longitude(ra, dec),
        "sin_glat": sin_galactic_latitude(ra, dec),
    }
    validated_exprs = {
        name: f"if({is_valid_position(ra, dec)}, {expr}, NULL)"
        for name, expr in coordinate_exprs.items()
    }
    return with_columns(
        with_columns_no_pushdown(df, **validated_exprs), glat="degrees(asin(sin_glat))"
    )


def add_polar_image_coordinates(df: DataFrame, size: int) -> DataFrame:
    """Add pixel coordinates on two square equal-area images, ``size`` pixels wide, centered on the Galactic poles.

    ``hemisphere`` is 1 in the north and -1 in the south, (``x``, ``y``) is the exact position,
    and (``ix``, ``iy``) is that position rounded down to pixel indices.
    """
    center = double((size - 1) / 2)
    max_index = double(size - 1)
    projected_df = with_columns(
        df, hemisphere="CASE WHEN sin_glat >= 0 THEN 1L WHEN sin_glat < 0 THEN -1L END"
    )
    projected_df = with_columns(
        projected_df, _radius=f"{double(size / 2)} * sqrt(1 - abs(sin_glat))"
    )
    projected_df = with_columns(
        projected_df,
        x=f"{center} + _radius * cos(radians(glon))",
        y=f"{center} - hemisphere * _radius * sin(radians(glon))",
    )
    projected_df = with_columns(
        projected_df, x=clamp("x", "0D", max_index), y=clamp("y", "0D", max_index)
    )
    return with_columns(projected_df, ix="floor(x)", iy="floor(y)").drop("_radius")


def add_healpix_index(df: DataFrame, nside: int) -> DataFrame:
    """Add ``pixel``, the nested HEALPix index of the Galactic position (Gorski et al. 2005).

    The sphere is projected onto the HEALPix plane, where the twelve base pixels are diamonds.
    Rotating by 45 degrees aligns them with a square grid in which each pixel is one cell.
    """
    bits = nside.bit_length() - 1
    if nside < 1 or nside != 1 << bits:
        raise ValueError(f"nside must be a power of two, not {nside}")
    # _turn is the longitude in units of 90 degrees. In the polar caps, each quadrant narrows to _width towards the pole.
    projected_df = with_columns(df, _turn="glon / 90")
    projected_df = with_columns(
        projected_df,
        _quarter="least(floor(_turn), 3)",
        _width="if(abs(sin_glat) > 2D / 3, sqrt(3 * (1 - abs(sin_glat))), NULL)",
    )
    max_index = nside - 1
    west_offset = f"least(floor({nside} * _width * (_turn - _quarter)), {max_index})"
    east_offset = (
        f"least(floor({nside} * _width * (_quarter + 1 - _turn)), {max_index})"
    )
    projected_df = with_columns(
        projected_df,
        _up=f"CASE WHEN _width IS NULL THEN floor({nside} * (0.5D + _turn + 0.75D * sin_glat)) "
        f"WHEN sin_glat > 0 THEN {nside} * (_quarter + 2) - 1 - {east_offset} ELSE {nside} * _quarter + {west_offset} END",
        _down=f"CASE WHEN _width IS NULL THEN floor({nside} * (0.5D + _turn - 0.75D * sin_glat)) "
        f"WHEN sin_glat > 0 THEN {nside} * _quarter + {west_offset} ELSE {nside} * (_quarter + 2) - 1 - {east_offset} END",
    )
    base_up = f"shiftright(_up, {bits})"
    base_down = f"shiftright(_down, {bits})"
    base_pixel = f"(least({base_up}, {base_down}) % 4 + 4 * (1 + bigint(sign({base_down} - {base_up}))))"
    projected_df = with_columns(
        projected_df,
        pixel=f"{base_pixel} * {nside * nside}L + {interleave_bits('_up', '~_down', bits)}",
    )
    return projected_df.drop("_turn", "_quarter", "_width", "_up", "_down")
