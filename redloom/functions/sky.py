"""SQL expressions for sky coordinates. All angles are in degrees."""

from redloom.functions.expressions import double, is_finite

# The north Galactic pole in equatorial coordinates, and the Galactic longitude of the celestial pole.
GALACTIC_POLE_RA = 192.85948
GALACTIC_POLE_DEC = 27.12825
CELESTIAL_POLE_GLON = 122.93192

_SIN_POLE_DEC = f"sin(radians({double(GALACTIC_POLE_DEC)}))"
_COS_POLE_DEC = f"cos(radians({double(GALACTIC_POLE_DEC)}))"


def is_valid_position(ra: str, dec: str) -> str:
    """Check that the right ascension is finite and the declination is within [-90, 90]."""
    return f"({is_finite(ra)} AND {dec} IS NOT NULL AND abs({dec}) <= 90)"


def sin_galactic_latitude(ra: str, dec: str) -> str:
    """Return the sine of the Galactic latitude of a valid position."""
    sin_latitude = f"sin(radians({dec})) * {_SIN_POLE_DEC} + cos(radians({dec})) * {_COS_POLE_DEC} * cos({_ra_offset_from_pole(ra)})"
    return f"least(greatest({sin_latitude}, -1D), 1D)"


def galactic_longitude(ra: str, dec: str) -> str:
    """Return the Galactic longitude of a valid position, in [0, 360)."""
    y = f"cos(radians({dec})) * sin({_ra_offset_from_pole(ra)})"
    x = f"sin(radians({dec})) * {_COS_POLE_DEC} - cos(radians({dec})) * {_SIN_POLE_DEC} * cos({_ra_offset_from_pole(ra)})"
    return f"pmod({double(CELESTIAL_POLE_GLON)} - degrees(atan2({y}, {x})), 360D)"


def interleave_bits(even: str, odd: str, n_bits: int) -> str:
    """Return the Morton (Z-order) code of two integers, which supply its even and odd bits respectively."""
    terms = [
        f"shiftleft({even} & {1 << k}, {k}) + shiftleft({odd} & {1 << k}, {k + 1})"
        for k in range(n_bits)
    ]
    return "(" + (" + ".join(terms) or "0") + ")"


def _ra_offset_from_pole(ra: str) -> str:
    return f"radians({ra} - {double(GALACTIC_POLE_RA)})"
