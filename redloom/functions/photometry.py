"""SQL expressions for converting between fluxes in nanojansky and AB magnitudes, and for a band's detection state."""

import math

from redloom.bands import NON_DETECTION_MAG, UNOBSERVED_MAG, ZERO_POINT
from redloom.functions.expressions import double, finite_or_null, is_finite

# Relative change in flux per magnitude.
FLUX_PER_MAG = 0.4 * math.log(10)


def flux_to_mag(flux: str) -> str:
    """Convert a flux to a magnitude. Returns null unless the flux is finite and positive."""
    return f"({double(ZERO_POINT)} - 2.5D * log10({finite_or_null(flux)}))"


def flux_error_to_mag_error(flux: str, error: str) -> str:
    """Return the first-order magnitude error, or null if it is not finite. A negative flux gives a negative error."""
    return finite_or_null(
        f"try_divide(double({error}), {finite_or_null(flux)} * {double(FLUX_PER_MAG)})"
    )


def mag_to_flux(mag: str) -> str:
    """Convert a magnitude to a flux."""
    return f"exp({double(FLUX_PER_MAG)} * ({double(ZERO_POINT)} - {mag}))"


def is_detected(mag: str) -> str:
    """Check whether a magnitude is a measurement rather than a missing or sentinel value."""
    return f"({mag} IS NOT NULL AND {mag} > {double(UNOBSERVED_MAG)} AND {mag} < {double(NON_DETECTION_MAG)})"


def is_undetected(mag: str) -> str:
    """Check whether a band was observed without a detection, which still indicates that the object is faint."""
    return f"(NOT {is_finite(mag)} OR {mag} >= {double(NON_DETECTION_MAG)})"


def is_measured(mag: str, error: str) -> str:
    """Check whether a band is detected and has a finite error, so it can be weighted in a fit."""
    return f"({is_detected(mag)} AND {is_finite(error)})"


def mag_or_limit(mag: str, limit: float) -> str:
    """Return the magnitude if the band is detected, otherwise its limiting magnitude."""
    return f"if({is_detected(mag)}, {mag}, {double(limit)})"


def error_or_default(mag: str, error: str, default: float) -> str:
    """Return the error if the band is detected and the error is finite and positive, otherwise the default."""
    return f"if({is_measured(mag, error)} AND {error} > 0, {error}, {double(default)})"


def detection_state(mag: str, error: str) -> str:
    """Classify a band for template fitting as 'detected', 'undetected' or 'unobserved'."""
    return _case_by_detection_state(
        mag, error, "'detected'", "'undetected'", "'unobserved'"
    )


def fit_flux(mag: str, error: str) -> str:
    """Return the observed flux used in template fitting, or 0 for a band without a measurement."""
    return f"if({is_measured(mag, error)}, {mag_to_flux(mag)}, 0D)"


def fit_weight(
    mag: str, error: str, limit: str, error_floor: float, zero_point_error: float
) -> str:
    """Return the inverse variance of ``fit_flux``.

    An undetected band uses the flux at its limiting magnitude as the uncertainty. An unobserved band has zero weight.
    """
    variance = f"(pow(greatest({error}, {double(error_floor)}), 2D) + {double(zero_point_error**2)})"
    measured_weight = (
        f"{_inverse_square_flux(mag)} / ({double(FLUX_PER_MAG**2)} * {variance})"
    )
    return _case_by_detection_state(
        mag, error, measured_weight, _inverse_square_flux(limit), "0D"
    )


def _inverse_square_flux(mag: str) -> str:
    return f"exp({double(2 * FLUX_PER_MAG)} * ({mag} - {double(ZERO_POINT)}))"


def _case_by_detection_state(
    mag: str, error: str, detected: str, undetected: str, unobserved: str
) -> str:
    return (
        f"CASE WHEN {is_measured(mag, error)} THEN {detected} "
        f"WHEN {is_undetected(mag)} THEN {undetected} ELSE {unobserved} END"
    )
