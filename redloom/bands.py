"""The six-band photometric system and its constants."""

BANDS = ("u", "g", "r", "i", "z", "y")
REFERENCE_BAND = "i"

# Limiting (faintest detectable) magnitude in each band.
MAGNITUDE_LIMITS = {
    "u": 27.79,
    "g": 29.04,
    "r": 29.06,
    "i": 28.62,
    "z": 27.98,
    "y": 27.05,
}

# Magnitudes of Milky Way extinction in each band, per unit of reddening E(B-V).
EXTINCTION_PER_EBV = {"u": 4.81, "g": 3.64, "r": 2.70, "i": 2.06, "z": 1.58, "y": 1.31}

# The AB magnitude of one nanojansky.
ZERO_POINT = 31.4

# Sentinel magnitudes that catalogs use for non-detections and unobserved bands.
NON_DETECTION_MAG = 99.0
UNOBSERVED_MAG = -99.0

MAG_TEMPLATE = "mag_{band}"
MAG_ERROR_TEMPLATE = "magerr_{band}"
FLUX_TEMPLATE = "{band}_cModelFlux"
FLUX_ERROR_TEMPLATE = "{band}_cModelFluxErr"


def band_columns(template: str) -> list[str]:
    """Expand a template such as ``mag_{band}`` into one column name per band, in band order."""
    if "{band}" not in template:
        raise ValueError(f"The column template {template!r} does not contain {{band}}")
    return [template.replace("{band}", band) for band in BANDS]


MAG_COLUMNS = band_columns(MAG_TEMPLATE)
MAG_ERROR_COLUMNS = band_columns(MAG_ERROR_TEMPLATE)
