"""Build estimator input features from a catalog's photometry."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame

from redloom.bands import (
    BANDS,
    MAG_ERROR_COLUMNS,
    MAGNITUDE_LIMITS,
    MAG_COLUMNS,
    REFERENCE_BAND,
)
from redloom.functions import photometry
from redloom.functions.expressions import with_columns, double, named
from redloom.operators.profiles import uniform_hash_expr

COLOURS = [f"colour_{blue}{red}" for blue, red in pairwise(BANDS)]
COLOUR_ERRORS = [f"colourerr_{blue}{red}" for blue, red in pairwise(BANDS)]

# Imputed for a band that has no valid error.
DEFAULT_ERROR = 0.1
# For template fits: the minimum error, and each band's calibration uncertainty.
ERROR_FLOOR = 0.005
ZERO_POINT_ERROR = 0.01


@dataclass(frozen=True)
class Photometry:
    """SQL expressions for a table's six magnitudes and errors, and the features derived from them."""

    mags: Sequence[str] = tuple(MAG_COLUMNS)
    errors: Sequence[str] = tuple(MAG_ERROR_COLUMNS)
    limits: Sequence[float] = tuple(MAGNITUDE_LIMITS.values())
    reference: int = BANDS.index(REFERENCE_BAND)
    # Extra columns that an algorithm is configured to use, keyed by name.
    others: Mapping[str, str] = field(default_factory=dict)

    def detected_bands(self) -> str:
        """Return an expression for the number of detected bands."""
        return (
            "("
            + " + ".join(f"int({photometry.is_detected(mag)})" for mag in self.mags)
            + ")"
        )

    def measured_bands(self) -> str:
        """Return an expression for the number of detected bands that have a finite error."""
        return (
            "("
            + " + ".join(
                f"int({predicate})"
                for predicate in map(photometry.is_measured, self.mags, self.errors)
            )
            + ")"
        )

    def filled_mags(self) -> list[str]:
        """Return the magnitudes, imputing the band's limit for non-detections."""
        return list(map(photometry.mag_or_limit, self.mags, self.limits))

    def reference_mag(self) -> str:
        """Return the imputed magnitude of the reference band."""
        return self.filled_mags()[self.reference]

    def filled_errors(
        self, defaults: Sequence[float] = (DEFAULT_ERROR,) * len(BANDS)
    ) -> list[str]:
        """Return the errors, imputing a default for missing or non-positive errors and for non-detections."""
        return list(map(photometry.error_or_default, self.mags, self.errors, defaults))

    def colours(self) -> list[str]:
        """Return the differences between the imputed magnitudes of adjacent bands."""
        return [f"({blue} - {red})" for blue, red in pairwise(self.filled_mags())]

    def fit_fluxes(self) -> list[str]:
        """Return the observed fluxes used for template fitting."""
        return list(map(photometry.fit_flux, self.mags, self.errors))

    def fit_weights(
        self,
        error_floor: float = ERROR_FLOOR,
        zero_point_errors: Sequence[float] = (ZERO_POINT_ERROR,) * len(BANDS),
    ) -> list[str]:
        """Return the inverse-variance weights for ``fit_fluxes``."""
        return [
            photometry.fit_weight(
                mag, error, double(limit), error_floor, zero_point_error
            )
            for mag, error, limit, zero_point_error in zip(
                self.mags, self.errors, self.limits, zero_point_errors
            )
        ]


def build_ml_features(
    objects: DataFrame, keep_columns: Sequence[str], phot: Photometry = Photometry()
) -> DataFrame:
    """Select the imputed magnitudes, errors and colours used by the ML estimators, plus ``n_detected``."""
    feature_exprs = [*phot.filled_mags(), *phot.filled_errors(), *phot.colours()]
    features = dict(zip([*MAG_COLUMNS, *MAG_ERROR_COLUMNS, *COLOURS], feature_exprs))
    return objects.select(
        *keep_columns, *named(n_detected=phot.detected_bands(), **features)
    )


def with_colours(objects: DataFrame, phot: Photometry = Photometry()) -> DataFrame:
    """Add the five ``COLOURS`` and their ``COLOUR_ERRORS``, each the two band errors added in quadrature."""
    errors = [f"hypot({blue}, {red})" for blue, red in pairwise(phot.filled_errors())]
    return with_columns(
        objects, **dict(zip([*COLOURS, *COLOUR_ERRORS], [*phot.colours(), *errors]))
    )


def compute_band_fluxes(
    objects: DataFrame, keep_columns: Sequence[str], phot: Photometry = Photometry()
) -> DataFrame:
    """Unpivot each object into six rows of template estimator inputs: ``band``, ``state``, ``flux`` and ``weight``."""
    bands = zip(BANDS, phot.mags, phot.errors, phot.limits)
    stack_args = ", ".join(
        f"'{band}', {mag}, {error}, {double(limit)}"
        for band, mag, error, limit in bands
    )
    unpivoted = objects.selectExpr(
        *keep_columns,
        f"stack({len(BANDS)}, {stack_args}) AS (band, mag, error, mag_limit)",
    )
    fit_columns = named(
        state=photometry.detection_state("mag", "error"),
        flux=photometry.fit_flux("mag", "error"),
        weight=photometry.fit_weight(
            "mag", "error", "mag_limit", ERROR_FLOOR, ZERO_POINT_ERROR
        ),
    )
    return unpivoted.select(*keep_columns, "band", *fit_columns)


def is_labelled(
    redshift: str = "redshift", zmin: float = 0.0, zmax: float = 3.0
) -> str:
    """Return a SQL predicate that the redshift is known and within the grid range."""
    return f"({redshift} >= {double(zmin)} AND {redshift} <= {double(zmax)})"


def is_training(keys: Sequence[str], fraction: float, seed: int) -> str:
    """Return a hash-based SQL predicate that assigns about ``fraction`` of all keys to the training set."""
    return f"({uniform_hash_expr(keys, seed)} < {double(fraction)})"


def with_train_validation_split(
    sample: DataFrame, key: str = "objectid", fraction: float = 0.75, seed: int = 1138
) -> DataFrame:
    """Add ``subset``, either 'train' or 'validation'. All measurements of an object go to the same subset."""
    return with_columns(
        sample,
        subset=f"if({is_training([key], fraction, seed)}, 'train', 'validation')",
    )
