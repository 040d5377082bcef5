"""A complete example of a custom estimator: a redshift histogram per magnitude bin.

It is not registered by default. Call ``register(HistogramEstimator)`` to make it available to every job by name.
"""

import numpy as np
from pyspark.sql import DataFrame

from redloom.bands import NON_DETECTION_MAG, UNOBSERVED_MAG
from redloom.estimators.base import RedshiftEstimator, RedshiftModel, Scorer
from redloom.functions.expressions import named
from redloom.functions.photometry import is_detected
from redloom.grid import trapezoid_weights, normalize_densities
from redloom.operators.features import Photometry
from redloom.operators.joins import collect_bounded

BINS_PER_MAG = 2
FIRST_MAG_BIN = int(UNOBSERVED_MAG * BINS_PER_MAG)
# The bins cover all detected magnitudes, plus a final bin for objects with no detected magnitude.
N_MAG_BINS = int((NON_DETECTION_MAG - UNOBSERVED_MAG) * BINS_PER_MAG) + 1


def _cell(photometry: Photometry) -> str:
    mag = photometry.mags[photometry.reference]
    return f"if({is_detected(mag)}, floor({BINS_PER_MAG} * {mag}) - ({FIRST_MAG_BIN}), {N_MAG_BINS - 1})"


class HistogramModel(RedshiftModel):
    """Training counts by magnitude bin and grid point. Empty bins and non-detections fall back to the overall counts."""

    algorithm = "brightness_histogram"

    def can_score(self, photometry: Photometry) -> str:
        return str(bool(self.state["counts"].any()))

    def features(self, photometry: Photometry) -> list[str]:
        return [_cell(photometry)]

    def scorer(self) -> Scorer:
        counts = self.state["counts"]
        weights = trapezoid_weights(self.settings.grid)
        use_bin_counts = counts.any(axis=1) & (np.arange(N_MAG_BINS) < N_MAG_BINS - 1)
        densities = normalize_densities(
            np.where(use_bin_counts[:, None], counts, counts.sum(axis=0)), weights
        )
        return lambda mag_bins: {"yvals": densities[mag_bins[:, 0].astype(int)]}


class HistogramEstimator(RedshiftEstimator):
    """Fits a ``HistogramModel`` with a single aggregation."""

    model_type = HistogramModel

    def _fit(self, dataset: DataFrame) -> HistogramModel:
        settings, schema = self.settings, dataset.schema
        group_keys = named(
            cell=_cell(settings.photometry(schema)),
            point=settings.nearest_point(schema),
        )
        counts_df = (
            dataset.filter(settings.labelled(schema)).groupBy(*group_keys).count()
        )
        counts = np.zeros((N_MAG_BINS, settings.nzbins))
        mag_bin, grid_index, count = (
            column.to_numpy()
            for column in collect_bounded(counts_df, counts.size, "counts").columns
        )
        counts[mag_bin, grid_index] = count
        return HistogramModel(settings, {"counts": counts})
