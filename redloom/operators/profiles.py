"""Lightweight profiling of large tables: totals, approximate quantiles and deterministic sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from redloom.bands import BANDS, FLUX_TEMPLATE, band_columns
from redloom.functions.expressions import double, named, quoted, total
from redloom.functions.photometry import flux_to_mag
from redloom.schemas import require_columns


def add_grand_total(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add a column with the sum of ``value`` over all rows. Scans the input twice."""
    return df.withColumn(name, df.selectExpr(total(value)).scalar())


def compute_approx_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    percentiles: Sequence[int],
    rank_error: float,
    count: str,
) -> DataFrame:
    """Return one row per group and ``percentile``, with the exact count and a value that occurs in the group.

    The value's rank error is at most ``rank_error`` times the count. Tasks merge fixed-size sketches.
    """
    agg_exprs = named(
        **{count: f"count({value})"},
        _found=_percentile_approx_expr(value, percentiles, rank_error),
    )
    return _explode_percentiles(
        df.groupBy(*group_cols).agg(*agg_exprs), group_cols, value, percentiles, count
    )


def compute_magnitude_percentiles(
    raw_df: DataFrame,
    percentiles: Sequence[int] = (1, 10, 50, 90, 99),
    rank_error: float = 0.002,
    flux_template: str = FLUX_TEMPLATE,
) -> DataFrame:
    """Compute approximate magnitude percentiles per band in a single pass over a catalog's six flux columns."""
    flux_cols = require_columns(raw_df.schema, band_columns(flux_template))
    mags_df = raw_df.select(
        *named(**{band: flux_to_mag(flux) for band, flux in zip(BANDS, flux_cols)})
    )
    band_structs = ", ".join(
        f"struct('{band}' AS band, count({band}) AS objects, {_percentile_approx_expr(band, percentiles, rank_error)} AS _found)"
        for band in BANDS
    )
    percentiles_df = mags_df.selectExpr(f"array({band_structs}) AS bands").selectExpr(
        "inline(bands)"
    )
    return _explode_percentiles(
        percentiles_df, ["band"], "magnitude", percentiles, "objects"
    )


def uniform_hash_expr(keys: Sequence[str], seed: int) -> str:
    """Return a SQL expression that deterministically hashes the keys and seed to a uniform value in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({int(seed)}L, {', '.join(keys)}), 11) / {double(2**53)})"


def compute_sample_size(
    tolerance: float, num_points: int, failure_probability: float = 1e-9
) -> int:
    """How many random objects give a cumulative distribution within the tolerance at all of its points.

    This is Hoeffding's bound, taken at every point at once. It does not grow with the catalog.
    """
    return math.ceil(
        math.log(2 * num_points / failure_probability) / (2 * tolerance**2)
    )


def sample_by_key(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Deterministically sample approximately ``fraction`` of the rows, regardless of ordering or partitioning."""
    return (
        df
        if fraction >= 1
        else df.filter(
            f"{uniform_hash_expr([quoted(key) for key in keys], seed)} < {double(fraction)}"
        )
    )


def _percentile_approx_expr(
    value: str, percentiles: Sequence[int], rank_error: float
) -> str:
    # Double the requested accuracy to allow for the error introduced by merging sketches.
    quantiles = ", ".join(double(percentile / 100) for percentile in percentiles)
    return (
        f"percentile_approx({value}, array({quantiles}), {math.ceil(2 / rank_error)})"
    )


def _explode_percentiles(
    percentiles_df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    percentiles: Sequence[int],
    count: str,
) -> DataFrame:
    exploded_df = percentiles_df.selectExpr(
        *group_cols, count, f"posexplode(_found) AS (_place, {value})"
    )
    return exploded_df.select(
        *group_cols,
        *named(percentile=f"array({', '.join(map(str, percentiles))})[_place]"),
        count,
        value,
    )
