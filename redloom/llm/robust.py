"""Minimum covariance determinant (MCD) estimates of centre and scatter, for nested groups of any number and size.

The estimate is fitted to the most concentrated fraction of a group's vectors, which makes it robust to outliers.
It is computed with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): select the vectors nearest
under the current estimate, and refit on them. Of several initializations, the one with the lowest determinant is kept.

Groups are nested, such as sources within a language. In addition to its own rows, each group has a prior of a few
pseudo-observations that follow its parent's estimate and are always selected. A tiny group therefore shrinks to its
parent's estimate and a large group keeps its own, with a smooth transition in between.

Each step is one partial aggregation over all rows that sums their moments by group and by narrow distance bin
(*shell*). Each group is reduced to at most a few hundred rows, and its vectors are never sorted or collected. A floor
is added to every variance (Boudt et al. 2020), since a coordinate may be constant across most rows.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redloom.batches import to_column
from redloom.llm.texts import sizes_to_offsets, segment_sums
from redloom.operators.joins import lookup_join
from redloom.session import Materializer, interim_tables, stored

log = logging.getLogger(__name__)

# Convergence threshold: iteration stops when no log determinant changes by more than this.
TOLERANCE = 0.02

# The final reweighting step refits on all vectors within this coverage of a normal distribution, for statistical efficiency.
REWEIGHTING_COVERAGE = 0.975

_SHELLS_PER_DOUBLING = 16
_IQR_PER_SIGMA = 1.349
_N_STARTS = 3
_RUN_KEY = ["group", "parent", "start"]
_FIT_COLUMNS = ["centre", "scatter", "precision", "log_determinant"]
_ESTIMATES_SCHEMA = (
    "group bigint, parent bigint, start int, rows bigint, centre array<double>, scatter array<double>, "
    "precision array<double>, log_determinant double, change double"
)


def fit_mcd(
    vectors: DataFrame,
    floors: Sequence[float],
    support_fraction: float = 0.75,
    prior_rows: float = 12,
    max_steps: int = 30,
    store: Materializer = stored,
) -> DataFrame:
    """Return ``rows``, ``centre`` and the flattened ``precision`` matrix per ``group``, given ``vector`` and ``groups``.

    ``groups`` lists the ids of all groups a row belongs to, outermost first. ``floors`` gives the minimum standard
    deviation of each coordinate. ``support_fraction`` is the fraction of a group, including its ``prior_rows``
    pseudo-observations, assumed to be inliers. Vectors at the same distance get equal, possibly fractional, weights.
    Logs a warning if the estimates do not converge within ``max_steps``.
    """
    dimensions = len(floors)
    members = vectors.selectExpr(
        "vector", "groups", "posexplode(groups) AS (level, group)"
    )
    members = members.selectExpr("vector", "group", "get(groups, level - 1) AS parent")
    with interim_tables(vectors.sparkSession) as store_interim:
        summaries = store_interim(_summaries(members, floors), "mcd-summaries")
        n_groups = summaries.count()

        def join_parent_values(rows: DataFrame, values: DataFrame) -> DataFrame:
            return _join_estimates(
                rows,
                values.withColumnRenamed("group", "parent"),
                "parent",
                n_groups,
                dimensions,
            )

        def run_step(estimates: DataFrame, coverage: float | None = None) -> DataFrame:
            joined = _join_estimates(
                members.drop("parent"),
                estimates,
                "group",
                _N_STARTS * n_groups,
                dimensions,
            )
            runs = join_parent_values(
                _aggregate_shell_moments(joined, dimensions),
                _best(estimates).select("group", "centre", "scatter"),
            )
            c_step = _ConcentrationStep(
                np.array(floors), support_fraction, prior_rows, coverage
            )
            return store_interim(
                runs.mapInArrow(c_step.estimates, _ESTIMATES_SCHEMA), "mcd-step"
            )

        initial_fits = join_parent_values(
            summaries, summaries.selectExpr("group", "by_quartiles AS inherited")
        )
        fits_expr = "array_compact(array(inherited, by_quartiles, by_moments))"
        estimates = initial_fits.selectExpr(
            "*", f"posexplode({fits_expr}) AS (start, fit)"
        ).select(*_RUN_KEY, "fit.*")
        for _ in range(max_steps):
            estimates = run_step(estimates)
            if estimates.filter(F.col("change") > TOLERANCE).isEmpty():
                break
        else:
            log.warning(
                "The robust estimates were still changing after %d steps", max_steps
            )
        return store(
            run_step(_best(estimates), REWEIGHTING_COVERAGE).select(
                "group", "rows", "centre", "precision"
            ),
            "mcd",
        )


def with_mahalanobis_distance(
    rows: DataFrame, estimates: DataFrame, dimensions: int
) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of ``vector`` in its ``group``, if the group has an estimate."""
    joined = _join_estimates(rows, estimates, "group", estimates.count(), dimensions)
    return joined.select(
        *rows.columns, _squared_mahalanobis(dimensions).alias("distance")
    )


def chi_square_cdf(x: float, freedom: int) -> float:
    """The share of a chi-square distribution that lies below a limit."""
    half_x, shape = x / 2, freedom / 2
    terms = (
        math.exp((shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1))
        for n in range(400)
    )
    return math.fsum(terms)


def chi_square_limit(share: float, freedom: int) -> float:
    """The limit below which that share of a chi-square distribution lies."""
    low, high = 0.0, 300.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, freedom) < share else (low, middle)
        )
    return high


def _join_estimates(
    rows: DataFrame,
    estimates: DataFrame,
    join_key: str,
    n_estimates: int,
    dimensions: int,
) -> DataFrame:
    return lookup_join(
        rows,
        estimates,
        [join_key],
        entries=n_estimates,
        entry_bytes=16 * (dimensions + 1) ** 2,
    )


def _squared_mahalanobis(dimensions: int) -> Column:
    deviations = [f"(vector[{i}] - centre[{i}])" for i in range(dimensions)]
    terms = [
        f"{2 - (i == j)} * precision[{i * dimensions + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in zip(*np.triu_indices(dimensions))
    ]
    return F.expr(" + ".join(terms))


def _summaries(members: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Compute two initial fits with diagonal covariance for each group: ``by_quartiles`` and ``by_moments``."""

    def build_fit_expr(centres: list[str], variances: list[str]) -> str:
        floored = [
            f"({variance} + {floor**2}D)" for variance, floor in zip(variances, floors)
        ]
        scatter, precision = (
            ", ".join(
                template.format(variance) if i == j else "0D"
                for i, variance in enumerate(floored)
                for j in range(len(floors))
            )
            for template in ("{}", "1 / {}")
        )
        values = [
            f"array({', '.join(centres)})",
            f"array({scatter})",
            f"array({precision})",
            "double('inf')",
        ]
        return f"struct({', '.join(f'{value} AS {name}' for name, value in zip(_FIT_COLUMNS, values))})"

    # Round to a grid finer than the floor, so that exact quartiles need only a small table of counts.
    quantized = [
        f"rint(vector[{i}] * {8 / floor}D) * {floor / 8}D"
        for i, floor in enumerate(floors)
    ]
    quartiles = [f"percentile({value}, array(0.25, 0.5, 0.75))" for value in quantized]
    iqr_variances = [f"pow(({q}[2] - {q}[0]) / {_IQR_PER_SIGMA}, 2)" for q in quartiles]
    moments = (
        [f"{moment}(vector[{i}])" for i in range(len(floors))]
        for moment in ("avg", "var_pop")
    )
    fit_exprs = (
        f"{build_fit_expr([f'{q}[1]' for q in quartiles], iqr_variances)} AS by_quartiles",
        f"{build_fit_expr(*moments)} AS by_moments",
    )
    return members.groupBy("group", "parent").agg(*map(F.expr, fit_exprs))


def _best(estimates: DataFrame) -> DataFrame:
    best_fit = F.min_by(
        F.struct("start", *_FIT_COLUMNS), F.struct("log_determinant", "start")
    )
    return (
        estimates.groupBy("group", "parent")
        .agg(best_fit.alias("least"))
        .select("group", "parent", "least.*")
    )


def _aggregate_shell_moments(rows: DataFrame, dimensions: int) -> DataFrame:
    """Return the ``shells`` per group and start, each with its count, sums and cross-products as an upper triangle."""
    augmented = ["1D", *(f"vector[{i}]" for i in range(dimensions))]
    moments = ", ".join(
        f"sum({augmented[i]} * {augmented[j]})"
        for i, j in zip(*np.triu_indices(dimensions + 1))
    )
    shell = F.floor(
        _SHELLS_PER_DOUBLING * F.log2(1 + _squared_mahalanobis(dimensions))
    ).alias("shell")
    shells = rows.groupBy(*_RUN_KEY, "log_determinant", shell).agg(
        F.expr(f"array({moments}) AS moments")
    )
    return shells.groupBy(*_RUN_KEY, "log_determinant").agg(
        F.expr("sort_array(collect_list((shell, moments))) AS shells")
    )


@dataclass(frozen=True)
class _ConcentrationStep:
    """Refits each group on its nearest ``support`` fraction or, if ``coverage`` is set, on all rows within that quantile.

    ``imagined_rows`` is the number of pseudo-observations in the prior taken from the parent group.
    """

    floors: np.ndarray
    support: float
    imagined_rows: float
    coverage: float | None

    def estimates(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield updated estimates from rows holding a group's shells and its parent's ``centre`` and ``scatter``, if any."""
        fraction = self.coverage or self.support
        dimensions = len(self.floors)
        cutoff = chi_square_limit(fraction, dimensions)
        # Truncating a normal distribution shrinks its scatter by a known factor, which this corrects for.
        consistency_factor = fraction / chi_square_cdf(cutoff, dimensions + 2)
        for runs in batches:
            has_parent = np.asarray(runs["centre"].is_valid())
            prior_centre = np.zeros((len(runs), dimensions))
            prior_scatter = np.zeros((len(runs), dimensions, dimensions))
            prior_centre[has_parent] = (
                runs["centre"].flatten().to_numpy().reshape(-1, dimensions)
            )
            prior_scatter[has_parent] = (
                runs["scatter"].flatten().to_numpy().reshape(-1, dimensions, dimensions)
            )
            n_rows, sums = self._chosen_sums(
                runs["shells"], has_parent * self.imagined_rows, cutoff
            )

            means = sums / np.maximum(sums[:, :1, :1], 1e-300)
            sample_scatter = consistency_factor * (
                means[:, 1:, 1:] - _outer_products(means[:, 0, 1:])
            ) + np.diag(self.floors**2)
            weight = sums[:, :1, :1] / (
                sums[:, :1, :1] + self.imagined_rows * has_parent[:, None, None]
            )
            shift = means[:, 0, 1:] - prior_centre
            scatter = weight * sample_scatter + (1 - weight) * (
                prior_scatter + weight * _outer_products(shift)
            )
            log_determinant = np.linalg.slogdet(scatter)[1]
            matrices = [
                to_column(matrix.reshape(len(runs), -1))
                for matrix in (scatter, np.linalg.inv(scatter))
            ]
            fit = [
                to_column(prior_centre + weight[:, 0] * shift),
                *matrices,
                log_determinant,
            ]
            change = np.abs(log_determinant - runs["log_determinant"].to_numpy())
            yield pa.record_batch(
                [*runs.select(_RUN_KEY).columns, n_rows, *fit, change],
                [*_RUN_KEY, "rows", *_FIT_COLUMNS, "change"],
            )

    def _chosen_sums(
        self, shells: pa.Array, prior_rows: np.ndarray, cutoff: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's total row count and the moment matrix of its selected rows."""
        group_indices = pc.list_parent_indices(shells).to_numpy()
        offsets = sizes_to_offsets(shells.value_lengths().to_numpy())
        shell_ids, moments = shells.flatten().flatten()
        moments = moments.flatten().to_numpy().reshape(len(group_indices), -1)
        cumulative_counts = np.concatenate([[0], np.cumsum(moments[:, 0])])
        n_rows = np.diff(cumulative_counts[offsets])
        support_ends = (
            cumulative_counts[offsets[:-1]]
            + self.support * (n_rows + prior_rows)
            - prior_rows
        )
        weights = np.clip(
            (support_ends[group_indices] - cumulative_counts[:-1]) / moments[:, 0], 0, 1
        )
        if self.coverage:
            inlier_weights = np.clip(
                _SHELLS_PER_DOUBLING * math.log2(1 + cutoff) - shell_ids.to_numpy(),
                0,
                1,
            )
            weights = np.where(
                (segment_sums(inlier_weights, offsets) + prior_rows > 0)[group_indices],
                inlier_weights,
                weights,
            )
        row_idx, col_idx = np.triu_indices(len(self.floors) + 1)
        sums = np.zeros((len(shells), len(self.floors) + 1, len(self.floors) + 1))
        sums[:, row_idx, col_idx] = sums[:, col_idx, row_idx] = segment_sums(
            weights[:, None] * moments, offsets
        )
        return n_rows.astype(np.int64), sums


def _outer_products(vectors: np.ndarray) -> np.ndarray:
    return vectors[:, :, None] * vectors[:, None, :]
