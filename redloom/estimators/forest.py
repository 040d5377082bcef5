"""A random forest on photometry perturbed by its errors (after Carrasco Kind & Brunner 2013).

An object's density is the distribution of the training redshifts in the leaves that it reaches.
Tree growth is limited by ``minleaf``, so forest size scales with the training set. Leaves are therefore stored in a
table that tasks write and read (see ``leaf_table``). A forest whose measured size is small enough is broadcast for
scoring, and a larger one is joined with the objects; both produce bit-identical densities.
"""

from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from redloom.bands import BANDS, MAG_COLUMNS
from redloom.estimators import trees
from redloom.estimators.base import (
    DENSITY_RESULTS,
    RedshiftEstimator,
    RedshiftModel,
    Scorer,
    ScoringSpec,
)
from redloom.estimators.leaf_table import (
    LEAF_DISTRIBUTION_COLUMN,
    InMemoryForest,
    DistributedForest,
    pool_matrix,
)
from redloom.estimators.settings import Settings
from redloom.estimators.training import Block, training_set
from redloom.functions.expressions import all_of, finite_or_null, is_finite
from redloom.grid import cdf_at, gaussian_kernel, trapezoid_weights, normalize_densities
from redloom.operators.features import Photometry
from redloom.schemas import require_columns


@dataclass(frozen=True)
class ForestSettings(Settings):
    """Settings for training ``ntrees`` bootstrap trees on each of ``nrandom`` perturbed copies of the training set."""

    seed: int = 8758
    nrandom: int = 8
    ntrees: int = 5
    # Ordered attributes: bands (by letter or column name) and any other numeric columns. Input tables need no others.
    # Non-detections are imputed with the band's limit. Rows with no finite value in a non-band attribute are excluded.
    use_atts: tuple[str, ...] = BANDS
    # Maps an attribute, or the redshift, to the error column used to perturb it; 'None' disables perturbation.
    # By default, bands use their own errors and everything else is unperturbed.
    err_dict: dict = field(default_factory=dict)
    # Minimum rows per leaf, and the number of attributes tried for each split.
    minleaf: int = 5
    natt: int = 3
    # Width of the density smoothing kernel, in grid steps.
    sigmafactor: float = 3.0
    # An object's confidence is the probability within rmsfactor * (1 + zmode) of its zmode.
    rmsfactor: float = 0.02
    # Also split on colours (differences between the selected bands), which trees cannot derive themselves.
    use_colours: bool = False
    # 0 means unlimited.
    max_depth: int = 0
    max_bins: int = 255
    # Larger forests are scored with joins, and their leaves are never collected to the driver.
    max_broadcast_bytes: int = 256 * 2**20

    def __post_init__(self) -> None:
        super().__post_init__()
        if not self.use_atts:
            raise ValueError("use_atts must name at least one attribute")
        object.__setattr__(
            self, "use_atts", tuple(dict.fromkeys(map(self._attribute, self.use_atts)))
        )
        object.__setattr__(
            self,
            "err_dict",
            {
                self._attribute(name): str(column)
                for name, column in self.err_dict.items()
            },
        )

    @property
    def used_bands(self) -> tuple[str, ...]:
        return tuple(band for band in BANDS if band in self.use_atts)

    @property
    def other_attributes(self) -> list[str]:
        """The non-band attributes."""
        return [name for name in self.use_atts if name not in BANDS]

    @property
    def input_columns(self) -> list[str]:
        return super().input_columns + self.other_attributes

    def photometry(self, schema: StructType, source: str = "the input") -> Photometry:
        columns = require_columns(schema, self.other_attributes, self.group, source)
        other_exprs = {
            name: f"double({column})"
            for name, column in zip(self.other_attributes, columns)
        }
        return replace(super().photometry(schema, source), others=other_exprs)

    def attributes(self, photometry: Photometry) -> dict[str, str]:
        """Return the SQL expression for each attribute."""
        exprs = dict(zip(BANDS, photometry.filled_mags())) | dict(photometry.others)
        return {name: exprs[name] for name in self.use_atts}

    def errors(self, schema: StructType) -> list[str]:
        """Return SQL for the attribute errors, then the redshift error. Non-finite or non-positive errors become 0."""
        names = [*self.use_atts, self.redshift_col]
        defaults = dict(zip(BANDS, self.error_columns))
        errors = dict(zip(BANDS, self.photometry(schema).filled_errors()))
        for name, column in self.err_dict.items():
            if column == "None":
                errors[name] = "0D"
            elif name in names and column != defaults.get(name):
                errors[name] = (
                    f"greatest({finite_or_null(f'double({require_columns(schema, [column], self.group)[0]})')}, 0D)"
                )
        return [errors.get(name, "0D") for name in names]

    def _attribute(self, name: str) -> str:
        return self.letter(name) if name in (*self.mag_columns, *MAG_COLUMNS) else name


class ForestModel(RedshiftModel):
    """A fitted forest. The top of each tree is model state; the rest is in the ``branches`` and ``leaves`` tables."""

    algorithm = "forest"
    settings_type = ForestSettings
    results = f"{DENSITY_RESULTS}, confidence double"

    _fetched: InMemoryForest | None = None

    @property
    def leaves(self) -> DataFrame:
        """One row per ``tree`` and ``leaf`` (see ``leaf_table``). Any colours are ordered after the attributes."""
        return self.tables["leaves"]

    @property
    def joins_tables(self) -> bool:
        return bool(self.state["table_bytes"] > self.settings.max_broadcast_bytes)

    def can_score(self, photometry: Photometry) -> str:
        return (
            all_of(map(is_finite, photometry.others.values()))
            if photometry.others
            else super().can_score(photometry)
        )

    def features(self, photometry: Photometry) -> list[str]:
        trained_names = self.state["attributes"].tolist()
        exprs = self.settings.attributes(photometry)
        if set(trained_names) != set(exprs):
            raise ValueError(
                f"The model was trained on the attributes {', '.join(trained_names)}, and use_atts names others"
            )
        return _append_colours(
            [exprs[name] for name in trained_names], self.state["colours"]
        )

    def looked_up(self, objects: DataFrame) -> DataFrame:
        if not self.joins_tables:
            return objects
        if objects.isStreaming:
            raise ValueError(
                "A forest beyond max_broadcast_bytes needs joins; on a stream use estimate_arrivals"
            )
        features = self.features(self.settings.photometry(objects.schema))
        return self._leaf_table().with_pools(objects, list(map(F.expr, features)))

    def scoring(self, schema: StructType) -> ScoringSpec:
        spec = super().scoring(schema)
        if not self.joins_tables:
            return spec
        inputs = {
            "_input0": spec.inputs["_input0"],
            "_input1": LEAF_DISTRIBUTION_COLUMN,
        }
        return replace(
            spec, inputs=inputs, matrix_of=partial(pool_matrix, len(self.state["grid"]))
        )

    def scorer(self) -> Scorer:
        grid = self.settings.grid
        trained_grid = self.state["grid"]
        rmsfactor = self.settings.rmsfactor
        sigma = max(
            self.settings.sigmafactor * (trained_grid[1] - trained_grid[0]),
            (grid[1] - grid[0]) / 2,
        )
        kernel = gaussian_kernel(trained_grid, grid, sigma)
        weights = trapezoid_weights(grid)
        if not (self.joins_tables or self._fetched):
            self._fetched = self._leaf_table().fetch()
        get_leaf_distributions = (
            np.asarray if self.joins_tables else self._fetched.pools
        )

        def score(features: np.ndarray) -> dict[str, np.ndarray]:
            densities = normalize_densities(
                get_leaf_distributions(features) @ kernel, weights
            )
            zmode = grid[densities.argmax(axis=1)]
            cdf_low, cdf_high = cdf_at(
                densities, grid, zmode + np.outer([-rmsfactor, rmsfactor], 1 + zmode)
            )
            return {"yvals": densities, "confidence": cdf_high - cdf_low}

        return score

    def _leaf_table(self) -> DistributedForest:
        edges, top_trees, n_trees, grid = (
            self.state[name] for name in ("edges", "trunks", "n_trees", "grid")
        )
        return DistributedForest(
            edges, top_trees, int(n_trees), len(grid), **self.tables
        )


class ForestEstimator(RedshiftEstimator):
    """Fits a ``ForestModel``, growing all trees in parallel."""

    model_type = ForestModel

    def _fit(self, dataset: DataFrame) -> ForestModel:
        settings, schema = self.settings, dataset.schema
        photometry = settings.photometry(schema)
        names = settings.use_atts
        seed = settings.seed
        n_copies = settings.nrandom
        trees_per_copy = settings.ntrees
        colour_pairs = (
            list(pairwise(map(names.index, settings.used_bands)))
            if settings.use_colours
            else []
        )
        colour_pairs = np.array(colour_pairs, int).reshape(-1, 2)

        def perturb_and_bootstrap(block: Block) -> Block:
            rng = np.random.default_rng([seed, block["number"]])
            measured = np.column_stack(
                [block["features"][:, : len(names)], block["redshift"]]
            )
            bins, redshifts = [], []
            for _ in range(n_copies):
                values, redshift = np.hsplit(
                    rng.normal(measured, block["errors"]), [-1]
                )
                colours = values[:, colour_pairs[:, 0]] - values[:, colour_pairs[:, 1]]
                bins.append(trees.to_bins(np.hstack([values, colours]), edges))
                redshifts.append(redshift.copy())
            bootstrap_weights = rng.poisson(
                block["weight"], (n_copies * trees_per_copy, len(block["weight"]))
            )
            return {
                "bins": bins,
                "redshifts": redshifts,
                "draws": bootstrap_weights.astype(np.float32),
            }

        def get_tree_rows(block: Block, tree_id: int) -> tuple:
            return (
                block["bins"][tree_id // trees_per_copy],
                block["draws"][tree_id],
                block["redshifts"][tree_id // trees_per_copy],
            )

        with training_set(
            dataset.filter(
                all_of(
                    [
                        settings.labelled(schema),
                        *map(is_finite, photometry.others.values()),
                    ]
                )
            ),
            features=_append_colours(
                list(settings.attributes(photometry).values()), colour_pairs
            ),
            errors=settings.errors(schema),
            redshift=settings.redshift(schema),
        ) as training:
            edges = trees.quantile_edges(training, settings.max_bins)
            training.extend(perturb_and_bootstrap)
            growth_options = trees.GrowthOptions(
                len(edges), settings.natt, settings.minleaf, settings.max_depth
            )
            seeds = np.random.default_rng(seed).integers(
                2**63, size=n_copies * trees_per_copy
            )
            top_trees = trees.grow_top_trees(
                training, get_tree_rows, seeds, growth_options
            )
            forest = DistributedForest.grow(training, top_trees, edges, settings.grid)
        state = {
            "attributes": names,
            "colours": colour_pairs,
            "edges": edges,
            "trunks": top_trees.nodes,
            "grid": settings.grid,
        }
        state |= dict(
            zip(("table_bytes", "table_stamp"), forest.measure()), n_trees=len(seeds)
        )
        arrays = {name: np.asarray(value) for name, value in state.items()}
        return ForestModel(
            settings, arrays, {"branches": forest.branches, "leaves": forest.leaves}
        )


def _append_colours(attributes: list[str], colour_pairs: np.ndarray) -> list[str]:
    return attributes + [
        f"({attributes[blue]} - {attributes[red]})" for blue, red in colour_pairs
    ]
