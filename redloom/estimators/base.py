"""Base classes for each algorithm's estimator and model, both of which are Spark ML stages."""

import json
from abc import abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any, ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from redloom.batches import to_matrix, to_struct_array
from redloom.estimators.persistence import Archivable, Archive, State
from redloom.estimators.settings import Settings
from redloom.functions.expressions import with_columns
from redloom.grid import gaussian_densities, trapezoid_weights
from redloom.operators.features import Photometry

Results = dict[str, np.ndarray]
Scorer = Callable[[np.ndarray], Results]

DENSITY_RESULTS = "yvals array<double>, zmode double, z_mean double, peak double"

# Model state is broadcast to every executor, so its size is capped.
MAX_MODEL_BYTES = 2**30


@dataclass(frozen=True)
class ScoringSpec:
    """Everything a task needs to score Arrow batches. ``inputs`` maps input column names to SQL expressions."""

    inputs: dict[str, str]
    result_type: pa.StructType
    scorer: Scorer
    grid: np.ndarray
    chunk_rows: int
    pads_chunks: bool
    matrix_of: Callable[[Sequence[pa.Array]], np.ndarray] = to_matrix

    def chunks(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Results]]:
        """Score the scorable rows in chunks, yielding each chunk's row indices in the batch and its results."""
        scorable, *features = batch.select(list(self.inputs)).columns
        row_indices = np.flatnonzero(scorable.fill_null(False))
        matrix = self.matrix_of(features)
        for start in range(0, len(row_indices), self.chunk_rows):
            chunk = row_indices[start : start + self.chunk_rows]
            results = self.scorer(
                matrix[np.resize(chunk, self.chunk_rows) if self.pads_chunks else chunk]
            )
            if "yvals" in results:
                results = compute_point_estimates(results["yvals"], self.grid) | results
            yield chunk, {
                name: values[: len(chunk)] for name, values in results.items()
            }

    def densities(self, results: Results) -> np.ndarray:
        """Return a chunk's densities on the grid, evaluating them first if the model outputs Gaussian parameters."""
        if "yvals" in results:
            return results["yvals"]
        return gaussian_densities(
            results["gauss_mean"], results["gauss_std"], self.grid
        )

    def columns(self, batch: pa.RecordBatch) -> pa.StructArray:
        """Return the results for the whole batch, with nulls for rows that cannot be scored."""
        is_scored = np.zeros(batch.num_rows, dtype=bool)
        chunks = []
        for row_indices, results in self.chunks(batch):
            is_scored[row_indices] = True
            chunks.append(results)
        if not chunks:
            return pa.nulls(batch.num_rows, self.result_type)
        combined = {
            name: (np.concatenate([results[name] for results in chunks]), is_scored)
            for name in chunks[0]
        }
        return to_struct_array(combined, self.result_type)


class RedshiftModel(Model, Archivable):
    """A trained model. ``transform`` adds its result columns to any batch or streaming DataFrame of photometry.

    Each result depends only on the model and the row's own photometry, so scoring does not require a shuffle.
    Spark computes the features, and only those are passed through Arrow to the NumPy scoring function.
    ``state`` holds the learned parameters. It is sent to every task, so it must not exceed ``MAX_MODEL_BYTES``.
    Data that grows with the training set belongs in ``tables``, which a model can join to its input in ``looked_up``.
    """

    algorithm: ClassVar[str]
    settings_type: ClassVar[type[Settings]] = Settings
    results: str = DENSITY_RESULTS
    point_estimate: str = "zmode"

    # Rows per scorer call, small enough for the arrays to fit in the CPU cache. Shorter chunks are padded because
    # matrix products of the same shape round identically, so identical photometry gives bit-identical results.
    chunk_rows: ClassVar[int] = 192
    pads_chunks: ClassVar[bool] = True

    def __init__(
        self,
        settings: Settings,
        state: State,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        super().__init__()
        if (size := sum(value.nbytes for value in state.values())) > MAX_MODEL_BYTES:
            raise ValueError(
                f"A model may hold at most {MAX_MODEL_BYTES} bytes, not {size}"
            )
        self.settings = settings
        self.state = state
        self.tables = dict(tables or {})

    @abstractmethod
    def features(self, photometry: Photometry) -> list[str]:
        """Return the SQL expressions for the columns of the scorer's feature matrix."""

    @abstractmethod
    def scorer(self) -> Scorer:
        """Return a function from a feature matrix to named results. It runs in tasks and should not capture ``self``.

        ``zmode`` (the first argmax on the grid), ``z_mean`` and ``peak`` are derived from the unit-area ``yvals``.
        """

    def can_score(self, photometry: Photometry) -> str:
        """Return the SQL condition for scorable rows. All other rows are kept, with null results."""
        return f"{photometry.detected_bands()} > 0"

    @property
    def joins_tables(self) -> bool:
        """Whether ``looked_up`` shuffles the rows."""
        return False

    def looked_up(self, objects: DataFrame) -> DataFrame:
        """Enrich the rows with any columns that ``scoring`` needs from the model's tables."""
        return objects

    def file_properties(self) -> dict[str, str]:
        """Return the file metadata that readers need to interpret the results."""
        return {"grid": json.dumps(self.settings.grid.tolist())}

    def scoring(self, schema: StructType) -> ScoringSpec:
        """Bind the model to an input schema, for jobs that consume the results in the task that computes them."""
        photometry = self.settings.photometry(schema)
        inputs = {
            f"_input{k}": expr
            for k, expr in enumerate(
                [self.can_score(photometry), *self.features(photometry)]
            )
        }
        result_type = to_arrow_type(StructType.fromDDL(self.results))
        return ScoringSpec(
            inputs,
            result_type,
            self.scorer(),
            self.settings.grid,
            self.chunk_rows,
            self.pads_chunks,
        )

    def scorable(self, objects: DataFrame) -> DataFrame:
        """Filter to the rows that can be scored, without scoring them."""
        return objects.where(self.can_score(self.settings.photometry(objects.schema)))

    def configured(self, values: Mapping[str, Any], cache: str | None = None) -> Self:
        """Return a copy of this model with overridden settings, such as column names or the grid.

        ``cache`` is a directory where the model may cache tables derived for the new settings.
        """
        return type(self)(self.settings.updated(values), self.state, self.tables)

    def fingerprint(self) -> str:
        """Return a hash of everything that the results depend on."""
        return self.archive().fingerprint()

    def archive(self) -> Archive:
        return Archive(
            {"algorithm": self.algorithm, "settings": asdict(self.settings)},
            self.state,
            self.tables,
        )

    @classmethod
    def from_archive(cls, archive: Archive) -> Self:
        if (algorithm := archive.description.get("algorithm")) != cls.algorithm:
            raise ValueError(
                f"This is a model of the algorithm {algorithm}, not of {cls.algorithm}"
            )
        return cls(
            cls.settings_type().updated(archive.description["settings"]),
            archive.state,
            archive.tables,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spec = self.scoring(dataset.schema)

        def score(*inputs: pa.Array) -> pa.Array:
            return spec.columns(pa.record_batch(list(inputs), names=list(spec.inputs)))

        enriched_df = self.looked_up(dataset)
        result_col = F.arrow_udf(score, self.results)(
            *map(F.expr, spec.inputs.values())
        )
        scored_df = enriched_df.withColumn("_result", result_col).drop(
            *set(enriched_df.columns) - set(dataset.columns)
        )
        return with_columns(
            scored_df,
            **{field.name: f"_result.{field.name}" for field in spec.result_type},
        ).drop("_result")


class RedshiftEstimator(Estimator, Archivable):
    """Base estimator. ``fit`` takes a DataFrame of photometry with known redshifts and returns a model.

    Keyword arguments are the algorithm's settings. Template algorithms also need the spectral ``curves``,
    and cache their computed model fluxes in the ``cache`` directory, if one is given.
    """

    model_type: ClassVar[type[RedshiftModel]]

    def __init__(
        self, curves: DataFrame | None = None, cache: str | None = None, **settings: Any
    ):
        super().__init__()
        self.curves = curves
        self.cache = cache
        self.settings = self.model_type.settings_type().updated(settings)

    def untrained(self) -> RedshiftModel:
        """Return a model that needs no training data, if the algorithm supports it."""
        raise ValueError(
            f"The algorithm {self.model_type.algorithm} cannot be used without a trained model"
        )

    def archive(self) -> Archive:
        description = {
            "trainer": self.model_type.algorithm,
            "settings": asdict(self.settings),
            "cache": self.cache,
        }
        return Archive(
            description, tables={} if self.curves is None else {"curves": self.curves}
        )

    @classmethod
    def from_archive(cls, archive: Archive) -> Self:
        return cls(
            archive.tables.get("curves"),
            archive.description["cache"],
            **archive.description["settings"],
        )


def compute_point_estimates(densities: np.ndarray, grid: np.ndarray) -> Results:
    """Compute ``zmode`` (the first argmax on the grid), ``z_mean`` and ``peak`` for unit-area densities."""
    mode_indices = densities.argmax(axis=1)
    means = densities @ (grid * trapezoid_weights(grid))
    return {
        "zmode": grid[mode_indices],
        "z_mean": means,
        "peak": densities[np.arange(len(densities)), mode_indices],
    }
