"""Registry of estimators by algorithm name."""

from pyspark.sql import SparkSession

from redloom.estimators.base import RedshiftEstimator, RedshiftModel
from redloom.estimators.basis_density import BasisEstimator
from redloom.estimators.forest import ForestEstimator
from redloom.estimators.gaussian_process import GaussianProcessEstimator
from redloom.estimators.libraries import LibraryEstimator
from redloom.estimators.persistence import Archive
from redloom.estimators.template_fit import TemplateEstimator

DEFAULT_ALGORITHM = "basis"

# Each built-in algorithm has an alias: the common name of the published method it is based on.
_ALGORITHMS: dict[str, type[RedshiftEstimator]] = {
    "basis": BasisEstimator,
    "fzboost": BasisEstimator,
    "template": TemplateEstimator,
    "bpz": TemplateEstimator,
    "forest": ForestEstimator,
    "tpz": ForestEstimator,
    "gaussian": GaussianProcessEstimator,
    "gpz": GaussianProcessEstimator,
    "libraries": LibraryEstimator,
    "lephare": LibraryEstimator,
}


def register_estimator(
    estimator_class: type[RedshiftEstimator],
) -> type[RedshiftEstimator]:
    """Register an estimator and its model under the model's ``algorithm`` name. Can be used as a class decorator."""
    name = estimator_class.model_type.algorithm
    if _ALGORITHMS.setdefault(name, estimator_class) is not estimator_class:
        raise ValueError(f"There is already an algorithm named {name!r}")
    return estimator_class


def get_estimator_class(algorithm: str) -> type[RedshiftEstimator]:
    """Return the estimator class registered under ``algorithm``."""
    if algorithm not in _ALGORITHMS:
        raise ValueError(
            f"Unknown algorithm {algorithm!r}; choose from {', '.join(_ALGORITHMS)}"
        )
    return _ALGORITHMS[algorithm]


def load_model(spark: SparkSession, path: str) -> RedshiftModel:
    """Load a saved model of any registered algorithm, with the settings it was trained with."""
    archive = Archive.read(spark, path)
    if "algorithm" not in archive.description:
        raise ValueError(f"{path} is not a saved model")
    return get_estimator_class(
        archive.description["algorithm"]
    ).model_type.from_archive(archive)
