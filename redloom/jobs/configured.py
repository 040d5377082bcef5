"""Training and estimation jobs driven by YAML config files in a run folder.

Relative paths in a config are resolved against the config's folder. An algorithm's settings are merged
from these sources, in increasing order of precedence:

1. its defaults or, for a saved model, the settings it was trained with;
2. the config's ``bins``, ``group``, column templates and ``params``;
3. the file ``<algorithm>_params.yaml`` in the run folder, if it exists;
4. the file given by the config's ``param_file``.

Any of the last three may specify a ``spectra_file``, whose lines become the ``templates`` setting.
"""

import logging
import os
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any, Self

import yaml
from pyspark.sql import DataFrame, SparkSession

from redloom.bands import MAG_ERROR_TEMPLATE, MAG_TEMPLATE
from redloom.catalog import Catalog
from redloom.estimators.base import RedshiftModel
from redloom.estimators.registry import (
    DEFAULT_ALGORITHM,
    get_estimator_class,
    load_model,
)
from redloom.estimators.settings import ID_COLUMNS, Settings, validate_settings
from redloom.jobs.estimate import EstimationResult, estimate_catalog
from redloom.sources.storage import Location, resolve_location
from redloom.sources.tree import read_tree

log = logging.getLogger(__name__)

MODEL_FILE_TEMPLATE = "estimator_{algorithm}.model"
PARAMETER_FILE_TEMPLATE = "{algorithm}_params.yaml"
RUN_RECORD_FILE = "run_record.yaml"


@dataclass(frozen=True)
class RunConfig:
    """Options shared by training and estimation. An empty string means no file."""

    algorithm: str = DEFAULT_ALGORITHM
    bins: int = 301
    group: str = ""
    column_template: str = MAG_TEMPLATE
    column_template_error: str = MAG_ERROR_TEMPLATE
    params: dict = field(default_factory=dict)
    param_file: str = ""
    # Glob patterns that select files in the input folder.
    patterns: tuple[str, ...] = ()
    # For template algorithms: the Parquet table of spectral curves and the cache folder for their model fluxes.
    curves: str = ""
    flux_cache: str = "model_fluxes"

    def __post_init__(self) -> None:
        get_estimator_class(self.algorithm)

    @classmethod
    def load(cls, file: Location, **overrides: Any) -> Self:
        """Load the config from a file, falling back to the defaults if the file does not exist."""
        if not file.is_file():
            log.warning("There is no configuration %s; using the defaults", file.uri)
        return cls(
            **validate_settings(
                cls, (read_yaml(file) if file.is_file() else {}) | overrides
            )
        )

    def parameters(self, spark: SparkSession, folder: Location) -> dict[str, Any]:
        """Merge the algorithm's settings from the config and both parameter files, in order of precedence."""
        merged = {
            "nzbins": self.bins,
            "group": self.group,
            "column_template": self.column_template,
            "column_template_error": self.column_template_error,
            "bands": (),
            "err_bands": (),
        }
        algorithm_file = folder / PARAMETER_FILE_TEMPLATE.format(
            algorithm=self.algorithm
        )
        algorithm_params = read_yaml(algorithm_file) if algorithm_file.is_file() else {}
        explicit_params = (
            read_yaml(_resolve_path(spark, folder, self.param_file))
            if self.param_file
            else {}
        )
        merged |= self.params | algorithm_params | explicit_params
        if spectra_file := merged.pop("spectra_file", None):
            merged["templates"] = _read_names(
                _resolve_path(spark, folder, spectra_file)
            )
        if merged.get("type_file"):
            merged["type_file"] = _resolve_path(spark, folder, merged["type_file"]).uri
        return merged

    def template_inputs(
        self, spark: SparkSession, folder: Location
    ) -> tuple[DataFrame | None, str | None]:
        """Return the spectral curves and the path of the flux cache folder."""
        curves = (
            spark.read.parquet(_resolve_path(spark, folder, self.curves).uri)
            if self.curves
            else None
        )
        return curves, (
            _resolve_path(spark, folder, self.flux_cache).uri
            if self.flux_cache
            else None
        )


@dataclass(frozen=True)
class TrainConfig(RunConfig):
    """Training config: the labelled input file or folder and the model's output path."""

    inputfile: str = "training"
    outputfile: str = MODEL_FILE_TEMPLATE


@dataclass(frozen=True)
class EstimateConfig(RunConfig):
    """Estimation config: the dataset to score, the model to use and the metadata for the run record."""

    inputdir: str = "input"
    outputdir: str = "output"
    # 'parquet' or 'hdf5'; defaults to the input format.
    output_format: str = ""
    # If empty, a template algorithm runs untrained, using only the spectral curves.
    calib_file: str = MODEL_FILE_TEMPLATE
    keep: tuple[str, ...] = ID_COLUMNS
    # These default to the run folder's name and the user who starts the run.
    process_name: str = ""
    user: str = ""
    comment: str = ""


def train(
    training_df: DataFrame,
    model_path: str,
    algorithm: str = DEFAULT_ALGORITHM,
    curves: DataFrame | None = None,
    cache: str | None = None,
    **settings: Any,
) -> RedshiftModel:
    """Fit a registered algorithm to a labelled DataFrame and save the model."""
    estimator = get_estimator_class(algorithm)(curves, cache, **settings)
    _log_settings(algorithm, estimator.settings)
    model = estimator.fit(training_df)
    model.save(model_path)
    log.info("Saved the model as %s", model_path)
    return model


def train_from_config(
    spark: SparkSession, config_file: str = "train.yaml", **overrides: Any
) -> RedshiftModel:
    """Train a model from a ``TrainConfig`` file. Keyword arguments override its entries."""
    file = resolve_location(spark, config_file)
    config = TrainConfig.load(file, **overrides)
    folder = file.parent
    params = config.parameters(spark, folder)
    training_df = read_tree(
        spark,
        _resolve_path(spark, folder, config.inputfile).uri,
        config.patterns,
        params["group"],
    ).rows
    model_path = _resolve_path(
        spark, folder, config.outputfile.replace("{algorithm}", config.algorithm)
    )
    return train(
        training_df,
        model_path.uri,
        config.algorithm,
        *config.template_inputs(spark, folder),
        **params,
    )


def estimate_from_config(
    spark: SparkSession, config_file: str = "estimate.yaml", **overrides: Any
) -> EstimationResult:
    """Score a dataset using an ``EstimateConfig`` file and write the run record next to that file."""
    file = resolve_location(spark, config_file)
    started_at = datetime.now(UTC)
    config = EstimateConfig.load(file, **overrides)
    folder = file.parent
    model = _load_configured_model(spark, config, folder)
    _log_settings(config.algorithm, model.settings)
    catalog = _open_input(
        spark, _resolve_path(spark, folder, config.inputdir), config, model.settings
    )
    output_folder = _resolve_path(spark, folder, config.outputdir).uri
    result = estimate_catalog(
        catalog, model, output_folder, config.keep, config.output_format or None
    )
    run_record = {
        "process_name": config.process_name or folder.name,
        "user": config.user or spark.sparkContext.sparkUser(),
        "algorithm": config.algorithm,
        "comment": config.comment,
        "started_at": started_at,
        "finished_at": datetime.now(UTC),
        "attempt": result.attempt,
        "files_scored": result.files_scored,
        "files_skipped": result.files_skipped,
        "objects": result.objects,
        "settings": asdict(model.settings),
    }
    write_yaml(folder / RUN_RECORD_FILE, run_record)
    return result


def read_yaml(file: Location) -> dict[str, Any]:
    """Read a mapping from a YAML file. An empty file yields an empty mapping."""
    try:
        content = yaml.safe_load(file.read_bytes())
    except (OSError, yaml.YAMLError) as error:
        raise ValueError(f"Cannot read {file.uri}: {error}") from error
    if not isinstance(content, dict | None):
        raise ValueError(f"{file.uri} does not hold a mapping of names to values")
    return {str(name): value for name, value in (content or {}).items()}


def write_yaml(file: Location, content: dict[str, Any]) -> None:
    """Write a mapping to a YAML file."""
    file.write_bytes(
        yaml.safe_dump(content, sort_keys=False, allow_unicode=True).encode()
    )


def _read_names(file: Location) -> list[str]:
    if not file.is_file():
        raise FileNotFoundError(f"There is no list of templates at {file.uri}")
    return [
        name
        for line in file.read_bytes().decode().splitlines()
        if (name := line.partition("#")[0].strip())
    ]


def _resolve_path(spark: SparkSession, folder: Location, path: str) -> Location:
    return resolve_location(spark, os.path.expanduser(os.path.expandvars(path)), folder)


def _log_settings(algorithm: str, settings: Settings) -> None:
    formatted = ", ".join(
        f"{name}={value!r}" for name, value in asdict(settings).items()
    )
    log.info("Settings of %s: %s", algorithm, formatted)


def _load_configured_model(
    spark: SparkSession, config: EstimateConfig, folder: Location
) -> RedshiftModel:
    estimator_class = get_estimator_class(config.algorithm)
    params = config.parameters(spark, folder)
    curves, cache = config.template_inputs(spark, folder)
    if not config.calib_file:
        return estimator_class(curves, cache, **params).untrained()
    model_path = _resolve_path(
        spark, folder, config.calib_file.replace("{algorithm}", config.algorithm)
    ).uri
    model = load_model(spark, model_path)
    if not isinstance(model, estimator_class.model_type):
        raise ValueError(
            f"{model_path} is a model of the algorithm {model.algorithm}, not of {config.algorithm}"
        )
    return model.configured(params, cache)


def _open_input(
    spark: SparkSession, location: Location, config: EstimateConfig, settings: Settings
) -> Catalog:
    columns = [*settings.input_columns, *config.keep]
    return read_tree(
        spark, location.uri, config.patterns, settings.group.strip("/"), columns
    )
