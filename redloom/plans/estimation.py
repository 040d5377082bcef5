"""Queries that train estimators, score catalogs with them and measure their accuracy."""

from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from redloom.bands import MAG_COLUMNS
from redloom.catalog import Catalog
from redloom.estimators.base import RedshiftModel
from redloom.estimators.basis_density import BasisEstimator
from redloom.estimators.brightness_histogram import HistogramEstimator, HistogramModel
from redloom.estimators.chain import raw_flux_chain
from redloom.estimators.libraries import LibraryEstimator
from redloom.estimators.model_fluxes import MAX_CURVES, get_or_compute_fluxes
from redloom.estimators.registry import load_model, register_estimator
from redloom.estimators.template_fit import TemplateEstimator, TemplateModel
from redloom.functions.expressions import with_columns, named
from redloom.grid import uniform_grid
from redloom.jobs import configured, distributions, validation
from redloom.jobs.chains import estimate_with_pipeline
from redloom.jobs.estimate import estimate_catalog
from redloom.operators.dust import PolarMap
from redloom.operators.features import COLOUR_ERRORS, COLOURS, is_labelled, with_colours
from redloom.operators.joins import collect_bounded, spread
from redloom.operators.preprocess import ROW_KEY, PhotometryOptions
from redloom.operators.standardize import standardize
from redloom.operators.templates import FLUX_COLUMNS, reddened_fluxes, template_fluxes
from redloom.plans.tables import table, table_path
from redloom.session import scratch_path
from redloom.sources.ensembles import read_ensembles
from redloom.sources.storage import resolve_location
from redloom.sources.tree import scan_parquet

# Photometry column layout of the holdout sample, nested_objects.
NESTED_LAYOUT_CONFIG = {
    "group": "photometry",
    "column_template": "mag_{band}_lsst",
    "column_template_error": "mag_err_{band}_lsst",
}

# Galaxies use two extinction laws over overlapping template ranges; quasars use only the second law.
PER_LIBRARY_DUST_CONFIG = {
    "gal_config": {
        "EXTINC_LAW": [1, 2],
        "MOD_EXTINC": [2, 4, 4, 6],
        "EB_V": [0.05, 0.15, 0.25, 0.5],
    },
    "qso_config": {"EXTINC_LAW": [2], "EB_V": [0.1, 0.2, 0.3]},
    "calibrate_on_library": True,
}
BEST_FIT_COLUMNS = ["z_best", "chi_best", "zq_best", "chi_qso", "mod_star", "chi_star"]

# Use five emission line strengths per galaxy, and include the best-fit template and reddening in the output.
UV_LINES_CONFIG = {
    "gal_config": {"EM_LINES": "EMP_UV", "EM_DISPERSION": [0.5, 0.75, 1, 1.5, 2]},
    "output_keys": [
        "Z_BEST",
        "CHI_BEST",
        "MOD_BEST",
        "EBV_BEST",
        "CHI_QSO",
        "CHI_STAR",
    ],
}

# Random forest on the reference magnitude and colours. Broadcasting is disabled to force join-based scoring.
COLOUR_FOREST_CONFIG = {
    "use_atts": ["mag_i", *COLOURS],
    "err_dict": {
        "mag_i": "magerr_i",
        **dict(zip(COLOURS, COLOUR_ERRORS)),
        "redshift": "None",
    },
    "max_broadcast_bytes": 0,
}


def build_flat_prior_model(
    spark: SparkSession, folder: str, cache_path: str | None = None
) -> TemplateModel:
    """Build a template-fitting model with a flat prior, which requires no training."""
    return TemplateEstimator(
        table(spark, folder, "spectral_curves"), cache_path, no_prior=True
    ).untrained()


def build_and_reload_forest_pipeline(spark: SparkSession, folder: str) -> PipelineModel:
    """Save and reload a pipeline that dereddens primary raw detections and scores them with a forest's leaf table."""
    model = _train_and_reload(spark, folder, "forest", max_broadcast_bytes=0)
    pipeline_path = scratch_path(spark, "chain")
    options = PhotometryOptions(force_flux=True, primary_only=True)
    dust_map = PolarMap(table(spark, folder, "dust_polar"))
    raw_flux_chain(model, options, dust_map).save(pipeline_path)
    return PipelineModel.load(pipeline_path)


def _load_parameter_file_settings(
    spark: SparkSession, algorithm: str, parameters: dict[str, Any]
) -> dict[str, Any]:
    """Write ``parameters`` to a parameter file and return the resolved settings of a run that references it."""
    run_dir = resolve_location(spark, scratch_path(spark, "run"))
    configured.write_yaml(run_dir / "chosen.yaml", parameters)
    return configured.RunConfig(algorithm, param_file="chosen.yaml").parameters(
        spark, run_dir
    )


def _train_and_reload(
    spark: SparkSession, folder: str, algorithm: str, **settings: Any
) -> RedshiftModel:
    """Train on the labelled sample, save the model, and reload it as an estimation job would."""
    model_path = scratch_path(spark, "model")
    curves_df = (
        table(spark, folder, "spectral_curves")
        if algorithm in ("template", "libraries")
        else None
    )
    configured.train(
        table(spark, folder, "spec_objects"),
        model_path,
        algorithm,
        curves_df,
        **settings,
    )
    return load_model(spark, model_path)


def _load_holdout_sample(spark: SparkSession, folder: str) -> DataFrame:
    return spread(standardize(table(spark, folder, "nested_objects")))


def _score_holdout_sample(
    spark: SparkSession, folder: str, algorithm: str
) -> DataFrame:
    return _train_and_reload(spark, folder, algorithm).transform(
        _load_holdout_sample(spark, folder)
    )


def _score_to_ensembles(
    spark: SparkSession, folder: str, model: RedshiftModel
) -> DataFrame:
    """Score the magnitude catalog, write one ensemble per input file, and read the results back."""
    output_path = scratch_path(spark, "ensembles")
    estimation = estimate_catalog(
        Catalog.from_table(table(spark, folder, "mag_objects")), model, output_path
    )
    return scan_parquet(spark, output_path, estimation.schema)


def template_flux_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the persisted flux grid by template, band and redshift."""
    fluxes_df = get_or_compute_fluxes(
        template_fluxes(table(spark, folder, "spectral_curves")),
        scratch_path(spark, "fluxes"),
    )
    return fluxes_df.select("curve_id", "bin", "kind", "z", *FLUX_COLUMNS)


def reddened_template_library(spark: SparkSession, folder: str) -> DataFrame:
    """Return the persisted galaxy and quasar fluxes by extinction law, reddening and emission line strength."""
    library_df = get_or_compute_fluxes(
        reddened_fluxes(table(spark, folder, "spectral_curves")),
        scratch_path(spark, "library"),
    )
    return library_df.select(
        "curve_id", "law", "ebv", "line_scale", "bin", "kind", "z", *FLUX_COLUMNS
    )


def train_template_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the magnitude-dependent prior on galaxy type and redshift, and return its saved parameters."""
    return spark.createDataFrame(
        _train_and_reload(spark, folder, "template").prior_table()
    )


def train_zero_points(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate per-band zero-point offsets against the galaxy templates and return the saved values."""
    return spark.createDataFrame(
        _train_and_reload(spark, folder, "libraries").zero_point_table()
    )


def tune_basis_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation loss for each series length, bump threshold and sharpening, flagging the selected values."""
    return spark.createDataFrame(
        BasisEstimator().tune(table(spark, folder, "spec_objects"))
    )


def train_basis_density(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a cosine-series model, then return its densities for the holdout sample."""
    return _score_holdout_sample(spark, folder, "basis").select("id", "yvals", "zmode")


def train_forest_density(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a random forest, then return its densities for the holdout sample."""
    return _score_holdout_sample(spark, folder, "forest").select("id", "yvals", "zmode")


def forest_redshift_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return densities from a forest trained without the u band, with the probability mass around each mode."""
    settings = _load_parameter_file_settings(
        spark, "forest", {"use_atts": list(MAG_COLUMNS[1:]), "rmsfactor": 0.02}
    )
    scored_df = _train_and_reload(spark, folder, "forest", **settings).transform(
        _load_holdout_sample(spark, folder)
    )
    return scored_df.select("id", "yvals", "zmode", "confidence")


def train_forest_leaf_table(spark: SparkSession, folder: str) -> DataFrame:
    """Train a forest on magnitude and colours, score the holdout sample, and return the saved leaf table."""
    model_path = scratch_path(spark, "model")
    settings = _load_parameter_file_settings(spark, "forest", COLOUR_FOREST_CONFIG)
    configured.train(
        with_colours(table(spark, folder, "spec_objects")),
        model_path,
        "forest",
        **settings,
    )
    model = load_model(spark, model_path)
    holdout_df = with_colours(standardize(table(spark, folder, "nested_objects")))
    catalog = Catalog.from_table(
        with_columns(holdout_df, source_file="'nested_objects.parquet'", row_no="id")
    )
    estimate_catalog(catalog, model, scratch_path(spark, "ensembles"))
    return model.leaves


def train_gaussian_process(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a Gaussian process, then return its means and standard deviations for the holdout sample."""
    return _score_holdout_sample(spark, folder, "gaussian").select(
        "id", "gauss_mean", "gauss_std"
    )


def train_and_estimate_template(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the template prior, then return template-fit densities for the holdout sample."""
    return _score_holdout_sample(spark, folder, "template").select(
        "id", "yvals", "zmode"
    )


def estimate_basis_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a cosine-series density for every object in the magnitude catalog (the default production job)."""
    return _score_to_ensembles(
        spark, folder, _train_and_reload(spark, folder, "basis")
    ).select(*ROW_KEY, "objectid", "yvals", "zmode")


def estimate_series_ensembles(spark: SparkSession, folder: str) -> DataFrame:
    """Write cosine-series densities as coefficients, then read them onto a 121-point grid without the model."""
    model = _train_and_reload(spark, folder, "basis")
    model = model.configured(
        _load_parameter_file_settings(spark, "basis", {"qp_representation": "series"})
    )
    catalog = Catalog.from_table(table(spark, folder, "mag_objects"))
    output_path = scratch_path(spark, "ensembles")
    estimation = estimate_catalog(catalog, model, output_path)
    if estimation.files_scored:
        ensembles_df = read_ensembles(spark, output_path, grid=uniform_grid(points=121))
    else:
        empty_df = spark.createDataFrame([], estimation.schema)
        ensembles_df = with_columns(
            empty_df, bump_threshold="0D", sharpening="0D", yvals="coefficients"
        )
    return ensembles_df.select(
        *ROW_KEY,
        "objectid",
        "coefficients",
        "bump_threshold",
        "sharpening",
        "yvals",
        "zmode",
    )


def estimate_forest_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a random-forest density for every object in the magnitude catalog."""
    return _score_to_ensembles(
        spark, folder, _train_and_reload(spark, folder, "forest")
    ).select(*ROW_KEY, "objectid", "yvals", "zmode")


def estimate_gaussian_process(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a Gaussian redshift density for every object in the magnitude catalog."""
    return _score_to_ensembles(
        spark, folder, _train_and_reload(spark, folder, "gaussian")
    )


def estimate_with_custom_estimator(spark: SparkSession, folder: str) -> DataFrame:
    """Register a custom estimator by name, then train, save and run it like a built-in one."""
    register_estimator(HistogramEstimator)
    model = _train_and_reload(spark, folder, HistogramModel.algorithm)
    return _score_to_ensembles(spark, folder, model).select(*ROW_KEY, "yvals", "zmode")


def estimate_template_with_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate template densities for the magnitude catalog using the untrained prior on type and redshift."""
    model = TemplateEstimator(table(spark, folder, "spectral_curves")).untrained()
    return model.transform(spread(table(spark, folder, "mag_objects"))).select(
        *ROW_KEY, "yvals", "zmode"
    )


def estimate_with_model_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Fit templates in redshift steps of 0.01 and rebin to 31 bins, conserving the probability in each bin."""
    settings = _load_parameter_file_settings(
        spark, "template", {"dz": 0.01, "nzbins": 31}
    )
    estimator = TemplateEstimator(
        table(spark, folder, "spectral_curves"),
        scratch_path(spark, "fluxes"),
        **settings,
    )
    return _score_to_ensembles(spark, folder, estimator.untrained()).select(
        *ROW_KEY, "objectid", "yvals", "zmode"
    )


def estimate_three_libraries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best galaxy, quasar and star fits and the mean galaxy redshift for each magnitude catalog object."""
    return _fit_to_libraries(spark, folder)


def estimate_with_ultraviolet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the configured best-fit columns, using galaxy emission lines derived from ultraviolet luminosity."""
    return _fit_to_libraries(
        spark,
        folder,
        **_load_parameter_file_settings(spark, "libraries", UV_LINES_CONFIG),
    )


def _fit_to_libraries(spark: SparkSession, folder: str, **settings: Any) -> DataFrame:
    """Save and reload an uncalibrated three-library model, then score the magnitude catalog with it."""
    model_path = scratch_path(spark, "model")
    LibraryEstimator(
        table(spark, folder, "spectral_curves"), **settings
    ).untrained().save(model_path)
    model = load_model(spark, model_path)
    return _score_to_ensembles(spark, folder, model).select(
        *ROW_KEY, *map(str.lower, model.settings.output_keys), "z_mean"
    )


def train_and_estimate_libraries(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate zero points against libraries with per-library extinction laws, then score the magnitude catalog."""
    model = _train_and_reload(
        spark,
        folder,
        "libraries",
        **_load_parameter_file_settings(spark, "libraries", PER_LIBRARY_DUST_CONFIG),
    )
    return _score_to_ensembles(spark, folder, model).select(
        *ROW_KEY, *BEST_FIT_COLUMNS, "z_mean"
    )


def estimate_with_intergalactic_absorption(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Estimate densities with intergalactic (Madau) absorption, using only the first template of each galaxy type."""
    curves_df = table(spark, folder, "spectral_curves")
    first_templates_df = (
        curves_df.filter("kind = 'galaxy'")
        .groupBy("sed_type")
        .agg(*named(first="min(curve_id)"))
    )
    template_ids = sorted(
        collect_bounded(first_templates_df, MAX_CURVES, "galaxy types")[
            "first"
        ].to_pylist()
    )
    settings = _load_parameter_file_settings(
        spark,
        "template",
        {"templates": template_ids, "madau_flag": True, "no_prior": True},
    )
    model = TemplateEstimator(
        curves_df, scratch_path(spark, "fluxes"), **settings
    ).untrained()
    return _score_to_ensembles(spark, folder, model).select(
        *ROW_KEY, "objectid", "yvals", "zmode"
    )


def estimate_rerun_changed_arguments(spark: SparkSession, folder: str) -> DataFrame:
    """Run with 301 grid points, rerun with 31 into the same output folder, and return its final contents."""
    catalog = Catalog.from_table(table(spark, folder, "mag_objects"))
    output_path = scratch_path(spark, "ensembles")
    model = build_flat_prior_model(spark, folder)
    estimate_catalog(catalog, model, output_path)
    rerun = estimate_catalog(catalog, model.configured({"nzbins": 31}), output_path)
    return scan_parquet(spark, output_path, rerun.schema).select(
        *ROW_KEY, "yvals", "zmode"
    )


def estimate_from_config(spark: SparkSession, folder: str) -> DataFrame:
    """Fit templates to the nested sample, resolving the grid and cut-off from three config files by precedence."""
    run_dir = resolve_location(spark, scratch_path(spark, "run"))
    config = NESTED_LAYOUT_CONFIG | {
        "algorithm": "template",
        "inputdir": resolve_location(spark, table_path(folder, "nested_objects")).uri,
        "curves": resolve_location(spark, table_path(folder, "spectral_curves")).uri,
        "calib_file": "",
        "bins": 301,
        "params": {"no_prior": True},
        "param_file": "chosen.yaml",
    }
    configured.write_yaml(run_dir / "estimate.yaml", config)
    configured.write_yaml(
        run_dir / "template_params.yaml",
        {"nzbins": 61, "zmax": 2.0, "plot_title": "coarse grid"},
    )
    configured.write_yaml(run_dir / "chosen.yaml", {"nzbins": 101, "p_min": 0.01})
    estimation = configured.estimate_from_config(spark, (run_dir / "estimate.yaml").uri)
    return scan_parquet(spark, (run_dir / "output").uri, estimation.schema).select(
        "id", "yvals", "zmode"
    )


def train_and_estimate_run(spark: SparkSession, folder: str) -> DataFrame:
    """Train the default estimator on the nested sample, score ``spec_objects`` and record the run, all from config."""
    run_dir = resolve_location(spark, scratch_path(spark, "run"))
    training_uri, input_uri = (
        resolve_location(spark, table_path(folder, name)).uri
        for name in ("nested_objects", "spec_objects")
    )
    configured.write_yaml(
        run_dir / "train.yaml", NESTED_LAYOUT_CONFIG | {"inputfile": training_uri}
    )
    configured.write_yaml(
        run_dir / "estimate.yaml",
        {
            "inputdir": input_uri,
            "keep": ["objectid", "redshift"],
            "comment": "Trained on the independent sample",
        },
    )
    configured.train_from_config(spark, (run_dir / "train.yaml").uri)
    estimation = configured.estimate_from_config(spark, (run_dir / "estimate.yaml").uri)
    scored_df = scan_parquet(spark, (run_dir / "output").uri, estimation.schema)
    return scored_df.selectExpr(
        "objectid",
        f"if({is_labelled()}, redshift, NULL) AS redshift",
        "zmode",
        "z_mean",
    )


def estimate_with_saved_chain(
    spark: SparkSession, folder: str, training_file: str, type_file: str
) -> DataFrame:
    """Fit the template prior with types from a file, save the model in a pipeline, and score the raw fluxes with it."""
    run_dir = resolve_location(spark, scratch_path(spark, "run"))
    config = {
        "inputfile": training_file,
        "curves": table_path(folder, "spectral_curves"),
    }
    config = {name: resolve_location(spark, path).uri for name, path in config.items()}
    configured.write_yaml(run_dir / "train.yaml", config | {"algorithm": "template"})
    configured.write_yaml(
        run_dir / "template_params.yaml",
        {"type_file": resolve_location(spark, type_file).uri},
    )
    model = configured.train_from_config(spark, (run_dir / "train.yaml").uri)
    options = PhotometryOptions(force_flux=True, primary_only=True)
    dust_map = PolarMap(table(spark, folder, "dust_polar"))
    raw_flux_chain(model, options, dust_map).save((run_dir / "chain").uri)

    catalog = Catalog.from_table(table(spark, folder, "raw_objects"))
    output_path = (run_dir / "output").uri
    estimation = estimate_with_pipeline(
        catalog,
        PipelineModel.load((run_dir / "chain").uri),
        output_path,
        ["objectid", "mag_i"],
    )
    return scan_parquet(spark, output_path, estimation.schema).select(
        *ROW_KEY, "objectid", "mag_i", "zmode", "z_mean"
    )


def raw_to_redshift_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute N(z) from raw fluxes by summing the template densities of clean, primary, dust-corrected objects."""
    return _compute_distribution(spark, folder, build_flat_prior_model(spark, folder))


def learned_redshift_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Train the default estimator and use it to compute N(z) from raw fluxes."""
    return _compute_distribution(
        spark, folder, _train_and_reload(spark, folder, "basis")
    )


def _compute_distribution(
    spark: SparkSession, folder: str, model: RedshiftModel
) -> DataFrame:
    raw_df = table(spark, folder, "raw_objects")
    dust_map = PolarMap(table(spark, folder, "dust_polar"))
    return distributions.compute_distribution_from_raw(
        raw_df, dust_map, model, scratch_path(spark, "distribution")
    )


def approx_redshift_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the magnitude catalog's mean template density, with a CDF error of at most 0.02."""
    return distributions.approximate_distribution(
        table(spark, folder, "mag_objects"), build_flat_prior_model(spark, folder)
    )


def template_fit_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute template-fit bias, scatter, outlier rate and density loss on the labelled sample by integer magnitude."""
    labelled_df = spread(table(spark, folder, "spec_objects"))
    return validation.quality_by_magnitude(
        labelled_df, build_flat_prior_model(spark, folder)
    )


def compare_estimators(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the accuracy of all five estimators and a median baseline on the holdout sample."""
    training_df = table(spark, folder, "spec_objects")
    curves_df = table(spark, folder, "spectral_curves")
    return validation.compare_algorithms(
        training_df, _load_holdout_sample(spark, folder), curves_df
    )
