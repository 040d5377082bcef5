"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from typing import Any, get_args

import yaml
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from redloom.estimators.chain import raw_flux_chain
from redloom.estimators.registry import load_model
from redloom.estimators.settings import ID_COLUMNS
from redloom.functions.logs import LogPatterns
from redloom.jobs import (
    chains,
    configured,
    distributions,
    preprocess,
    redshift_catalog,
    reports,
)
from redloom.operators import batch_logs, runs
from redloom.operators.cleaning import MagnitudeCuts
from redloom.operators.dust import DUST_MAPS, DustMap, open_dust_map
from redloom.operators.pool_logs import PoolHistory, log_spans
from redloom.operators.preprocess import PhotometryOptions
from redloom.session import build_session, scratch_path
from redloom.sources.keyed_table import KeyedTable
from redloom.sources.listing import count_file_rows, list_run
from redloom.sources.text_logs import read_logs
from redloom.sources.tree import read_tree

log = logging.getLogger("redloom")

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, or 1 if the input or settings are invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
        if result is not None and args.save:
            result.write.parquet(args.save)
        elif result is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=False)
    except (AnalysisException, OSError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _preprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn raw catalogs into narrow magnitude tables of bounded size."""
    options = _options(preprocess.PreprocessOptions, args)
    preprocess.preprocess_folder(
        spark,
        args.input,
        args.output,
        options,
        _load_dust_map(spark, args),
        args.pattern,
    )


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop incomplete, too faint and too bright objects, file by file."""
    preprocess.clean_folder(
        spark, args.input, args.output, _options(MagnitudeCuts, args), args.pattern
    )


def _standardize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite catalogs from a grouped layout into the standard flat one."""
    preprocess.standardize_folder(spark, args.input, args.output, args.pattern)


def _count_rows(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the rows of Parquet or HDF5 files from their metadata."""
    return count_file_rows(spark, args.input, args.pattern).orderBy("source_file")


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train an algorithm on a labelled sample and save the model."""
    configured.train_from_config(spark, args.config, **dict(args.set))


def _estimate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Estimate a redshift density for each object in a dataset, or resume an interrupted run."""
    configured.estimate_from_config(spark, args.config, **dict(args.set))


def _save_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save preprocessing, dust correction and a trained model as one Spark ML pipeline, in a new folder."""
    options = _options(PhotometryOptions, args)
    raw_flux_chain(
        load_model(spark, args.model), options, _load_dust_map(spark, args)
    ).save(args.chain)


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Estimate redshift densities for raw catalogs with a saved pipeline, or resume an interrupted run."""
    catalog = read_tree(spark, args.input, args.pattern)
    keep_columns = [*ID_COLUMNS, *args.keep]
    chains.estimate_with_pipeline(
        catalog, PipelineModel.load(args.chain), args.output, keep_columns
    )


def _stack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Sum the densities of an output folder and histogram its point estimates."""
    return distributions.summarize_ensembles(
        spark, args.input, args.output, patterns=args.pattern
    )


def _build_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join ensembles to their inputs by position to build a table of ids, coordinates and redshifts."""
    redshift_catalog.build_catalog(
        spark, args.input, args.ensembles, args.output, patterns=args.pattern
    )


def _compute_distribution(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Go from raw catalogs straight to the redshift distribution of their clean objects."""
    options = _options(PhotometryOptions, args)
    catalog = read_tree(spark, args.input, args.pattern, columns=options.input_columns)
    catalog.require_same_columns()
    model = load_model(spark, args.model)
    return distributions.compute_distribution_from_raw(
        catalog.rows, _load_dust_map(spark, args), model, args.output, options
    )


def _check_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a run's progress and list mismatched inputs and outputs in its folder."""
    listing = list_run(spark, args.folder)
    runs.compute_progress(listing).drop("run_id").show()
    return (
        runs.validate_outputs(listing)
        .filter("verdict != 'ok'")
        .drop("run_id")
        .orderBy("rel_path")
    )


def _record_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a run's status, timings and output, read from its latest batch log and its folder, into a runs table."""
    run_table = KeyedTable(spark, args.table, ["run_id"])
    return reports.upsert_run_from_folder(
        run_table, args.folder, args.run_id, _options(LogPatterns, args), args.log_files
    )


def _analyze_batch_logs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Analyse the text logs of batch jobs."""
    logs = read_logs(spark, args.input, args.pattern, run_id=0)
    return BATCH_ANALYSES[args.analysis](
        logs, scratch_path(spark, "report"), _options(LogPatterns, args)
    ).drop("run_id")


def _analyze_pool_logs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Analyse the event logs of a pool scheduler."""
    logs = read_logs(spark, args.input, args.pattern, run_id=0)
    history = reports.build_validated_pool_history(
        logs, args.year, scratch_path(spark, "report"), args.follow_years
    )
    return POOL_ANALYSES[args.analysis](history).drop("run_id")


BATCH_ANALYSES = {
    "tasks": reports.task_profile,
    "execution-time": lambda logs, scratch_dir, _: reports.report_execution_times(
        logs, scratch_dir
    ),
    "status": lambda logs, _, log_patterns: batch_logs.submissions(logs, log_patterns),
    "states": lambda logs, _, log_patterns: batch_logs.latest_attempts(
        logs, log_patterns
    ),
    "attempts": lambda logs, _, log_patterns: batch_logs.attempts_per_file(
        logs, log_patterns
    ),
    "failures": lambda logs, _, log_patterns: batch_logs.failures_per_host(
        logs, log_patterns
    ),
    "problems": lambda logs, *_: batch_logs.problem_logs(logs),
    "error-lines": lambda logs, *_: batch_logs.distinct_lines(logs).orderBy("sort_no"),
}
POOL_ANALYSES = {
    "tasks": PoolHistory.task_intervals,
    "hosts": lambda history: history.ranked_hosts().orderBy("log_file", "host_rank"),
    "span": lambda history: log_spans(history.events),
    "peaks": PoolHistory.peaks,
    "allocation": PoolHistory.host_allocation,
    "idle": PoolHistory.idle_timeline,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="redloom", description="Photometric redshifts on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *path_args: str, shows_table: bool = False
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(path_arg)
        if "input" in path_args:
            command.add_argument(
                "--pattern",
                action="append",
                default=[],
                help="a glob within the input folder",
            )
        if shows_table:
            command.add_argument(
                "--save",
                help=f"a new folder for the whole result; else {MAX_DISPLAY_ROWS} rows are shown",
            )
        return command

    _add_dataclass_arguments(
        add_command("preprocess", _preprocess, "input", "output"),
        preprocess.PreprocessOptions,
    )
    _add_dataclass_arguments(
        add_command("clean", _clean, "input", "output"), MagnitudeCuts
    )
    add_command("standardize", _standardize, "input", "output")
    add_command("count-rows", _count_rows, "input", shows_table=True)
    for name, handler in (("train", _train), ("estimate", _estimate)):
        command = add_command(name, handler)
        command.add_argument(
            "config", nargs="?", default=f"{name}.yaml", help="default: %(default)s"
        )
        command.add_argument(
            "--set",
            action="append",
            default=[],
            type=_parse_key_value,
            metavar="KEY=VALUE",
        )
    _add_dataclass_arguments(
        add_command("save-chain", _save_pipeline, "model", "chain"), PhotometryOptions
    )
    run_chain_parser = add_command(
        "run-chain", _run_pipeline, "input", "chain", "output"
    )
    run_chain_parser.add_argument(
        "--keep", action="append", default=[], help="a column to store beside the id"
    )
    add_command("stack", _stack, "input", "output", shows_table=True)
    add_command("catalog", _build_catalog, "input", "ensembles", "output")
    _add_dataclass_arguments(
        add_command(
            "distribution",
            _compute_distribution,
            "input",
            "model",
            "output",
            shows_table=True,
        ),
        PhotometryOptions,
    )
    add_command("check-run", _check_run, "folder", shows_table=True)
    record_parser = add_command(
        "record-run", _record_run, "folder", "table", shows_table=True
    )
    record_parser.add_argument("run_id", type=int)
    record_parser.add_argument(
        "--log-files",
        action="append",
        default=[],
        help="a glob within the folder; default: *.out",
    )
    _add_dataclass_arguments(record_parser, LogPatterns)
    batch_parser = add_command(
        "batch-logs", _analyze_batch_logs, "input", shows_table=True
    )
    batch_parser.add_argument("analysis", choices=BATCH_ANALYSES)
    _add_dataclass_arguments(batch_parser, LogPatterns)
    pool_parser = add_command(
        "pool-logs", _analyze_pool_logs, "input", shows_table=True
    )
    pool_parser.add_argument("analysis", choices=POOL_ANALYSES)
    pool_parser.add_argument(
        "--year",
        type=int,
        default=date.today().year,
        help="the year of the logs; default: this one",
    )
    pool_parser.add_argument(
        "--follow-years",
        action="store_true",
        help="logs only begin in that year, and may run beyond it",
    )
    return parser


def _add_dataclass_arguments(
    command: argparse.ArgumentParser, options_cls: type
) -> None:
    """Add one command-line flag per dataclass field."""
    for option in fields(options_cls):
        flag = f"--{option.name.replace('_', '-')}"
        if option.type is bool:
            command.add_argument(flag, action="store_true")
        else:
            arg_type, *_ = get_args(option.type) or [option.type]
            command.add_argument(
                flag, type=arg_type, default=option.default, help="default: %(default)s"
            )
    if issubclass(options_cls, PhotometryOptions):
        command.add_argument(
            "--dust",
            nargs=2,
            metavar=("KIND", "TABLE"),
            help=f"deredden: {', '.join(DUST_MAPS)}",
        )


def _parse_key_value(text: str) -> tuple[str, Any]:
    key, value = text.split("=", 1)
    return key, yaml.safe_load(value) if value else ""


def _options(options_cls: type, args: argparse.Namespace) -> Any:
    return options_cls(
        **{option.name: getattr(args, option.name) for option in fields(options_cls)}
    )


def _load_dust_map(spark: SparkSession, args: argparse.Namespace) -> DustMap | None:
    return (
        open_dust_map(args.dust[0], spark.read.parquet(args.dust[1]))
        if args.dust
        else None
    )
