"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import (
    analysis,
    ingest,
    overview,
    registries,
    scoring,
    startup,
    study,
    sweeps,
    training,
)
from forecourt.plans.searches import TuningMode
from forecourt.plans.settings import DEFAULT_SETTINGS, TrainingSettings
from forecourt.prices import KNN, MODEL_NAMES
from forecourt.session import build_session
from forecourt.sources.price_files import read_parquet
from forecourt.streaming.files import Inbox
from forecourt.streaming.registries import start_registry_stream
from forecourt.streaming.scenarios import start_scoring_stream
from forecourt.streaming.summaries import start_metrics_stream, start_trend_stream

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _parse_size_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


# One CLI option per TrainingSettings field.
CONFIG_OPTIONS = {
    "--date-column": {"help": "a date, a timestamp (read in UTC) or text"},
    "--date-format": {"help": "pattern of dates given as text, e.g. dd.MM.yyyy"},
    "--test-share": {"type": float, "help": "share of the reports that is held out"},
    "--folds": {"type": int, "help": "folds in every cross-validation"},
    "--country-weight": {
        "type": float,
        "help": "weight of the country in neighbour distances",
    },
    "--svm-tune-size": {"type": int, "help": "rows on which the SVM is tuned"},
    "--svm-fit-size": {
        "type": _parse_size_or_all,
        "help": "rows on which it is refit, or 'all'",
    },
    "--forest-draws": {"type": int, "help": "forest settings tried by the full search"},
}
ARGUMENTS = {
    **CONFIG_OPTIONS,
    "source": {
        "help": "price history: a Parquet table, a CSV file or a folder of CSV files"
    },
    "uploads": {"help": "CSV file or folder of CSV files"},
    "scenarios": {"help": "Parquet table of what-if scenarios"},
    "reports": {"help": "Parquet table of reports without a price"},
    "runs": {"help": "Parquet table of finished training runs"},
    "documents": {
        "help": "Parquet table of comparison documents (registry_id, content)"
    },
    "inbox": {"help": "folder in which Parquet files arrive"},
    "models": {"help": "model folder"},
    "output": {"help": "output folder"},
    "--model": {
        "choices": list(training.SELECTIONS),
        "default": "all",
        "help": "what to train",
    },
    "--using": {
        "choices": MODEL_NAMES,
        "default": KNN,
        "help": "the saved model to price with",
    },
    "--tuning": {
        "choices": list(TuningMode),
        "type": TuningMode,
        "default": TuningMode.FULL,
    },
    "--registries": {
        "help": "Parquet table of further documents to merge the new entries into"
    },
    "--force": {"action": "store_true", "help": "train even if all models are saved"},
    "--interval": {"help": "keep running with a batch this often, e.g. '1 minute'"},
}
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}

log = logging.getLogger("forecourt")


class ModelsNotReadyError(RuntimeError):
    """Raised when the startup check can neither load nor train the models."""


def register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, arguments
        return handler

    return register


def _settings(args: Namespace) -> TrainingSettings:
    return TrainingSettings(
        **{name: getattr(args, name) for name in asdict(DEFAULT_SETTINGS)}
    )


@register_command("ingest", "uploads", "output")
def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV files into one typed table and show the rejected files."""
    return ingest.ingest_price_csv(spark, args.uploads, args.output).refused_files


@register_command("validate", "source", "output")
def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Separate valid from invalid reports and count the validation failures."""
    reports_df = ingest.load_prices(spark, args.source, f"{args.output}/upload")
    return (
        ingest.validate_reports(reports_df, args.output)
        .failed.groupBy("problems")
        .count()
    )


@register_command("overview", "source", "output")
def _write_overview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the dataset report."""
    return overview.build_dataset_overview(spark, args.source, args.output).filter(
        "section = 'snapshot'"
    )


@register_command(
    "train", "source", "models", "--model", "--tuning", "--registries", *CONFIG_OPTIONS
)
def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune, evaluate and save one model or all three."""
    extra_registries_df = (
        read_parquet(spark, args.registries) if args.registries else None
    )
    result = training.train_models(
        spark,
        args.source,
        args.models,
        args.model,
        args.tuning,
        extra_registries_df,
        _settings(args),
    )
    return result.summary.drop("best_params")


@register_command(
    "ensure-ready", "source", "models", "--force", "--tuning", *CONFIG_OPTIONS
)
def _ensure_ready(spark: SparkSession, args: Namespace) -> None:
    """Train only if a model is missing. The exit status tells whether the models are ready."""
    state = startup.ensure_models_ready(
        spark, args.source, args.models, args.force, args.tuning, _settings(args)
    )
    if not state.ready:
        raise ModelsNotReadyError(f"The models are not ready: {state.error}")
    log.info(
        "The models are ready (%s)", "newly trained" if state.trained else "reused"
    )


@register_command("analyse", "models", "output")
def _analyse_errors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the error analysis of the saved models."""
    return analysis.analyse_errors(spark, args.models, args.output).filter(
        "dimension = 'overall'"
    )


@register_command("score", "scenarios", "source", "models", "output", "--tuning")
def _score_scenarios(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score what-if scenarios, training first if a model is missing."""
    scenarios_df = read_parquet(spark, args.scenarios)
    return scoring.score_scenarios(
        scenarios_df, args.source, args.models, args.output, args.tuning
    )


@register_command("score-reports", "reports", "models", "output", "--using")
def _score_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict prices for new reports with a saved model."""
    reports_df = read_parquet(spark, args.reports)
    return scoring.score_new_reports(reports_df, args.models, args.output, args.using)


@register_command("sweep", "source", "models", "output", "--tuning")
def _run_sensitivity_sweep(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a per-country price sensitivity sweep over the crude oil and tax ranges."""
    return sweeps.what_if_sweep(
        spark, args.source, args.models, args.output, args.tuning
    )


@register_command("study", "uploads", "output", "--tuning")
def _run_study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile CSV files, train three models on them and write a new comparison."""
    return study.run_study(spark, args.uploads, args.output, args.tuning)


@register_command("write-registries", "runs", "output")
def _write_registries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a new comparison document for each study from its runs."""
    documents_df = registries.write_documents(
        read_parquet(spark, args.runs), args.output
    )
    return registries.summarise_documents(documents_df).drop("feature_names")


@register_command("merge-runs", "runs", "documents", "output")
def _merge_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert runs into the stored registries and show the best model per registry."""
    runs_df = read_parquet(spark, args.runs)
    documents_df = read_parquet(spark, args.documents)
    merged_df = registries.upsert_runs(runs_df, documents_df, args.output)
    return merged_df.filter("is_best").select("registry_id", "model", "rmse")


@register_command(
    "stream-scores", "inbox", "source", "models", "output", "--tuning", "--interval"
)
def _stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score scenarios as they arrive."""
    scorer = scoring.load_scorer(spark, args.source, args.models, args.tuning)
    inbox = Inbox(args.inbox, args.interval)
    start_scoring_stream(spark, inbox, scorer, args.output).awaitTermination()


@register_command("stream-trend", "inbox", "output", "--interval")
def _stream_trend(spark: SparkSession, args: Namespace) -> None:
    """Update the monthly price trend as reports arrive."""
    start_trend_stream(
        spark, Inbox(args.inbox, args.interval), args.output
    ).awaitTermination()


@register_command("stream-metrics", "inbox", "output", "--interval")
def _stream_metrics(spark: SparkSession, args: Namespace) -> None:
    """Update each model's error metrics as predictions are logged."""
    start_metrics_stream(
        spark, Inbox(args.inbox, args.interval), args.output
    ).awaitTermination()


@register_command("stream-runs", "inbox", "documents", "output", "--interval")
def _stream_runs(spark: SparkSession, args: Namespace) -> None:
    """Merge training runs into the registries as they finish."""
    inbox = Inbox(args.inbox, args.interval)
    documents_df = read_parquet(spark, args.documents)
    start_registry_stream(spark, inbox, documents_df, args.output).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Fuel price analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit provides one"
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subcommand.set_defaults(run=handler, **asdict(DEFAULT_SETTINGS))
        for argument in arguments:
            subcommand.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Input errors are logged without a traceback."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(args.master), args)
    except (FileNotFoundError, ModelsNotReadyError, ValueError) as error:
        log.error("%s", error)
        return 1
    if result_df is not None:
        result_df.show(truncate=False)
    return 0
