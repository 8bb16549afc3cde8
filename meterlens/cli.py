"""Command-line entry points for running jobs with `python -m meterlens` or `spark-submit`."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterlens.config import DAY_KEY, DEFAULT_SPLIT, FIRST_VERSION, LABEL, SPLIT, Split
from meterlens.errors import MeterlensError
from meterlens.jobs import (
    end_to_end,
    experiments,
    exports,
    forecast,
    ingest,
    prepare,
    train,
)
from meterlens.jobs.daily_data import DailyData
from meterlens.jobs.merge import DailyTable
from meterlens.models.linear import DEFAULT_LASSO, Lasso
from meterlens.models.store import load_registry
from meterlens.operators.cleaning import CleaningParams
from meterlens.operators.columns import get_value_columns
from meterlens.operators.registry import LATEST
from meterlens.plans import named_queries
from meterlens.session import build_session
from meterlens.sources.daily_csv import scan_daily_files
from meterlens.sources.tables import read_table
from meterlens.sources.workbooks import FILE_PREFIX, FILE_SUFFIX, scan_workbook_files
from meterlens.sources.workspace import store
from meterlens.streaming.closings import DailyClosings, WorkbookArrivals
from meterlens.streaming.features import RollingFeatures
from meterlens.streaming.feeds import follow_table
from meterlens.streaming.forecasts import ForecastErrors, NextDayForecast
from meterlens.streaming.quality import FeedQuality

log = logging.getLogger(__name__)

_PREVIEW_ROW_COUNT = 10
_TRAINERS = {
    "train": train.train_forecaster,
    "all": train.refit_and_register,
    "per-plant": train.train_per_plant,
}
_STREAMS = {
    "daily-closings": DailyClosings,
    "workbook-arrivals": WorkbookArrivals,
    "rolling-features": RollingFeatures,
    "next-day-forecast": NextDayForecast,
    "forecast-errors": ForecastErrors,
    "feed-quality": FeedQuality,
}

_ARGUMENTS = {
    "workbooks": {
        "help": f"any .xlsx file, or a folder of {FILE_PREFIX}*.xlsx with a plant_id=N folder per plant"
    },
    "files": {
        "help": "a .csv file, or a folder of them with a plant_id=N folder per plant"
    },
    "data": {
        "help": "a folder of input tables, such as the one that ingest or import-csv writes"
    },
    "rows": {"help": "a Parquet table like sheet_rows"},
    "examples": {
        "help": "a Parquet table of unscaled, labelled examples, such as the dataset that prepare writes"
    },
    "models": {"help": "the folder of the model registry"},
    "log": {"help": "the folder of the experiment log"},
    "output": {"help": "the folder to write below"},
    "query": {
        "choices": list(named_queries()),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": list(_STREAMS)},
    "--train-through": {
        "type": int,
        "default": DEFAULT_SPLIT.train_through,
        "help": "the last training year",
    },
    "--test-year": {
        "type": int,
        "default": DEFAULT_SPLIT.test_year,
        "help": "the hold-out year",
    },
    "--alpha": {
        "type": float,
        "default": DEFAULT_LASSO.alpha,
        "help": "the Lasso penalty",
    },
    "--fit": {
        "choices": list(_TRAINERS),
        "default": "train",
        "help": "the rows that a released model is fitted on",
    },
    "--as-version": {"default": FIRST_VERSION, "help": "the version to register"},
    "--version": {"default": LATEST, "help": "the model version to use"},
    "--prepared": {
        "help": "the output of prepare, to clean meters exactly as they were cleaned for training"
    },
    "--models": {
        "help": "the model registry of next-day-forecast, if it is not among the input tables"
    },
    "--every": {
        "help": "keep running with a batch at this interval, such as '1 hour'; else catch up and stop"
    },
}
_SPLIT_OPTIONS = ("--train-through", "--test-year")


def _split(args: Namespace) -> Split:
    return Split(args.train_through, args.test_year)


def _resolve_file_prefix(args: Namespace) -> str:
    """Return the file name prefix to filter on, or an empty string if the path names a single workbook."""
    return "" if args.workbooks.endswith(FILE_SUFFIX) else FILE_PREFIX


def _load_cleaning(spark: SparkSession, args: Namespace) -> CleaningParams | None:
    return (
        prepare.PreparedData(spark, args.prepared).cleaning() if args.prepared else None
    )


def _load_examples(spark: SparkSession, args: Namespace) -> tuple[DataFrame, list[str]]:
    examples = spark.read.parquet(args.examples)
    return examples, get_value_columns(examples, (*DAY_KEY, SPLIT, LABEL))


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the daily table from workbooks."""
    cells = ingest.build_daily_table(
        scan_workbook_files(spark, args.workbooks),
        args.output,
        _resolve_file_prefix(args),
    )
    return DailyData.publish(cells, args.output).days


def _import_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the daily table from CSV exports."""
    cells = ingest.import_daily_files(scan_daily_files(spark, args.files), args.output)
    return DailyData.publish(cells, args.output).days


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert closing readings into a stored daily table, which starts as a copy of the given one."""
    data = DailyData.load(spark, args.data).with_every_meter()
    table = DailyTable(spark, args.output, data.catalog)
    table.seed(data.days)
    table.merge(read_table(spark, args.rows, "sheet_rows"))
    return table.read()


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the exploratory report on a daily table."""
    return exports.profile_all_meters(DailyData.load(spark, args.data), args.output)


def _explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the report together with the tables behind all exploratory charts."""
    return exports.explore(DailyData.load(spark, args.data), args.output)


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a daily table as CSV under its spreadsheet names."""
    return exports.export_all_meters(DailyData.load(spark, args.data), args.output)


def _prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn a daily table into selected and scaled train and test sets."""
    data = DailyData.load(spark, args.data)
    return prepare.prepare_training_data(
        data.days, args.output, data.roles, _split(args)
    ).dataset()


def _compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank five regressors by their hold-out error."""
    return experiments.compare_models(
        *_load_examples(spark, args), args.log, split=_split(args)
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit, measure and register the Lasso."""
    return _TRAINERS[args.fit](
        *_load_examples(spark, args),
        args.models,
        args.as_version,
        Lasso(args.alpha),
        _split(args),
    )


def _forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score new workbooks with the registered models."""
    registry, model_files = load_registry(spark, args.models)
    data = DailyData.load(spark, args.data)
    return forecast.forecast_next_day(
        scan_workbook_files(spark, args.workbooks),
        data.catalog,
        registry,
        model_files,
        args.output,
        version=args.version,
        roles=data.roles,
        cleaning=_load_cleaning(spark, args),
        prefix=_resolve_file_prefix(args),
    )


def _run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Go from workbooks to forecasts, resuming after the last finished stage."""
    workbooks = scan_workbook_files(spark, args.workbooks)
    return end_to_end.run_forecast_pipeline(
        workbooks, args.output, _split(args), prefix=_resolve_file_prefix(args)
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the result of a named query."""
    return store(
        named_queries()[args.query](spark, args.data), f"{args.output}/{args.query}"
    )


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a streaming job on the files that land in the folders of the input tables."""
    job_cls = _STREAMS[args.stream]
    job_kwargs = (
        {"models_dir": args.models, "cleaning": _load_cleaning(spark, args)}
        if job_cls is NextDayForecast
        else {}
    )
    job = job_cls.for_tables(spark, args.output, args.data, **job_kwargs)
    stream = job.subscribe(partial(follow_table, spark, args.data))
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(stream, **trigger).awaitTermination()
    return job.result()


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], DataFrame], Sequence[str]]
] = {
    "ingest": (_ingest, ("workbooks", "output")),
    "import-csv": (_import_csv, ("files", "output")),
    "merge": (_merge, ("data", "rows", "output")),
    "profile": (_profile, ("data", "output")),
    "explore": (_explore, ("data", "output")),
    "export": (_export, ("data", "output")),
    "prepare": (_prepare, ("data", "output", *_SPLIT_OPTIONS)),
    "compare": (_compare, ("examples", "log", *_SPLIT_OPTIONS)),
    "train": (
        _train,
        ("examples", "models", "--fit", "--alpha", "--as-version", *_SPLIT_OPTIONS),
    ),
    "forecast": (
        _forecast,
        ("workbooks", "data", "models", "output", "--version", "--prepared"),
    ),
    "run-all": (_run_all, ("workbooks", "output", *_SPLIT_OPTIONS)),
    "query": (_query, ("query", "data", "output")),
    "stream": (
        _stream,
        ("stream", "data", "output", "--every", "--models", "--prepared"),
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "meterlens", description="Meter analytics and refrigeration forecasts."
    )
    parser.add_argument(
        "--preview", action="store_true", help="print the first rows of the result"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = args.job(SparkSession.getActiveSession() or build_session(), args)
    except MeterlensError as error:
        log.error("%s", error)
        return 1
    if args.preview:
        result.show(_PREVIEW_ROW_COUNT)
    return 0
