"""Command-line interface. Exits with 0 on success, 1 on a failed load or check, and 2 on a usage error."""

import argparse
import datetime as dt
import logging
import os
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.catalog import all_queries
from marketstrata.incremental.refresh import DERIVED_FROM, apply_batch
from marketstrata.ingest import failures
from marketstrata.ingest.loads import EmptyLoadError, load_news, load_prices
from marketstrata.models.store import SUMMARY
from marketstrata.models.views import read_model
from marketstrata.plans.build import build_models
from marketstrata.plans.compaction import compact
from marketstrata.plans.daily import run_daily, run_daily_incrementally
from marketstrata.plans.rollback import Period, roll_back
from marketstrata.quality.gate import QualityError, validate
from marketstrata.quality.structure import (
    FAILURES_TABLE,
    MODEL_CONSTRAINTS,
    get_failing_rows,
    format_test_results,
    run_model_tests,
)
from marketstrata.serving import dashboard, pages
from marketstrata.session import build_session, create_local_df
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import LAYERS, Lake
from marketstrata.sources.landing import LandingReader
from marketstrata.sources.schemas import SCHEMAS
from marketstrata.sources.tables import MissingTable, UpdateConflict
from marketstrata.streaming import jobs

ACCESS_KEY_ENV_VAR = "MARKETSTRATA_NEWS_KEY"

# Folders required by commands. Each is set with --name or the environment variable MARKETSTRATA_NAME.
FOLDER_HELP = {
    "input": "folder of input tables",
    "lake": "root folder of the lake",
    "output": "folder to write to; it must not hold the result yet",
}
STREAMING_JOBS = {
    "ingest-prices": lambda inputs, lake: jobs.ingest_prices(
        inputs, lake, _access_key()
    ),
    "ingest-news": lambda inputs, lake: jobs.ingest_news(inputs, lake, _access_key()),
    "models": lambda inputs, lake: jobs.maintain_models(
        inputs, lake, LAYERS["raw"], DERIVED_FROM.keys()
    ),
    "coverage": jobs.track_coverage,
    "quality": jobs.monitor_quality,
}


def _access_key() -> str:
    """Read the access key from the environment only, since arguments show up in process lists and job logs."""
    return os.environ.get(ACCESS_KEY_ENV_VAR, "")


def _inputs(spark: SparkSession, args: argparse.Namespace) -> InputReader:
    reader_cls = LandingReader if args.landed_files else InputReader
    return reader_cls(spark, args.input, args.run_date, args.files_per_batch)


def _print_lines(lines: Iterable[str]) -> None:
    for line in lines:
        print(line)


def _print_rows(df: DataFrame) -> None:
    """Print rows as JSON lines, fetching one partition at a time."""
    json_df = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    _print_lines(line for (line,) in json_df.toLocalIterator())


def _daily_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load both feeds, update the models, and run the structural tests and quality checks."""
    inputs = _inputs(spark, args)
    lake = Lake(spark, args.lake)
    run_pipeline = run_daily_incrementally if args.mode == "incremental" else run_daily
    report = run_pipeline(
        inputs, lake, _access_key(), gated=args.gated or args.mode == "gated"
    )
    _print_lines(report.lines())
    if not report.ok:
        raise QualityError("The daily run failed its checks.")


def _load_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append landed price files to the raw table."""
    inputs = _inputs(spark, args)
    lake = Lake(spark, args.lake).with_history(inputs)
    _print_lines(
        load_prices(
            lake, inputs.read("price_fetches"), _access_key(), args.allow_empty
        ).lines()
    )


def _load_news(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append landed news responses to the raw table."""
    inputs = _inputs(spark, args)
    lake = Lake(spark, args.lake).with_history(inputs)
    _print_lines(
        load_news(
            lake, inputs.read("news_responses"), _access_key(), args.allow_empty
        ).lines()
    )


def _load_failures(spark: SparkSession, args: argparse.Namespace) -> None:
    """List every ticker with a failed request, and the reason."""
    failed = failures.failed_requests(Lake(spark, args.lake))
    _print_lines(
        failures.format_failure_report(
            failed.where(F.col("run_date") == args.run_date)
            if args.run_date
            else failed
        )
    )


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the rows loaded in a period to quarantine, and repair the gold tables."""
    for table, count in roll_back(
        Lake(spark, args.lake), Period(args.start, args.end)
    ).items():
        print(f"{table}: {count} rows withdrawn")


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the gold tables from the lake's raw tables."""
    build_models(Lake(spark, args.lake)).show(truncate=False)


def _test_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the structural tests on a built lake."""
    models = {
        name: read_model(Lake(spark, args.lake), name) for name in MODEL_CONSTRAINTS
    }
    results = run_model_tests(models, _inputs(spark, args).read("ticker_universe"))
    print(format_test_results(results))
    if not all(result.passed for result in results):
        raise QualityError("A model test failed.")


def _test_failures(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store and list the rows of a built lake that fail a structural test."""
    lake = Lake(spark, args.lake)
    models = {name: read_model(lake, name) for name in MODEL_CONSTRAINTS}
    failing_rows = lake.table(FAILURES_TABLE).overwrite(
        get_failing_rows(models, _inputs(spark, args).read("ticker_universe"))
    )
    _print_rows(failing_rows.orderBy("model", "test", "column_name", "ticker", "date"))
    if not failing_rows.isEmpty():
        raise QualityError("A model test failed.")


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the stored daily summary against the quality rules."""
    result = validate(Lake(spark, args.lake).read(SUMMARY))
    print(result)
    result.enforce()


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one ticker's page, or a part of the dashboard, as JSON lines."""
    lake = Lake(spark, args.lake)
    if args.page in pages.PAGES:
        _print_rows(pages.PAGES[args.page].read(lake, args.ticker, args.upper_case))
        return
    table = "ticker_universe"
    universe = (
        _inputs(spark, args).read(table)
        if args.input
        else create_local_df(spark, [], SCHEMAS[table])
    )
    df = dashboard.PARTS[args.page](dashboard.Dashboard(lake, universe, args.ticker))
    sort_cols = (
        column for column in ("ticker", "section", "position") if column in df.columns
    )
    _print_rows(pages.apply_column_case(df.orderBy(*sort_cols), args.upper_case))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query over the lake's models and quarantine tables, and write its result as Parquet."""
    result = pages.read_sql(
        Lake(spark, args.lake), args.query, dict(args.bind), args.upper_case
    )
    result.write.mode("errorifexists").parquet(args.output)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the raw rows in the input folder to an incrementally maintained lake."""
    inputs = _inputs(spark, args)
    batch = {
        name: (
            inputs.read(name)
            if inputs.has(name)
            else create_local_df(spark, [], SCHEMAS[name])
        )
        for name in LAYERS["raw"]
    }
    apply_batch(Lake(spark, args.lake), batch, DERIVED_FROM.keys())


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that land in the input folder."""
    writer = STREAMING_JOBS[args.job](_inputs(spark, args), Lake(spark, args.lake))
    if args.every:
        jobs.start_periodic_query(writer, args.every).awaitTermination()
    else:
        jobs.run_available_now(writer)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the latest record versions in the lake's raw tables to a new input folder."""
    for name in LAYERS["raw"]:
        print(
            f"{name}: {compact(Lake(spark, args.lake), name, InputReader(spark, args.output)).count()} rows kept"
        )


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the data folders that recent table versions no longer reference. Nothing is deleted."""
    for table in Lake(spark, args.lake).tables():
        for folder in table.unused_folders(args.keep_versions):
            print(folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on the input folder, and write its result as Parquet."""
    all_queries()[args.name](spark, args.input).write.mode("errorifexists").parquet(
        args.output
    )


@dataclass(frozen=True)
class Command:
    run: Callable[[SparkSession, argparse.Namespace], None]
    folders: Sequence[str]
    options: dict[str, dict[str, Any]] = field(default_factory=dict)


_NAMED_VALUES = {
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("NAME", "VALUE"),
}
_LANDED_FILES = {
    "--landed-files": {
        "action": "store_true",
        "help": "the input folder holds CSV and JSON files",
    }
}
_LOAD_OPTIONS = {
    "--run-date": {
        "type": dt.date.fromisoformat,
        "help": "load only this run's answers",
    },
    **_LANDED_FILES,
}
_ALLOW_EMPTY = {
    "--allow-empty": {
        "action": "store_true",
        "help": "store the failures even if no answer has a row",
    }
}
_UPPER_CASE = {
    "--upper-case": {"action": "store_true", "help": "give column names in upper case"}
}
_MODE_HELP = "rebuild gold (the default), rebuild it but publish only if all checks pass, or rewrite changed months"

COMMANDS = {
    "daily-run": Command(
        _daily_run,
        ("input", "lake"),
        {
            "--mode": {
                "choices": ("rebuild", "gated", "incremental"),
                "help": _MODE_HELP,
            },
            "--gated": {
                "action": "store_true",
                "help": "in any mode, publish only if all checks pass",
            },
            **_LOAD_OPTIONS,
        },
    ),
    "load-prices": Command(
        _load_prices, ("input", "lake"), _LOAD_OPTIONS | _ALLOW_EMPTY
    ),
    "load-news": Command(_load_news, ("input", "lake"), _LOAD_OPTIONS | _ALLOW_EMPTY),
    "load-failures": Command(
        _load_failures,
        ("lake",),
        {"--run-date": {"type": dt.date.fromisoformat, "help": "only this run's"}},
    ),
    "rollback": Command(
        _rollback,
        ("lake",),
        {
            "start": {
                "type": dt.date.fromisoformat,
                "help": "the first UTC day whose loads are withdrawn",
            },
            "end": {
                "type": dt.date.fromisoformat,
                "help": "the first later day whose loads stay",
            },
        },
    ),
    "build": Command(_build, ("lake",)),
    "test-models": Command(_test_models, ("input", "lake"), _LANDED_FILES),
    "test-failures": Command(_test_failures, ("input", "lake"), _LANDED_FILES),
    "validate": Command(_validate, ("lake",)),
    "serve": Command(
        _serve,
        ("lake",),
        {
            "page": {"choices": [*pages.PAGES, *dashboard.PARTS]},
            "--ticker": {
                "help": "by default the first that has bars for a page, and all for the dashboard"
            },
            "--input": {
                "help": "folder with the tracked tickers, which are listed while the lake has no bars"
            },
            **_LANDED_FILES,
            **_UPPER_CASE,
        },
    ),
    "sql": Command(
        _sql,
        ("lake", "output"),
        {
            "query": {"help": "SQL text, with :name for each parameter"},
            "--bind": {"help": "the value of a parameter", **_NAMED_VALUES},
            **_UPPER_CASE,
        },
    ),
    "refresh": Command(_refresh, ("input", "lake")),
    "stream": Command(
        _stream,
        ("input", "lake"),
        {
            "job": {"choices": STREAMING_JOBS},
            "--every": {
                "help": "keep running at this interval, such as '5 minutes'; by default catch up and stop"
            },
            "--files-per-batch": {
                "type": int,
                "help": "work through a backlog in batches of this many files",
            },
            **_LANDED_FILES,
        },
    ),
    "compact": Command(_compact, ("lake", "output")),
    "unused": Command(
        _list_unused_folders,
        ("lake",),
        {"--keep-versions": {"type": int, "default": 2}},
    ),
    "query": Command(
        _query,
        ("input", "output"),
        {"name": {"choices": sorted(all_queries()), "metavar": "NAME"}},
    ),
}


def _env_var_name(folder: str) -> str:
    return f"MARKETSTRATA_{folder.upper()}"


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse the arguments. If required settings are missing, exit with a usage error that lists them."""
    parser = argparse.ArgumentParser(prog="marketstrata", description=__doc__)
    parser.add_argument(
        "--conf",
        help="a Spark setting, which overrides the library's default",
        **_NAMED_VALUES,
    )
    parser.set_defaults(
        job=None, landed_files=False, run_date=None, files_per_batch=None
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        for folder in command.folders:
            subparser.add_argument(
                f"--{folder}",
                default=os.environ.get(_env_var_name(folder)),
                help=FOLDER_HELP[folder],
            )
        for option, kwargs in command.options.items():
            subparser.add_argument(option, **kwargs)

    args = parser.parse_args(argv)
    missing = [
        f"--{name} or {_env_var_name(name)}"
        for name in COMMANDS[args.command].folders
        if not getattr(args, name)
    ]
    requires_access_key = (
        args.command in ("daily-run", "load-news") or args.job == "ingest-news"
    )
    if requires_access_key and not _access_key():
        missing.append(ACCESS_KEY_ENV_VAR)
    if missing:
        parser.error(f"missing required settings: {'; '.join(missing)}")
    return args


def main(argv: Sequence[str] | None = None) -> int:
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketstrata").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(settings=dict(args.conf))
    try:
        COMMANDS[args.command].run(spark, args)
    except (
        AnalysisException,
        EmptyLoadError,
        MissingTable,
        QualityError,
        UpdateConflict,
        pages.UnknownTickerError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
