"""Find outliers and drift in logs of training runs, and look after the tables involved."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from runsieve.jobs import database, reporting
from runsieve.jobs.baselines import load_baseline
from runsieve.jobs.previews import preview_reports
from runsieve.jobs.publish import publish_runs
from runsieve.jobs.screening import screen_database
from runsieve.jobs.time_limit import DEFAULT_TIMEOUT_SECONDS
from runsieve.plans.registry import QUERIES
from runsieve.schema import CORRECTION_SCHEMA, EVALUATION_SCHEMA, RUN_SCHEMA
from runsieve.session import build_session, stream_defaults
from runsieve.sources.catalog import create_database
from runsieve.sources.json_lines import register_inferred_json
from runsieve.sources.landing import stream_run_files
from runsieve.sources.quoted_csv import register_inferred_csv
from runsieve.sources.stored import StoredTable
from runsieve.sources.tables import read_runs
from runsieve.streaming.alerts import OpenAlerts, OutlierAlerts
from runsieve.streaming.base import MAX_BATCH_BYTES, StreamJob, stream_parquet
from runsieve.streaming.drift import DriftAlerts
from runsieve.streaming.incidents import Incidents
from runsieve.streaming.ingest import RunIngest
from runsieve.streaming.profiles import AdaptiveScoring, RunningProfile
from runsieve.streaming.serving import EvaluationWindows, ServingGapAlerts

log = logging.getLogger("runsieve")

# Each streaming job, and the schema of each Parquet folder it follows; None is raw run files.
STREAM_JOBS = {
    "ingest": (RunIngest, [None]),
    "outlier-alerts": (OutlierAlerts, [RUN_SCHEMA]),
    "adaptive-scores": (AdaptiveScoring, [RUN_SCHEMA]),
    "profile": (RunningProfile, [RUN_SCHEMA]),
    "drift-alerts": (DriftAlerts, [RUN_SCHEMA]),
    "incidents": (Incidents, [RUN_SCHEMA]),
    "open-alerts": (OpenAlerts, [CORRECTION_SCHEMA]),
    "evaluation-windows": (EvaluationWindows, [EVALUATION_SCHEMA]),
    "serving-gaps": (ServingGapAlerts, [RUN_SCHEMA, EVALUATION_SCHEMA]),
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def _show(result: DataFrame, args: argparse.Namespace) -> None:
    result.show(args.rows, truncate=60)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one ready-made query over a data folder."""
    query = QUERIES[args.query]
    if "output" in inspect.signature(query).parameters:
        result = query(spark, args.data, args.output and f"{args.output}/tables")
    else:
        result = query(spark, args.data)
    if args.output:
        result = StoredTable(spark, f"{args.output}/result").replace(result)
    _show(result, args)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a data folder's runs as CSV files, in place of the previous copy."""
    publish_runs(read_runs(spark, args.data), args.folder)


def setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register a folder of raw or published run files as the database's run table."""
    database.set_up_runs_table(spark, args.database, args.folder)


def register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register another folder of CSV or JSON files with an inferred schema."""
    create_database(spark, args.database)
    if args.format == "csv":
        table = register_inferred_csv(spark, args.database, args.table, args.folder)
    else:
        table = register_inferred_json(spark, args.database, args.table, args.folder)
    table.printSchema()


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the standard reports on the registered run table, and one for each SQL file."""
    runs = database.read_runs_table(spark, args.database)
    statements = {path.stem: path.read_text() for path in args.sql}
    standard = reporting.build_standard_analyses(
        reporting.materialize_report_columns(runs)
    )
    analyses = standard | reporting.build_sql_analyses(spark, args.database, statements)
    limits = dict.fromkeys(analyses, args.time_limit) if args.time_limit else None
    outcomes = reporting.run_analyses(spark, analyses, args.output, time_limits=limits)
    _show(outcomes, args)
    if failures := outcomes.filter("status = 'FAILED'").count():
        raise RuntimeError(f"{failures} of the analyses failed")


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first rows and the size of each stored standard report."""
    for name, preview in preview_reports(spark, args.output, args.rows).items():
        print(name)
        _show(preview, args)


def from_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Go from a folder of run files to the stored reports in one step."""
    _show(
        reporting.run_report_pipeline(spark, args.folder, args.database, args.output),
        args,
    )


def explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a database's tables and preview the neighbours' CSV and JSON tables."""
    _show(database.explore_database(spark, args.database), args)


def screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the outliers in every numeric column of every table in a database."""
    _show(screen_database(spark, args.database), args)


def teardown(spark: SparkSession, args: argparse.Namespace) -> None:
    """Unregister the run table, keeping its files and the database."""
    database.tear_down_runs_table(spark, args.database)


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    job_type, _ = STREAM_JOBS[args.job]
    if job_type is OutlierAlerts:
        if not args.baseline:
            raise ValueError("outlier-alerts needs --baseline")
        return OutlierAlerts(spark, args.output, load_baseline(spark, args.baseline))
    job = job_type(spark, args.output)
    if job_type is OpenAlerts and args.data:
        job.open_initial_alerts(read_runs(spark, args.data))
    return job


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that land in a folder."""
    _, schemas = STREAM_JOBS[args.job]
    if len(args.landing) != len(schemas):
        raise ValueError(f"{args.job} follows {len(schemas)} landing folder(s)")
    streams = [
        (
            stream_parquet(spark, folder, schema, args.batch_bytes)
            if schema
            else stream_run_files(spark, folder, args.batch_bytes)
        )
        for folder, schema in zip(args.landing, schemas)
    ]
    with stream_defaults(spark):
        _build_stream_job(spark, args).start(
            *streams, interval=args.interval
        ).awaitTermination()


_OPTION_HELP = {
    "data": "folder with one NAME.parquet per table",
    "folder": "folder of data files",
    "database": "database in the session's catalog",
    "table": "name of the table",
    "output": "folder to store results in",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="runsieve", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument(
        "--rows", type=int, default=30, help="how many result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )

    def add(command: Command, *required: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in required:
            subparser.add_argument(
                f"--{option}", required=True, help=_OPTION_HELP[option]
            )
        return subparser

    running = add(run, "data")
    running.add_argument("query", choices=QUERIES, metavar="QUERY")
    running.add_argument("--output", help=_OPTION_HELP["output"])
    add(from_files, "folder", "database", "output")
    add(publish, "data", "folder")
    add(setup, "folder", "database")
    add(register, "folder", "database", "table").add_argument(
        "format", choices=["csv", "json"]
    )
    reports = add(report, "database", "output")
    reports.add_argument("sql", nargs="*", type=Path, metavar="FILE.sql")
    reports.add_argument(
        "--time-limit",
        nargs="?",
        type=float,
        const=DEFAULT_TIMEOUT_SECONDS,
        metavar="SECONDS",
        help="cancel an analysis after so long; %(const)g seconds if no number follows",
    )
    add(show, "output")
    add(explore, "database")
    add(screen, "database")
    add(teardown, "database")
    following = add(follow, "output")
    following.add_argument("job", choices=STREAM_JOBS)
    following.add_argument(
        "landing", nargs="+", help="for serving-gaps: runs, then evaluations"
    )
    following.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    following.add_argument("--batch-bytes", type=int, default=MAX_BATCH_BYTES)
    following.add_argument(
        "--baseline", help="for outlier-alerts: the tables of baseline_stats"
    )
    following.add_argument(
        "--data", help="for open-alerts: the data folder with the starting runs"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, query in QUERIES.items():
            print(f"{name:33}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    config = dict(setting.split("=", 1) for setting in args.conf)
    try:
        args.command(spark or build_session(args.master, config), args)
    except (FileNotFoundError, PySparkException, RuntimeError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
