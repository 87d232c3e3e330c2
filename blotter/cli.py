"""Run Blotter jobs and queries from the command line."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.splits import HOLDOUT_START
from blotter.plans import (
    city_forecast,
    exploration,
    hotspots,
    ingest,
    preparation,
    report,
    study,
)
from blotter.plans.revisions import CaseStore
from blotter.queries.catalogue import QUERIES, writes_output
from blotter.session import build_session
from blotter.sources.holiday_calendar import federal_holiday_rules
from blotter.sources.schemas import CASE_FILES, TABLES
from blotter.sources.tables import read_parquet, write_table
from blotter.streaming.arrivals import stream_cases
from blotter.streaming.jobs import (
    AnomalyAlerts,
    CaseIngest,
    DailyCounts,
    DashboardTotals,
)
from blotter.streaming.suggestions import OffenceSuggestionScorer

# Jobs grouped by input: a CSV directory, the cases, or the cases and holiday rules.
_CSV_JOBS = {
    "validate": ingest.validate_folder,
    "ingest": ingest.ingest_exports,
    "convert": ingest.convert_csv,
}
_CASE_JOBS = {
    "explore": exploration.explore,
    "prepare": preparation.prepare_all,
    "select-forecaster": city_forecast.select_and_forecast,
    "hotspots": hotspots.forecast_hotspots,
    "study": study.run_study,
}
_HOLIDAY_JOBS = {
    "report": report.write_report,
    "compare-forecasters": city_forecast.compare_forecasters,
}
_STREAMING_JOBS = {
    "ingest": CaseIngest,
    "counts": DailyCounts,
    "alerts": AnomalyAlerts,
    "dashboard": DashboardTotals,
    "suggestions": OffenceSuggestionScorer,
}

_PATH_HELP = {
    "cases": "Parquet file or folder of cases",
    "csv_dir": "folder of CSV files with headers",
    "data_dir": "folder that holds the tables as <name>.parquet",
    "model_dir": "output folder of select-forecaster",
    "out_dir": "folder for the results",
    "revisions": "Parquet file or folder of case revisions",
    "store_dir": "folder of the yearly case store",
    "study_dir": "output folder of a finished study",
}

Arguments = argparse.Namespace


def _job_options(args: Arguments) -> dict[str, object]:
    return {name: getattr(args, name) for name in ("cutoff", "trees") if name in args}


def _run_csv_job(
    job: Callable[..., DataFrame], spark: SparkSession, args: Arguments
) -> DataFrame:
    return job(spark, args.csv_dir, args.out_dir)


def _run_case_job(
    job: Callable[..., DataFrame], spark: SparkSession, args: Arguments
) -> DataFrame:
    return job(
        read_parquet(spark, args.cases, CASE_FILES), args.out_dir, **_job_options(args)
    )


def _run_holiday_job(
    job: Callable[..., DataFrame], spark: SparkSession, args: Arguments
) -> DataFrame:
    if args.holidays:
        rules_df = read_parquet(spark, args.holidays, TABLES["holiday_rules"])
    else:
        rules_df = federal_holiday_rules(spark)
    return job(
        read_parquet(spark, args.cases, CASE_FILES),
        rules_df,
        args.out_dir,
        **_job_options(args),
    )


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the built-in queries shown by `list`."""
    query_kwargs = {"out_dir": args.out_dir} if writes_output(args.name) else {}
    result_df = QUERIES[args.name](spark, args.data_dir, **query_kwargs)
    return (
        write_table(result_df, f"{args.out_dir}/result") if args.out_dir else result_df
    )


def _create_store(spark: SparkSession, args: Arguments) -> DataFrame:
    """Create a yearly case store, with one row per case, that revisions can be merged into."""
    store = CaseStore(spark, args.store_dir)
    store.create(read_parquet(spark, args.cases, CASE_FILES))
    return store.read()


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a batch of new, corrected and withdrawn cases into the store. Safe to rerun if interrupted."""
    store = CaseStore(spark, args.store_dir)
    store.merge(read_parquet(spark, args.revisions, TABLES["case_revisions"]))
    return store.read()


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact the merged batches into the store so that reads need only a plain scan."""
    store = CaseStore(spark, args.store_dir)
    store.compact()
    return store.read()


def _run_outlook(spark: SparkSession, args: Arguments) -> DataFrame:
    outlooks_df = city_forecast.issue_outlooks(
        read_parquet(spark, args.cases, CASE_FILES), args.model_dir, args.cutoff
    )
    return write_table(outlooks_df, f"{args.out_dir}/outlooks")


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict offences and flag anomalies for new cases using the models from a completed study."""
    scores_df = study.score_new_cases(
        read_parquet(spark, args.cases, CASE_FILES), args.study_dir
    )
    return write_table(scores_df, f"{args.out_dir}/scores")


def _run_streaming_job(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on case files arriving in a directory, resuming from its last checkpoint."""
    job = _STREAMING_JOBS[args.job](spark, args.out_dir)
    if isinstance(job, (AnomalyAlerts, OffenceSuggestionScorer)):
        job.learn(read_parquet(spark, args.history or args.cases, CASE_FILES))
    job.start(stream_cases(spark, args.cases), args.every).awaitTermination()
    return job.read()


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[..., DataFrame],
        *path_args: str,
        wraps: Callable | None = None,
    ):
        job_func = wraps or handler
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(job_func).replace("%", "%%"),
            description=inspect.getdoc(job_func),
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_HELP[path_arg])
        params = inspect.signature(job_func).parameters
        if "trees" in params:
            subparser.add_argument(
                "--trees",
                type=int,
                default=params["trees"].default,
                help="by default %(default)s",
            )
        if "cutoff" in params:
            cutoff_help = "first test day, as YYYY-MM-DD; by default %(default)s"
            subparser.add_argument(
                "--cutoff",
                type=dt.date.fromisoformat,
                default=HOLDOUT_START,
                help=cutoff_help,
            )
        return subparser

    subparsers.add_parser("list", help="Name and describe the ready-made queries.")
    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="name of the query"
    )
    query.add_argument("data_dir", help=_PATH_HELP["data_dir"])
    query.add_argument("out_dir", nargs="?", help=_PATH_HELP["out_dir"])

    for name, job in _CSV_JOBS.items():
        add_command(name, partial(_run_csv_job, job), "csv_dir", "out_dir", wraps=job)
    add_command("create-store", _create_store, "cases", "store_dir")
    add_command("merge", _merge, "revisions", "store_dir")
    add_command("compact", _compact, "store_dir")
    for name, job in _CASE_JOBS.items():
        add_command(name, partial(_run_case_job, job), "cases", "out_dir", wraps=job)
    for name, job in _HOLIDAY_JOBS.items():
        forecast = add_command(
            name, partial(_run_holiday_job, job), "cases", "out_dir", wraps=job
        )
        forecast.add_argument(
            "--holidays",
            help="Parquet table of holiday rules; by default Mexico's federal ones",
        )
    add_command(
        "outlook",
        _run_outlook,
        "cases",
        "model_dir",
        "out_dir",
        wraps=city_forecast.issue_outlooks,
    )
    add_command("score", _score, "cases", "study_dir", "out_dir")

    watch = add_command("watch", _run_streaming_job, "cases", "out_dir")
    watch.add_argument(
        "--job", choices=_STREAMING_JOBS, required=True, help="what to keep current"
    )
    watch.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; by default catch up once",
    )
    watch.add_argument(
        "--history",
        help="cases that alerts and suggestions learn from; by default the watched ones",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:34}{_get_doc_summary(query)}" for name, query in QUERIES.items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    args.run(build_session(args.master), args).show(args.show)
