"""Command-line interface to run the pipeline, read a mart page, score reports, or run a single query."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from milepost.bronze import queries as bronze_queries
from milepost.bronze.ingest import read_bronze
from milepost.gold import paging
from milepost.gold import queries as gold_queries
from milepost.gold.marts import MARTS
from milepost.gold.serving import read_page
from milepost.ml import queries as ml_queries
from milepost.ml.model import SeverityModel
from milepost.ml.promotion import ModelVersions
from milepost.ml.scoring import score_reports
from milepost.plans import daily_run, incremental_run
from milepost.plans.settings import RunSettings, get_bronze_path, get_mart_target
from milepost.reports import queries as report_queries
from milepost.silver import queries as silver_queries
from milepost.sources.targets import SqlDatabase
from milepost.spatial import queries as spatial_queries

PASSWORD_ENV_VAR = "MILEPOST_JDBC_PASSWORD"

_QUERY_MODULES = (
    bronze_queries,
    silver_queries,
    gold_queries,
    report_queries,
    spatial_queries,
    ml_queries,
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (
        daily_run.StepError,
        AnalysisException,
        FileNotFoundError,
        ValueError,
    ) as error:
        raise SystemExit(f"milepost: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="milepost", description="Road-accident analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command("run", _run)
    catch_up = add_command("catch-up", _catch_up)
    for subparser in (run, catch_up):
        subparser.add_argument(
            "--source", required=True, help="folder of the dd-MM-yyyy.csv files"
        )
        subparser.add_argument(
            "--lake",
            required=True,
            help="folder for the layers, the models and the record of steps",
        )
        subparser.add_argument(
            "--jdbc-url", help="publish the marts to this database instead of the lake"
        )
        subparser.add_argument(
            "--numbered-marts",
            action="store_true",
            help="store row_no, to read pages without a sort",
        )
        subparser.add_argument(
            "--silver-database",
            default="silver",
            help="catalog database of the Silver tables",
        )
        subparser.add_argument(
            "--replace-days", action="store_true", help="let files replace stored days"
        )
    run.add_argument(
        "--steps", nargs="+", choices=daily_run.STEP_NAMES, default=daily_run.STEP_NAMES
    )
    run.add_argument(
        "--resume",
        action="store_true",
        help="skip the steps that an earlier run finished",
    )
    run.add_argument(
        "--cumulative-bronze",
        action="store_true",
        help="let the newest day's folder hold all days",
    )
    run.add_argument(
        "--id-buckets",
        type=int,
        metavar="N",
        help="bucket Silver by id, to join it without a shuffle",
    )

    page = add_command("page", _page)
    page.add_argument("route", choices=[mart.route for mart in MARTS])
    page.add_argument("--limit", type=int, default=paging.DEFAULT_LIMIT)
    pagination_group = page.add_mutually_exclusive_group()
    pagination_group.add_argument("--offset", type=int, default=paging.DEFAULT_OFFSET)
    pagination_group.add_argument(
        "--after",
        type=json.loads,
        metavar="KEY",
        help="the last key seen, as a JSON list",
    )
    source_group = page.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--lake", help="read the marts of this lake folder")
    source_group.add_argument("--jdbc-url", help="read the marts of this database")

    for subparser in (run, catch_up, page):
        subparser.add_argument(
            "--jdbc-option",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=f"a JDBC option such as user=NAME; the password is taken from ${PASSWORD_ENV_VAR}",
        )

    score = add_command("score", _score)
    score.add_argument(
        "--lake", required=True, help="lake folder whose Bronze is scored"
    )
    score.add_argument(
        "--model",
        required=True,
        help="folder of a saved model, or of versions of which one is live",
    )
    score.add_argument(
        "--since",
        type=date.fromisoformat,
        metavar="DAY",
        help="first delivery day to score",
    )
    score.add_argument(
        "--output", required=True, help="new Parquet folder for the predictions"
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=available_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--data", required=True, help="folder that holds the tables as NAME.parquet"
    )
    query.add_argument(
        "--output",
        help="new Parquet folder for the result; without it the first rows are shown",
    )

    add_command("list", _list)
    return parser


def _get_spark_session(lasting_catalog: bool = False) -> SparkSession:
    builder = SparkSession.builder.appName("milepost")
    if lasting_catalog:
        builder = builder.enableHiveSupport()
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _get_database(arguments: argparse.Namespace) -> SqlDatabase | None:
    if not arguments.jdbc_url:
        return None
    options = dict(option.partition("=")[::2] for option in arguments.jdbc_option)
    if PASSWORD_ENV_VAR in os.environ:
        options["password"] = os.environ[PASSWORD_ENV_VAR]
    return SqlDatabase(arguments.jdbc_url, options)


def _run(arguments: argparse.Namespace) -> None:
    """Take the CSV drops through Bronze, Silver, the marts and training."""
    settings = RunSettings(
        arguments.source,
        arguments.lake,
        silver_database=arguments.silver_database,
        marts=_get_database(arguments),
        cumulative_bronze=arguments.cumulative_bronze,
        replace_days=arguments.replace_days,
        id_buckets=arguments.id_buckets,
        numbered_marts=arguments.numbered_marts,
    )
    reports = daily_run.run(
        _get_spark_session(lasting_catalog=True),
        settings,
        arguments.steps,
        arguments.resume,
    )
    print(daily_run.format_reports(reports))


def _catch_up(arguments: argparse.Namespace) -> None:
    """Add only the new drops to Bronze, Silver and the marts."""
    settings = RunSettings(
        arguments.source,
        arguments.lake,
        silver_database=arguments.silver_database,
        marts=_get_database(arguments),
        replace_days=arguments.replace_days,
        numbered_marts=arguments.numbered_marts,
    )
    print(
        daily_run.format_reports(
            incremental_run.catch_up(_get_spark_session(lasting_catalog=True), settings)
        )
    )


def _page(arguments: argparse.Namespace) -> None:
    """Print one page of a stored mart as JSON."""
    target = _get_database(arguments) or get_mart_target(arguments.lake)
    page = read_page(
        _get_spark_session(),
        target,
        arguments.route,
        arguments.limit,
        arguments.offset,
        arguments.after,
    )
    print(
        json.dumps(
            [row.asDict() for row in page.orderBy("row_no").collect()],
            default=str,
            ensure_ascii=False,
        )
    )


def _score(arguments: argparse.Namespace) -> None:
    """Predict the severity of Bronze's reports with a saved model."""
    spark = _get_spark_session()
    reports = read_bronze(spark, get_bronze_path(arguments.lake))
    if arguments.since:
        reports = reports.filter(reports["situation_date"] >= arguments.since)
    registry = ModelVersions(spark, arguments.model)
    model = (
        registry.load(live_version)
        if (live_version := registry.live())
        else SeverityModel.load(spark, arguments.model)
    )
    score_reports(model, reports).write.parquet(arguments.output)


def _query(arguments: argparse.Namespace) -> None:
    """Run one query on the Parquet tables of a data folder."""
    result = available_queries()[arguments.name](_get_spark_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _list(_arguments: argparse.Namespace) -> None:
    """List the queries."""
    for name, function in available_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
