"""The command line: run the daily job, read the dashboard's data, use SQL or run a named plan."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callcast.functions.clock import date_or_today
from callcast.jobs.ingest import import_calls
from callcast.jobs.refresh import read_published_views, refresh
from callcast.models.sql_function import register
from callcast.operators import dashboard
from callcast.operators.serving import (
    BUCKET_HOURS,
    OPENING_DISTRICTS,
    OPENING_PRIORITIES,
    with_headings,
)
from callcast.plans.catalog import PLANS
from callcast.runtime import build_session
from callcast.sources.live import FeedClient
from callcast.sources.pulls import SavedFeed
from callcast.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.action is None:
        for name, plan in PLANS.items():
            print(f"{name:32}{inspect.getdoc(plan)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("callcast").setLevel(logging.INFO)
    # Use the Hive catalog so that tables persist after the process exits.
    settings = (
        {"spark.sql.catalogImplementation": "hive"} if arguments.namespace else {}
    )
    result = arguments.action(build_session(settings=settings), arguments)
    if result is None:
        return
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=60)


def _run_import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    import_calls(
        _create_warehouse(spark, arguments), spark.read.parquet(arguments.calls)
    )


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.feed_url:
        feed = partial(FeedClient().pages_since, spark, arguments.feed_url)
    else:
        feed = SavedFeed.open(spark, arguments.feed_dir).pages
    refresh(
        _create_warehouse(spark, arguments),
        feed,
        date_or_today(arguments.today),
        strict=arguments.strict,
        full_refresh=arguments.full_refresh,
        all_fields=not arguments.declared_fields,
        retry_wait_seconds=60 * arguments.retry_minutes,
    )


def _build_view(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    actuals, forecasts = read_published_views(_create_warehouse(spark, arguments))
    return with_headings(actuals if arguments.kind == "actuals" else forecasts)


def _build_dashboard_page(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    views = read_published_views(_create_warehouse(spark, arguments))
    width_hours = BUCKET_HOURS[arguments.bucket]
    return dashboard.page(
        *views, arguments.districts, arguments.priorities, width_hours, arguments.pooled
    )


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    register(spark)
    spark.sql(
        "USE IDENTIFIER(:namespace)",
        {"namespace": _create_warehouse(spark, arguments).namespace},
    )
    return spark.sql(arguments.statement)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    plan = PLANS[arguments.plan]
    options = {
        name: value
        for name in ("today", "namespace")
        if (value := getattr(arguments, name))
    }
    unsupported = sorted(options.keys() - inspect.signature(plan).parameters.keys())
    if unsupported:
        raise SystemExit(f"{arguments.plan} takes no --{unsupported[0]}")
    return plan(spark, arguments.data_dir, **options)


def _create_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, arguments.namespace, arguments.location)


def _build_parser() -> argparse.ArgumentParser:
    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument(
        "--namespace", required=True, help="where the tables live; created if missing"
    )
    table_args.add_argument(
        "--location",
        help="the folder of a new namespace (default: Spark's warehouse folder)",
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="otherwise show this many rows"
    )

    parser = argparse.ArgumentParser(prog="callcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", None, "list the plans")

    import_cmd = add_command(
        "import",
        _run_import,
        "start the raw call table from existing calls",
        table_args,
    )
    import_cmd.add_argument("calls", help="a Parquet file or folder")

    refresh_cmd = add_command(
        "refresh",
        _refresh,
        "ingest the feed, then update silver, gold and the forecasts",
        table_args,
    )
    source_group = refresh_cmd.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--feed-url", help="the query address of the live feed")
    source_group.add_argument("--feed-dir", help="a folder of saved replies")
    refresh_cmd.add_argument(
        "--today", type=date.fromisoformat, help="default: the clock's UTC date"
    )
    refresh_cmd.add_argument(
        "--strict", action="store_true", help="accept only the five priority codes"
    )
    refresh_cmd.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild silver from the whole raw table",
    )
    refresh_cmd.add_argument(
        "--declared-fields",
        action="store_true",
        help="leave out fields beyond the declared ones",
    )
    refresh_cmd.add_argument(
        "--retry-minutes",
        type=float,
        default=15,
        help="the wait before a failed stage is retried",
    )

    view_cmd = add_command(
        "view", _build_view, "one of the dashboard's two views", table_args, output_args
    )
    view_cmd.add_argument("kind", choices=["actuals", "forecasts"])

    page_cmd = add_command(
        "page",
        _build_dashboard_page,
        "all dashboard figures for a selection",
        table_args,
        output_args,
    )
    page_cmd.add_argument(
        "--districts", type="District {}".format, nargs="*", default=OPENING_DISTRICTS
    )
    page_cmd.add_argument(
        "--priorities", type=int, nargs="*", default=OPENING_PRIORITIES
    )
    page_cmd.add_argument("--bucket", choices=list(BUCKET_HOURS), default="6-hours")
    page_cmd.add_argument(
        "--pooled", action="store_true", help="add the districts up in the trend"
    )

    sql_cmd = add_command(
        "sql",
        _sql,
        "run a statement, with forecast_series available",
        table_args,
        output_args,
    )
    sql_cmd.add_argument("statement")

    run_cmd = add_command("run", _run, "run a plan on a data folder", output_args)
    run_cmd.add_argument("plan", choices=list(PLANS), metavar="plan")
    run_cmd.add_argument("data_dir")
    run_cmd.add_argument(
        "--today", type=date.fromisoformat, help="default: the clock's UTC date"
    )
    run_cmd.add_argument("--namespace")
    return parser
