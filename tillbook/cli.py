"""The command line: `python -m tillbook <command>`."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillbook.catalog import all_queries
from tillbook.errors import DataError
from tillbook.plans.build import Checks, refresh
from tillbook.plans.end_to_end import apply_delivery, load_build_report
from tillbook.plans.staging import Extract
from tillbook.plans.star import Mart, query_views
from tillbook.plans.warehouse import Warehouse
from tillbook.reports.finishing import normalize_result
from tillbook.reports.publish import export_reports
from tillbook.session import build_session
from tillbook.sources.commits import CommitFolder
from tillbook.sources.landing import load_landing
from tillbook.sources.tables import has_table
from tillbook.streaming import live_mart, marts, monitors, sales, versions
from tillbook.streaming.files import LandingStream

FEED_JOBS = {
    "sales-ingest": sales.SalesIngest,
    "sales-upsert": sales.SalesUpsert,
    "sales-versions": versions.SalesVersions,
    "store-versions": versions.StoreVersions,
    "store-dim": marts.StoreDimUpdates,
    "store-week-totals": marts.StoreWeekTotals,
    "enriched-facts": marts.EnrichedFacts,
    "live-mart": live_mart.LiveMart,
    "feed-health": monitors.FeedHealth,
    "store-silences": monitors.StoreSilences,
}
# By default Spark's text formats trim white space or leave out nulls.
_SAVE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if the data stopped it, for a scheduler to act on."""
    args = _build_parser().parse_args(argv)
    if args.handler is _list:
        return _list()
    try:
        return args.handler(build_session(args.master), args) or 0
    except DataError as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 1


def _list() -> int:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new CSV files from a landing folder into the raw tables."""
    _show(load_landing(spark, args.landing, args.warehouse))


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the mart up to the raw tables in a folder."""
    warehouse = Warehouse(spark, args.warehouse, args.seed)
    extract = Extract.read(spark, args.extract, verify=True)
    _show(refresh(warehouse, extract, args.run_time, Checks(args.checks)).changes)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load, build and summarize in one go."""
    checks = Checks(args.checks)
    _show(load_build_report(spark, args.landing, args.warehouse, args.run_time, checks))


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a partial delivery of CSV files to the mart, test it and republish the reports."""
    apply_delivery(
        Warehouse(spark, args.warehouse, args.seed), args.landing, args.run_time
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the ten reports and five chart datasets, unless one of them is blank."""
    manifest = export_reports(Mart.read(spark, args.warehouse), args.output)
    _show(manifest.orderBy("report_no"))
    return 0 if manifest.first().published else 1


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job until it has caught up, or for good."""
    if args.job == "sales-files":
        job = LandingStream(spark, args.inbox, args.output)
    else:
        tables = args.tables or args.inbox
        job = FEED_JOBS[args.job].from_folders(spark, args.inbox, tables, args.output)
    if args.every:
        job.start(args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
        _show(job.read())


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of a ready-made query, or save all of them."""
    result = all_queries()[args.name](spark, args.data)
    if args.save:
        _save(result, args)
    else:
        _show(result)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL on a folder's staged tables, mart and views; show some rows, or save all to chart."""
    views = {}
    if has_table(spark, args.data, "raw_sales"):
        views |= Extract.read(spark, args.data).views()
    if has_table(spark, args.data, "mart_fact_history"):
        views |= Mart.read(spark, args.data).views()
    result = query_views(spark, views, args.statement)
    if args.save:
        _save(normalize_result(result), args)
    else:
        _show(result)


def _obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a table's folders that no new reader needs. Nothing is removed."""
    for path in CommitFolder(spark, args.table).obsolete_paths():
        print(path)


def _show(df: DataFrame) -> None:
    df.show(50, truncate=False)


def _save(df: DataFrame, args: argparse.Namespace) -> None:
    df.write.format(args.format).options(**_SAVE_OPTIONS[args.format]).save(args.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook")
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable, *positionals: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(handler.__name__.lstrip("_"), help=handler.__doc__)
        sub.set_defaults(handler=handler)
        for name in positionals:
            sub.add_argument(name, choices=choices.get(name), metavar=name)
        return sub

    choices = {"name": list(all_queries()), "job": ["sales-files", *FEED_JOBS]}
    command(_list)
    command(_load, "landing", "warehouse")
    build = command(_build, "extract", "warehouse")
    run, deliver = (
        command(handler, "landing", "warehouse") for handler in (_run, _deliver)
    )
    now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    for sub in (build, run, deliver):
        sub.add_argument(
            "--run-time", type=datetime.fromisoformat, default=now, help="now, in UTC"
        )
    for sub in (build, deliver):
        sub.add_argument("--seed", help="folder with an existing mart to start from")
    for sub in (build, run):
        sub.add_argument(
            "--checks", choices=[mode.value for mode in Checks], default="record"
        )
    command(_publish, "warehouse", "output")
    stream = command(_stream, "job", "inbox", "output")
    stream.add_argument(
        "--tables", help="folder with the tables that the job starts from"
    )
    stream.add_argument(
        "--every", help='keep running, with a batch interval such as "1 minute"'
    )
    for sub in (command(_query, "name", "data"), command(_sql, "data", "statement")):
        sub.add_argument(
            "--save", help="folder to write the whole result to; must not exist"
        )
        sub.add_argument("--format", choices=list(_SAVE_OPTIONS), default="parquet")
    command(_obsolete, "table")
    return parser
