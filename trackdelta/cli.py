"""Command-line interface. Run ``python -m trackdelta <command> --help`` for details on each job."""

from __future__ import annotations

import logging
import time
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, expr

import trackdelta
from trackdelta.functions.dates import DateRange
from trackdelta.jobs import compare, maintenance
from trackdelta.jobs.daily import Settings, run_daily
from trackdelta.jobs.ingest import (
    LOADED_GAPS,
    OPEN_RUNS,
    QUARANTINE,
    REFUSED_RUNS,
    ingest_runs,
)
from trackdelta.jobs.migration import IMPORTED_FILES, IMPORTED_RUNS, import_monitors
from trackdelta.jobs.publish import publish
from trackdelta.jobs.rotation import rotate
from trackdelta.jobs.setup import FLAGGED_ROWS, initialise_store, summarise_load
from trackdelta.jobs.stitch import stitch
from trackdelta.plans.history.queries import restore_playlists_as_of
from trackdelta.plans.reports import queries as reports
from trackdelta.plans.reports.archive import export_days
from trackdelta.plans.reports.requests import DayRequest
from trackdelta.registry import discover_queries
from trackdelta.schemas import (
    ACCOUNTS,
    CAPTURES,
    FETCH_RUNS,
    RESPONSES,
    SLOT_TABLES,
    SLOTS,
    STORE_TABLES,
)
from trackdelta.session import build_session
from trackdelta.sources.exports import export_parquet
from trackdelta.sources.published import Draft
from trackdelta.sources.scratch import temporary_tables
from trackdelta.sources.store import Store
from trackdelta.sources.tables import Folder, create_views, open_tables
from trackdelta.streaming.captures import load_landing_runs, load_open_runs
from trackdelta.streaming.landing import drain, read_landed

_REPORTS = {
    "json": reports.report_json,
    "json-pages": reports.report_json_pages,
    "lines": reports.report_page,
    "html": reports.report_html,
    "site": reports.export_report_site,
}

_OPTIONS = {
    "select": dict(help="the query; each table is a view of its own name"),
    "--input": dict(
        required=True,
        help="folder of tables with accounts, fetched runs and any existing data",
    ),
    "--store": dict(required=True, help="folder of the working store"),
    "--tables": dict(
        required=True, help="a store, a published copy or a plain folder of tables"
    ),
    "--publish": dict(required=True, help="folder of the readers' copy"),
    "--output": dict(required=True, help="folder to write to"),
    "--files": dict(
        required=True,
        help="folder of the monitors' database files, each named by its account",
    ),
    "--markers": dict(
        required=True, help="folder in which run markers land as Parquet files"
    ),
    "--first": dict(
        type=date.fromisoformat, help="first date, YYYY-MM-DD; the earliest by default"
    ),
    "--last": dict(
        type=date.fromisoformat, help="last date, YYYY-MM-DD; the latest by default"
    ),
    "--as-of": dict(
        required=True, type=date.fromisoformat, help="the date, YYYY-MM-DD"
    ),
    "--format": dict(
        choices=list(_REPORTS), default="json", help="JSON documents by default"
    ),
    "--allow-partial": dict(
        action="store_true",
        help="also load runs in which a request ran out of attempts",
    ),
    "--every": dict(
        help="keep running and look for markers and late responses this often, such as '5 minutes'"
    ),
    "--publish-to": dict(help="folder of a readers' copy to refresh after every load"),
    "--buckets": dict(
        type=int,
        help="account buckets of a new store, a power of two up to 64; by default as fits",
    ),
    "--pages": dict(required=True, help="folder that `report --format html` wrote"),
    "--account": dict(required=True, type=int, help="the account's id"),
    "--date": dict(required=True, type=date.fromisoformat, help="the day, YYYY-MM-DD"),
    "--page": dict(type=int, default=1, help="the page of a long day, from 1"),
}


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the store's tables and load the existing data into them."""
    source = Folder(spark, args.input)
    summarise_load(
        initialise_store(Store(spark, args.store), source, n_buckets=args.buckets),
        source,
    ).show()


def _import(spark: SparkSession, args: Namespace) -> None:
    """Import per-account monitor database files and print the file count for each problem type."""
    store = import_monitors(
        args.files, Folder(spark, args.input).read(ACCOUNTS), args.store, args.buckets
    )
    store.read(IMPORTED_FILES).groupBy("problem").count().show(truncate=False)


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Load the fetched runs, update the change logs and catalogs, and publish."""
    run_daily(
        spark,
        Settings(
            args.input, args.store, args.publish, args.allow_partial, args.buckets
        ),
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Store the fetched runs as snapshots without comparing them."""
    inputs = Folder(spark, args.input)
    ingest_runs(
        initialise_store(Store(spark, args.store), inputs), inputs, args.allow_partial
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Load runs incrementally as their markers or final responses arrive."""
    initialise_store(Store(spark, args.store), Folder(spark, args.input))
    poll_interval = (
        spark.range(1).select(expr(f"INTERVAL '{args.every}'")).first()[0]
        if args.every
        else None
    )
    load_args = args.input, args.store, args.allow_partial, args.publish_to
    while True:
        drain(
            load_landing_runs(read_landed(spark, args.markers, FETCH_RUNS), *load_args)
        )
        load_open_runs(spark, *load_args)
        if poll_interval is None:
            return
        time.sleep(poll_interval.total_seconds())


def _compare(spark: SparkSession, args: Namespace) -> None:
    """Compare each account's latest snapshot with its baseline."""
    store = Store(spark, args.store)
    compare.compare_latest_snapshots(store, store)


def _recompare(spark: SparkSession, args: Namespace) -> None:
    """Recompute the change logs for captured dates in a range, preserving log rows for all other dates."""
    compare.recompare(Store(spark, args.store), DateRange(args.first, args.last))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the change logs from the full snapshot history, overwriting those in the output."""
    target_cls = Store if Store.found_at(spark, args.output) else Draft
    compare.backfill(open_tables(spark, args.tables), target_cls(spark, args.output))


def _stitch(spark: SparkSession, args: Namespace) -> None:
    """Log changes for all captured dates, diffing each account's first snapshot against its legacy log state."""
    store = Store(spark, args.store)
    stitch(store, store)


def _rotate(spark: SparkSession, args: Namespace) -> None:
    """Retain only each account's current and baseline snapshots in a separate store."""
    source = open_tables(spark, args.tables)
    rotate(Store(spark, args.output), source, source.read(CAPTURES))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Fill in missing old or new names and complete the playlist log for dates with an interrupted comparison."""
    store = Store(spark, args.store)
    maintenance.repair_names(store)
    maintenance.merge_counters(store, store)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Refresh the published copy of the tables."""
    publish(open_tables(spark, args.tables), args.publish)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Export daily change reports."""
    _REPORTS[args.format](
        spark, args.tables, DateRange(args.first, args.last), output=args.output
    )


def _day(spark: SparkSession, args: Namespace) -> None:
    """Print the changes for one account and date as JSON, read from the published copy."""
    print(DayRequest(spark, args.publish, args.account, args.date).document())


def _page(spark: SparkSession, args: Namespace) -> None:
    """Print one exported HTML page, to be saved and opened in a browser."""
    account_date_filter = (col("change_date") == args.date) & (
        col("account_id") == args.account
    )
    page = (
        spark.read.parquet(args.pages)
        .filter(account_date_filter & (col("page_no") == args.page))
        .first()
    )
    if page is None:
        raise SystemExit("there is no such page")
    print(page.html)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Add point-in-time daily reports to an archive, each as of its own date."""
    export_days(
        open_tables(spark, args.tables), DateRange(args.first, args.last), args.output
    )


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Export every playlist as of a past date, reconstructed from the change logs."""
    restore_playlists_as_of(spark, args.tables, args.as_of, args.output)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the store folders that the latest version does not reference."""
    for folder in Store(spark, args.store).unused_folders():
        print(folder)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query by name and write its result as Parquet."""
    export_parquet(discover_queries()[args.name](spark, args.tables), args.output)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query on the tables and write its result as Parquet."""
    audit_tables = (
        QUARANTINE,
        REFUSED_RUNS,
        OPEN_RUNS,
        LOADED_GAPS,
        FLAGGED_ROWS,
        IMPORTED_FILES,
        IMPORTED_RUNS,
    )
    auxiliary_tables = (*audit_tables, SLOTS, *SLOT_TABLES.values())
    create_views(
        open_tables(spark, args.tables),
        (ACCOUNTS, FETCH_RUNS, RESPONSES, *STORE_TABLES, *auxiliary_tables),
    )
    export_parquet(spark.sql(args.select), args.output)


_COMMANDS = {
    "init": (_init, "--input", "--store", "--buckets"),
    "import": (_import, "--files", "--input", "--store", "--buckets"),
    "daily": (
        _daily,
        "--input",
        "--store",
        "--publish",
        "--allow-partial",
        "--buckets",
    ),
    "ingest": (_ingest, "--input", "--store", "--allow-partial"),
    "stream": (
        _stream,
        "--input",
        "--markers",
        "--store",
        "--publish-to",
        "--allow-partial",
        "--every",
    ),
    "compare": (_compare, "--store"),
    "recompare": (_recompare, "--store", "--first", "--last"),
    "backfill": (_backfill, "--tables", "--output"),
    "stitch": (_stitch, "--store"),
    "rotate": (_rotate, "--tables", "--output"),
    "repair": (_repair, "--store"),
    "publish": (_publish, "--tables", "--publish"),
    "report": (_report, "--tables", "--output", "--first", "--last", "--format"),
    "day": (_day, "--publish", "--account", "--date"),
    "page": (_page, "--pages", "--account", "--date", "--page"),
    "archive": (_archive, "--tables", "--output", "--first", "--last"),
    "restore": (_restore, "--tables", "--as-of", "--output"),
    "unused": (_unused, "--store"),
    "query": (_query, "--tables", "--output"),
    "sql": (_sql, "select", "--tables", "--output"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="trackdelta",
        description=trackdelta.__doc__,
        epilog="Options can be kept in a file, one --option=value per line, and given as @file.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    queries = discover_queries()
    subparser = subparsers.choices["query"]
    subparser.add_argument(
        "name", choices=sorted(queries), metavar="name", help="one of the queries below"
    )
    subparser.formatter_class = RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}"
        for name, query in sorted(queries.items())
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(trackdelta.__name__).setLevel(logging.INFO)
    spark = build_session()
    with temporary_tables(spark):
        args.run(spark, args)
