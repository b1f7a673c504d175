"""Command-line entry point for scheduled jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from priceloom.operators.accounts import (
    ALL,
    TenantSelector,
    get_active_campaigns,
    resolve_accounts,
)
from priceloom.operators.snapshot import add_run_dates
from priceloom.plans.calls import Pace
from priceloom.plans.fetch import Refresher
from priceloom.plans.queue import RefreshQueue
from priceloom.plans.refresh import (
    RefreshResult,
    RefreshStore,
    refresh_daily,
    refresh_on_demand,
    create_requests_from_bodies,
)
from priceloom.plans.restate import changes, restate
from priceloom.queries import discover_queries
from priceloom.session import build_session
from priceloom.sinks.payloads import FolderSender, HttpSender, Sender
from priceloom.sinks.tables import write_table
from priceloom.sources.database import Database
from priceloom.sources.feeds import LiveService
from priceloom.sources.tables import SourceTables
from priceloom.sources.transport import HttpTransport
from priceloom.workspace import HadoopFileSystem

# Conventional exit code (EX_TEMPFAIL) for an unfinished job that should be retried later.
EXIT_TEMPFAIL = 75


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 if it needs attention, 75 if it must be rerun, and 0 otherwise."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("priceloom").setLevel(logging.INFO)
    result = options.run(options) or RefreshResult()
    return 1 if result.needs_attention else EXIT_TEMPFAIL if result.unfinished else 0


def tenants(text: str) -> TenantSelector:
    """Parse a tenant selector: ``all``, a single tenant ID, or comma-separated IDs."""
    return ALL if text == ALL else [int(tenant) for tenant in text.split(",")]


def minutes(text: str) -> timedelta:
    """Parse a number of minutes into a ``timedelta``."""
    return timedelta(minutes=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="priceloom", description="Marketplace price snapshots."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, command=name)
        return subparser

    fetch = add_command("fetch", _fetch)
    serve = add_command("serve", _serve)
    daily = add_command("daily", _run_daily)
    on_demand = add_command("on-demand", _run_on_demand)
    restate_cmd = add_command("restate", _restate)
    query = add_command("query", _run_query)
    compact = add_command("compact", _compact)
    add_command("list", _list_queries)

    for job in (fetch, serve):
        account_group = job.add_mutually_exclusive_group(required=True)
        account_group.add_argument(
            "--input", help="folder that holds the two account tables"
        )
        account_group.add_argument(
            "--database", type=Path, help="JSON file with JDBC url and settings"
        )
        job.add_argument(
            "--marketplace-url", required=True, type=HttpTransport, help="its base"
        )
        delivery_group = job.add_mutually_exclusive_group()
        delivery_group.add_argument(
            "--storage-url", type=HttpTransport, help="post the payloads here"
        )
        delivery_group.add_argument("--payload-dir", help="store the payloads here")
        job.add_argument(
            "--wait", type=minutes, default="0", help="for quota so many minutes away"
        )
        job.add_argument(
            "--stop-after", type=int, help="leave an account after so many answers"
        )
        job.add_argument(
            "--depth", type=int, default=Pace.depth, help="an account's calls a wave"
        )
        job.add_argument("--width", type=int, help="accounts in a wave")
        job.add_argument(
            "--lease",
            type=minutes,
            default=Pace.lease,
            help="minutes a killed job holds its work",
        )
    fetch.add_argument("--run-id", help="name the run, or go on with an unfinished one")
    fetch.add_argument(
        "--request-id", type=int, help="the on-demand call that the run serves"
    )

    for job in (daily, on_demand, restate_cmd, query):
        job.add_argument("--input", required=True, help="folder of the input tables")
    for job in (fetch, serve, daily, on_demand, restate_cmd, compact):
        job.add_argument("--output", required=True, help="folder of the tables to keep")
    for job in (fetch, serve, daily, on_demand, restate_cmd):
        job.add_argument(
            "--strict", action="store_true", help="drop accounts with faulty data"
        )
    for job in (fetch, daily):
        job.add_argument(
            "--tenants", type=tenants, default=ALL, help="all (default), 7 or 7,8"
        )
    for job in (serve, daily, on_demand, restate_cmd):
        job.add_argument(
            "--since", type=date.fromisoformat, help="leave earlier dates as they are"
        )
    restate_cmd.add_argument(
        "--until", type=date.fromisoformat, help="leave later dates as they are"
    )
    for job in (daily, on_demand, restate_cmd):
        job.add_argument(
            "--by-account", action="store_true", help="spare other accounts' rows"
        )
    request_kwargs = {"nargs": 2, "action": "append", "metavar": ("ID", "BODY")}
    serve.add_argument(
        "--request", help="queue this call first; may be repeated", **request_kwargs
    )
    on_demand.add_argument(
        "--request", help="take this call, not all logged ones", **request_kwargs
    )
    compact.add_argument("dates", nargs="+", type=date.fromisoformat, metavar="DATE")
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="see 'list'"
    )
    query.add_argument(
        "--output", help="folder for the result and whatever the query stores"
    )
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("priceloom")


def _load_account_tables(options: argparse.Namespace) -> tuple[DataFrame, DataFrame]:
    spark = _get_spark_session()
    if options.database:
        settings = json.loads(options.database.read_text())
        database = Database(settings.pop("url"), settings)
        return database.accounts(spark), database.attributes(spark)
    tables = SourceTables(spark, options.input)
    return tables.accounts, tables.attributes


def _build_refresher(options: argparse.Namespace) -> Refresher:
    spark = _get_spark_session()
    service = LiveService(options.marketplace_url)
    store = RefreshStore(spark, options.output)
    sender = _build_sender(spark, options)
    pace = Pace(
        options.depth, options.width, options.stop_after, options.wait, options.lease
    )
    return Refresher(
        service, store, sender, strict=options.strict, pace=pace, label=options.command
    )


def _build_store(options: argparse.Namespace) -> RefreshStore:
    return RefreshStore(_get_spark_session(), options.output, options.by_account)


def _load_requests(options: argparse.Namespace) -> DataFrame | None:
    bodies = {int(request_id): body for request_id, body in options.request or ()}
    return create_requests_from_bodies(_get_spark_session(), bodies) if bodies else None


def _fetch(options: argparse.Namespace) -> RefreshResult:
    """Fetch the four feeds from the marketplace, then store and deliver the snapshots."""
    accounts = resolve_accounts(*_load_account_tables(options), options.tenants)
    return _build_refresher(options).run(accounts, options.run_id, options.request_id)


def _serve(options: argparse.Namespace) -> RefreshResult:
    """Enqueue any given on-demand requests, then fetch, store and deliver all pending refreshes."""
    refresher, (accounts, attributes) = _build_refresher(options), _load_account_tables(
        options
    )
    queue = RefreshQueue(refresher.store)
    if (requests := _load_requests(options)) is not None:
        queue.add(requests, accounts, attributes)
    return refresher.serve(_within(queue.read(), options.since), attributes)


def _within(df: DataFrame, since: date | None, until: date | None = None) -> DataFrame:
    df = df if since is None else df.filter(col("date") >= since)
    return df if until is None else df.filter(col("date") <= until)


def _build_sender(spark: SparkSession, options: argparse.Namespace) -> Sender | None:
    if options.payload_dir:
        return FolderSender(HadoopFileSystem(spark).qualified(options.payload_dir))
    return HttpSender(options.storage_url) if options.storage_url else None


def _run_daily(options: argparse.Namespace) -> RefreshResult:
    """Store the snapshots of the scheduled runs that have landed."""
    tables = SourceTables(_get_spark_session(), options.input)
    return refresh_daily(
        tables,
        _build_store(options),
        options.tenants,
        since=options.since,
        strict=options.strict,
    )


def _run_on_demand(options: argparse.Namespace) -> RefreshResult:
    """Store the snapshots of the landed runs triggered by on-demand requests."""
    tables = SourceTables(_get_spark_session(), options.input)
    return refresh_on_demand(
        tables,
        _build_store(options),
        _load_requests(options),
        since=options.since,
        strict=options.strict,
    )


def _restate(options: argparse.Namespace) -> None:
    """Reprocess landed runs for the active accounts, and record the rows removed and added."""
    tables = SourceTables(_get_spark_session(), options.input)
    prices = _build_store(options).prices
    runs = _within(add_run_dates(tables.runs), options.since, options.until)
    campaigns = get_active_campaigns(tables.accounts, tables.attributes)
    old_version = prices.version()
    restate(prices, tables.pages, runs, campaigns, strict=options.strict)
    if (new_version := prices.version()) > old_version:
        version_dfs = (
            prices.read(version=version) for version in (old_version, new_version)
        )
        diff = changes(
            *(_within(df, options.since, options.until) for df in version_dfs)
        )
        write_table(
            diff.filter("action != 'kept'"),
            f"{options.output}/restated/version={new_version}",
        )


def _compact(options: argparse.Namespace) -> None:
    """Compact date partitions of the price table for faster reads, and print unused folders."""
    prices = RefreshStore(_get_spark_session(), options.output).prices
    for day in options.dates:
        prices.compact(day)
    for folder in prices.unused_folders():
        print(folder)


def _run_query(options: argparse.Namespace) -> None:
    """Run a report, stream or maintenance job; write its result, or preview it without --output."""
    query = discover_queries()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result = query(
        _get_spark_session(),
        options.input,
        **({"output_dir": options.output} if accepts_output_dir else {}),
    )
    if options.output:
        write_table(result, f"{options.output}/results/{options.name}")
    else:
        result.show()


def _list_queries(options: argparse.Namespace) -> None:
    """List all queries with their descriptions."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
