"""Refresh jobs that load landed responses into the price table and the reject log.

The daily and on-demand jobs each determine which accounts a run should cover, then share the same
write path. They write ``price_table`` and ``rejects`` under their output directory, and can run
concurrently against the same one. Processing is incremental: responses are decoded only for
selected accounts whose inputs have changed since the last invocation. Rows that a run no longer
produces are retracted, so after an input change the result matches a full rebuild. The only
exception is an account whose responses have since expired; its rows are left unchanged.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from threading import Event
from typing import NamedTuple, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    equal_null,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from priceloom.functions.dates import timestamp_literal, to_local_date
from priceloom.marketplace import DEFAULT_RULES, Quota, SnapshotRules
from priceloom.operators import rejects
from priceloom.operators.accounts import (
    ALL,
    TenantSelector,
    cross_join_accounts,
    resolve_accounts,
    tenant_filter,
)
from priceloom.operators.joins import join_skewed
from priceloom.operators.pages import (
    decode_pages,
    filter_by_fetches,
    filter_by_runs,
    extract_page_records,
)
from priceloom.operators.refresh_requests import (
    refused_requests,
    resolve_requests,
    validate_requests,
)
from priceloom.operators.snapshot import add_run_dates, build_snapshot_from_records
from priceloom.schemas import FETCH_KEY, TABLE_SCHEMAS
from priceloom.sinks.claims import Claims
from priceloom.sinks.delivery import RECEIPTS
from priceloom.sinks.landing import DatePartitionedLog, KeyedLog, generate_load_id
from priceloom.sinks.price_table import PriceTable
from priceloom.sinks.quota_ledger import QuotaLedger
from priceloom.sinks.reject_log import RejectLog
from priceloom.sources.tables import SourceTables
from priceloom.sources.transport import SystemClock
from priceloom.workspace import (
    HadoopFileSystem,
    ScratchScope,
    materialize,
    write_with_metrics,
)

_PASS_METRICS_SCHEMA = (
    "label STRING, ended_at TIMESTAMP_NTZ, fetches BIGINT, rejects MAP<STRING, BIGINT>, "
    "rows BIGINT, failed_deliveries BIGINT, unfinished BIGINT, next_due TIMESTAMP_NTZ"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """Metrics for one refresh pass, collected during its writes.

    ``fetches`` and ``rejects`` cover all requested run/account pairs, including those completed by
    earlier passes. ``rows`` counts the snapshot rows built by this pass. ``unfinished`` counts the
    pairs that are claimed by another job or need another pass, for which quota is available from
    ``next_due``.
    """

    fetches: int = 0
    rejects: Counter[str] = field(default_factory=Counter)
    rows: int = 0
    failed_deliveries: int = 0
    unfinished: int = 0
    next_due: datetime | None = None

    @property
    def needs_attention(self) -> bool:
        """Whether all fetches or any delivery failed. Some account failures are expected."""
        failed_fetches = (
            self.rejects[rejects.EMPTY_CATALOG] + self.rejects[rejects.NOT_FETCHED]
        )
        return 0 < self.fetches == failed_fetches or self.failed_deliveries > 0

    def plus(
        self, rows: int, reject_counts: Counter[str], failed_deliveries: int = 0
    ) -> Self:
        """Return a copy with the given row, reject and failed delivery counts added."""
        total_failed = self.failed_deliveries + failed_deliveries
        return replace(
            self,
            rows=self.rows + rows,
            rejects=self.rejects + reject_counts,
            failed_deliveries=total_failed,
        )


@dataclass(frozen=True)
class RefreshStore:
    """The tables maintained by the refresh jobs under one output directory.

    ``by_account`` and ``before_commit`` are passed through to ``PriceTable``.
    """

    spark: SparkSession
    folder: str
    by_account: bool = False
    before_commit: Callable[[], object] | None = None

    @property
    def prices(self) -> PriceTable:
        path = f"{self.folder}/price_table"
        return PriceTable(self.spark, path, self.by_account, self.before_commit)

    @property
    def rejects(self) -> RejectLog:
        return RejectLog(self.spark, f"{self.folder}/rejects")

    @property
    def receipts(self) -> DatePartitionedLog:
        return DatePartitionedLog(self.spark, f"{self.folder}/receipts", RECEIPTS)

    @property
    def refused_requests(self) -> KeyedLog:
        schema = f"{TABLE_SCHEMAS['refresh_requests']}, reason STRING, date DATE"
        version_log = DatePartitionedLog(
            self.spark, f"{self.folder}/refused_requests", schema
        )
        return KeyedLog(version_log, ["request_id", "date"], rank="received_at")

    def claims(self, lease: timedelta) -> Claims:
        """Return the leases on the run/account pairs being fetched into this directory."""
        return Claims(self.spark, f"{self.folder}/claims", FETCH_KEY, lease)

    def ledger(self, quota: Quota) -> QuotaLedger:
        """Return the ledger of per-account quota usage for all runs writing to this directory."""
        return QuotaLedger(self.spark, f"{self.folder}/quota_ledger", quota)

    def set_aside(self, validated_requests: DataFrame) -> None:
        """Quarantine invalid requests in ``refused_requests``, with their bodies and reasons."""
        invalid_requests = refused_requests(validated_requests).withColumn(
            "date", to_local_date("received_at")
        )
        with ScratchScope(self.spark):
            materialized, metrics = write_with_metrics(
                invalid_requests, dates=collect_set("date")
            )
            if metrics["dates"]:
                self.refused_requests.upsert(materialized, metrics["dates"])

    def report(self, label: str, outcome: RefreshResult) -> RefreshResult:
        """Log the metrics of a pass and persist them for ``passes`` to read."""
        metrics = vars(outcome) | {"rejects": dict(outcome.rejects)}
        log.info("%s, pass %s: %s", self.folder, label, metrics)
        entry = {"label": label, "ended_at": SystemClock().now(), **metrics}
        json_line = json.dumps(entry, default=datetime.isoformat)
        HadoopFileSystem(self.spark).publish_text(
            f"{self.folder}/passes/{generate_load_id()}.json", json_line
        )
        return outcome

    def passes(self) -> DataFrame:
        """Read the ``RefreshResult`` metrics of every completed pass."""
        paths = list(
            filter(HadoopFileSystem(self.spark).exists, [f"{self.folder}/passes"])
        )
        return self.spark.read.schema(_PASS_METRICS_SCHEMA).json(paths)


class WorkPlan(NamedTuple):
    """The ``pending`` run/account pairs, their count (``size``) and the ``outcome`` of the rest."""

    pending: DataFrame
    size: int
    outcome: RefreshResult


def select_scheduled_accounts(
    tables: SourceTables, runs: DataFrame, selector: TenantSelector = ALL
) -> DataFrame:
    """Return the accounts that each scheduled run with landed responses should have refreshed."""
    scheduled_runs = runs.filter(col("request_id").isNull())
    landed_runs = (
        filter_by_runs(tables.pages, scheduled_runs).select("run_id").distinct()
    )
    accounts = resolve_accounts(tables.accounts, tables.attributes, selector)
    return cross_join_accounts(
        landed_runs, accounts.select("account_id", "campaign_id", "complete")
    )


def create_requests_from_bodies(
    spark: SparkSession, bodies: Mapping[int, str]
) -> DataFrame:
    """Create request rows from IDs and JSON bodies, with ``received_at`` set to now."""
    requests = spark.createDataFrame(
        list(bodies.items()), "request_id BIGINT, body STRING"
    )
    return requests.withColumn("received_at", timestamp_literal(SystemClock().now()))


def refresh_daily(
    tables: SourceTables,
    output: RefreshStore | str,
    selector: TenantSelector = ALL,
    *,
    since: date | None = None,
    strict: bool = False,
    rules: SnapshotRules = DEFAULT_RULES,
) -> RefreshResult:
    """Build and write the snapshots of scheduled runs.

    Stored rows for runs dated before ``since`` or tenants outside ``selector`` are left unchanged.
    """
    store = _as_store(tables, output)
    with ScratchScope(tables.spark):
        runs, dates = materialize_runs(
            tables.runs.filter("request_id IS NULL"), rules, since
        )
        selection = select_scheduled_accounts(tables, runs, selector)
        attempts = store.rejects.attempts(dates)
        if selector != ALL:
            tenant_accounts = (
                tables.accounts.filter(tenant_filter(selector))
                .select("id")
                .toDF("account_id")
            )
            attempts = join_skewed(
                attempts, tenant_accounts, ["account_id"], "left_semi"
            )
        outcome = _write_changed_snapshots(
            tables.pages, runs, selection, attempts, store, strict, rules
        )
    return store.report("daily", outcome)


def refresh_on_demand(
    tables: SourceTables,
    output: RefreshStore | str,
    requests: DataFrame | None = None,
    *,
    since: date | None = None,
    strict: bool = False,
    rules: SnapshotRules = DEFAULT_RULES,
) -> RefreshResult:
    """Build and write the snapshots of runs triggered by ``requests`` (default: all logged ones).

    Invalid requests refresh nothing and are quarantined in ``refused_requests``.
    """
    store = _as_store(tables, output)
    with ScratchScope(tables.spark):
        validated_requests = materialize(
            validate_requests(tables.requests if requests is None else requests)
        )
        store.set_aside(validated_requests)
        runs, dates = materialize_runs(
            tables.runs.join(validated_requests, "request_id", "left_semi"),
            rules,
            since,
        )
        requests_with_runs = validated_requests.join(runs, "request_id", "left_semi")
        request_accounts = resolve_requests(
            requests_with_runs, tables.accounts, tables.attributes
        )
        selection = join_skewed(request_accounts, runs, ["request_id"])
        attempts = store.rejects.attempts(dates)
        outcome = _write_changed_snapshots(
            tables.pages, runs, selection, attempts, store, strict, rules
        )
    return store.report("on-demand", outcome)


def run_concurrently(
    store: RefreshStore, *jobs: Callable[[RefreshStore], RefreshResult]
) -> list[RefreshResult]:
    """Run jobs concurrently, blocking commits until every job has written its rows or exited.

    Their results then become visible together. Jobs see each other's rows only through the stored
    table, as they would in separate applications. A failed job does not block the others.
    """
    ready_events = [Event() for _ in jobs]

    def run_job(
        job: Callable[[RefreshStore], RefreshResult], ready_event: Event
    ) -> RefreshResult:
        def wait_at_barrier() -> None:
            ready_event.set()
            for event in ready_events:
                event.wait()

        try:
            return job(replace(store, before_commit=wait_at_barrier))
        finally:
            ready_event.set()

    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(store.spark)(run_job), *job_args)
            for job_args in zip(jobs, ready_events)
        ]
    return [future.result() for future in futures]


def materialize_runs(
    runs: DataFrame, rules: SnapshotRules = DEFAULT_RULES, since: date | None = None
) -> tuple[DataFrame, list[date]]:
    """Materialize runs with a ``date`` on or after ``since``; return them and the distinct dates."""
    dated_runs = add_run_dates(runs, rules)
    filtered_runs = (
        dated_runs if since is None else dated_runs.filter(col("date") >= since)
    )
    materialized, metrics = write_with_metrics(filtered_runs, dates=collect_set("date"))
    return materialized, metrics["dates"]


def add_selection_dates(selection: DataFrame, runs: DataFrame) -> DataFrame:
    """Join selected accounts to ``run_ts`` and ``date`` from ``materialize_runs``; drop tokens."""
    selected_accounts = selection.select(*FETCH_KEY, "campaign_id", "complete")
    return join_skewed(
        selected_accounts, runs.select("run_id", "run_ts", "date"), ["run_id"]
    )


def add_input_digests(
    selection: DataFrame, pages: DataFrame, *settings: object
) -> DataFrame:
    """Add a ``landed`` flag (any response exists) and, for selected accounts, an ``inputs`` digest.

    The digest changes whenever any snapshot input changes. Response bodies are not read.
    """
    page_hashes = pages.groupBy(*FETCH_KEY).agg(
        F.sum(F.hash("feed", "page_no")).alias("landed")
    )
    digest = xxhash64(
        "landed", "run_ts", "campaign_id", "complete", lit(repr(settings))
    )
    return selection.join(page_hashes, list(FETCH_KEY), "left").withColumns(
        {"landed": isnotnull("landed"), "inputs": when(isnotnull("complete"), digest)}
    )


def plan_pending_work(fetches: DataFrame, is_done: Column) -> WorkPlan:
    """Split run/account pairs, each with its ``last`` attempt, into pending and completed work."""
    done = col("done")
    materialized, metrics = write_with_metrics(
        fetches.withColumn("done", is_done),
        fetches=count_if("complete"),
        pending=count_if(~done),
        **{
            reason: F.sum(when(done, col("last")[reason]))
            for reason in rejects.REJECT_REASONS
        },
    )
    existing_rejects = Counter(
        {
            reason: metrics[reason]
            for reason in rejects.REJECT_REASONS
            if metrics[reason]
        }
    )
    pending = materialized.filter(~done).drop("done", "last")
    return WorkPlan(
        pending, metrics["pending"], RefreshResult(metrics["fetches"], existing_rejects)
    )


def build_snapshots(
    pages: DataFrame,
    runs: DataFrame,
    selection: DataFrame,
    strict: bool = False,
    rules: SnapshotRules = DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Return materialized snapshots for the ``complete`` rows of ``selection``, and all rejects.

    Failures are isolated per account and reported as rejects. With ``strict``, an account with
    fatal data errors produces no rows for that run.
    """
    complete_accounts = selection.filter("complete")
    decoded_pages = decode_pages(filter_by_fetches(pages, complete_accounts))
    snapshot = build_snapshot_from_records(
        extract_page_records(decoded_pages), runs, complete_accounts, rules
    )
    if strict:
        snapshot = rejects.drop_fetches(
            snapshot, rejects.find_fatal_faults(decoded_pages, rules)
        )
    return materialize(snapshot), rejects.collect_rejects(
        decoded_pages, selection, rules
    )


def _as_store(tables: SourceTables, output: RefreshStore | str) -> RefreshStore:
    return (
        output
        if isinstance(output, RefreshStore)
        else RefreshStore(tables.spark, output)
    )


def _write_changed_snapshots(
    pages: DataFrame,
    runs: DataFrame,
    selection: DataFrame,
    attempts: DataFrame,
    store: RefreshStore,
    strict: bool,
    rules: SnapshotRules,
) -> RefreshResult:
    """Rebuild and write the snapshots whose inputs have changed.

    Previous attempts in ``runs`` that are no longer selected are included, but produce no rows.
    """
    settings = (strict, rules, store.by_account)
    previous_attempts = join_skewed(
        attempts, runs.select("run_id"), ["run_id"], "left_semi"
    )
    fetches = add_selection_dates(selection, runs).join(
        previous_attempts, list(FETCH_KEY), "full"
    )
    dated_fetches = fetches.withColumn("date", coalesce("date", "last.date"))
    with_digests = add_input_digests(
        dated_fetches, filter_by_runs(pages, runs), *settings
    )
    changed_fetches, num_changed, outcome = plan_pending_work(
        with_digests, equal_null("inputs", "last.inputs")
    )
    if not num_changed:
        return outcome
    snapshot, new_rejects = build_snapshots(pages, runs, changed_fetches, strict, rules)
    row_count = store.prices.replace_days(
        snapshot, covered=changed_fetches.filter("landed")
    )
    return outcome.plus(row_count, store.rejects.record(changed_fetches, new_rejects))
