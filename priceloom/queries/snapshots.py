"""Queries that build, store and deliver price snapshots."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from priceloom.analytics import lineage, reconciliation
from priceloom.marketplace import FEEDS, PAGED_FEEDS
from priceloom.operators import rejects
from priceloom.operators.accounts import ALL, TenantSelector, get_account_campaigns
from priceloom.operators.pages import decode_pages, extract_page_records
from priceloom.operators.snapshot import (
    select_published_columns,
    build_snapshot_from_pages,
    build_snapshot_from_records,
)
from priceloom.plans import maintenance, refresh
from priceloom.schemas import FETCH_KEY, SNAPSHOT_COLUMNS
from priceloom.sinks.delivery import deliver
from priceloom.sinks.feed_store import FeedStore
from priceloom.sinks.payloads import FolderSender, account_payloads, read_payloads
from priceloom.sinks.tables import write_table
from priceloom.sources.tables import SourceTables
from priceloom.workspace import HadoopFileSystem, resolve_output_dir


def _build_from_pages(tables: SourceTables) -> DataFrame:
    return build_snapshot_from_pages(
        tables.pages, tables.runs, get_account_campaigns(tables.attributes)
    )


def _build_from_records(tables: SourceTables, records_df: DataFrame) -> DataFrame:
    return build_snapshot_from_records(
        records_df, tables.runs, get_account_campaigns(tables.attributes)
    )


def price_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one dated price row per run, account and product from the four feeds' raw responses."""
    return select_published_columns(_build_from_pages(SourceTables(spark, data_dir)))


def price_snapshot_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all-or-nothing snapshots, dropping and reporting accounts with malformed data."""
    tables = SourceTables(spark, data_dir)
    decoded_df = decode_pages(tables.pages)
    report_path = f"{resolve_output_dir(spark, output_dir)}/dropped_accounts"
    dropped_df = write_table(rejects.find_fatal_faults(decoded_df), report_path)
    snapshot_df = _build_from_records(tables, extract_page_records(decoded_df))
    return select_published_columns(rejects.drop_fetches(snapshot_df, dropped_df))


def price_snapshot_from_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build snapshots from typed feed records and write a report of the invalid records."""
    tables = SourceTables(spark, data_dir)
    report_path = f"{resolve_output_dir(spark, output_dir)}/faulty_records"
    write_table(rejects.faulty_records(tables.records(*PAGED_FEEDS)), report_path)
    return select_published_columns(_build_from_records(tables, tables.records()))


def assemble_stored_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each typed feed to a bucketed table and join them into snapshots without a shuffle."""
    tables = SourceTables(spark, data_dir)
    store = FeedStore(spark, f"{resolve_output_dir(spark, output_dir)}/stored_feeds")
    for feed in FEEDS:
        store.put(
            feed,
            tables.feed(feed),
            tables.runs,
            get_account_campaigns(tables.attributes),
        )
    return select_published_columns(store.snapshots())


def trace_snapshot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each snapshot value to its source response and record, or report why it is missing."""
    tables = SourceTables(spark, data_dir)
    return lineage.trace_values(
        tables.pages, tables.runs, get_account_campaigns(tables.attributes)
    )


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed between each account's consecutive snapshots."""
    tables = SourceTables(spark, data_dir)
    return reconciliation.run_to_run_changes(
        _build_from_records(tables, tables.records())
    )


def daily_price_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selector: TenantSelector = ALL,
) -> DataFrame:
    """Run the daily job for all scheduled runs and return the price table."""
    base_dir = resolve_output_dir(spark, output_dir)
    refresh.refresh_daily(SourceTables(spark, data_dir), base_dir, selector)
    return refresh.RefreshStore(spark, base_dir).prices.read().select(*SNAPSHOT_COLUMNS)


def on_demand_price_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the on-demand job for all logged requests and return the price table."""
    base_dir = resolve_output_dir(spark, output_dir)
    refresh.refresh_on_demand(SourceTables(spark, data_dir), base_dir)
    prices_df = refresh.RefreshStore(spark, base_dir).prices.read()
    return prices_df.select("request_id", *FETCH_KEY, *SNAPSHOT_COLUMNS)


def concurrent_price_writers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily and on-demand jobs concurrently on one table, keeping every account's rows."""
    tables = SourceTables(spark, data_dir)
    store = refresh.RefreshStore(
        spark, resolve_output_dir(spark, output_dir), by_account=True
    )
    jobs = (
        partial(job, tables)
        for job in (refresh.refresh_daily, refresh.refresh_on_demand)
    )
    refresh.run_concurrently(store, *jobs)
    return store.prices.read().select("request_id", *FETCH_KEY, *SNAPSHOT_COLUMNS)


def publish_account_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deliver each account's snapshot to a directory as a JSON array and read the payloads back."""
    base_dir = resolve_output_dir(spark, output_dir)
    sender = FolderSender(HadoopFileSystem(spark).qualified(f"{base_dir}/payloads"))
    payloads_df = account_payloads(_build_from_pages(SourceTables(spark, data_dir)))
    receipts_table = refresh.RefreshStore(spark, base_dir).receipts
    deliver(payloads_df, sender, receipts_table)
    return read_payloads(spark, sender.folder, receipts_table.read())


def replace_daily_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite stored snapshots with new runs, skipping failed ones, and return daily totals."""
    tables = SourceTables(spark, data_dir)
    price_table = refresh.RefreshStore(
        spark, resolve_output_dir(spark, output_dir)
    ).prices
    price_table.import_history(tables.history)
    maintenance.replace_with_clean_runs(tables, price_table)
    return (
        price_table.read()
        .groupBy("date", "api_id", "run_id")
        .agg(
            count("*").alias("row_count"),
            count("price").alias("priced_rows"),
            F.sum("price").alias("price_sum"),
        )
    )


def upsert_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new sparse snapshot rows into the stored history and return the merged table."""
    tables = SourceTables(spark, data_dir)
    merged_history = maintenance.MergedHistory(
        spark, f"{resolve_output_dir(spark, output_dir)}/merged_history"
    )
    merged_history.import_history(tables.history)
    merged_history.merge_snapshots(_build_from_pages(tables))
    return merged_history.read()
