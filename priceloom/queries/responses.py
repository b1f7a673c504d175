"""Queries on raw API responses: validation, decoding and failure diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from priceloom.analytics import drift, fetching
from priceloom.marketplace import CATALOG, PAGED_FEEDS
from priceloom.operators import decoding, rejects
from priceloom.operators.pages import assess_pages, decode_pages
from priceloom.plans.refresh import select_scheduled_accounts
from priceloom.schemas import FETCH_KEY, PAGE_KEY
from priceloom.sinks.tables import write_table
from priceloom.sources.tables import SourceTables
from priceloom.workspace import resolve_output_dir


def usable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's outcome and whether it is usable in a snapshot."""
    assessed_df = assess_pages(SourceTables(spark, data_dir).pages)
    return assessed_df.select(
        *PAGE_KEY, "outcome", "records", "next_token", "reached", "usable"
    )


def decode_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode usable catalog pages into ordered product-offer pairs."""
    return decoding.decode_catalog_items(SourceTables(spark, data_dir).pages)


def decode_price_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode usable price pages into valid price records with their VAT rates."""
    return decoding.decode_price_items(SourceTables(spark, data_dir).pages)


def decode_suggestion_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode usable suggestion batches into one row per suggested price."""
    return decoding.decode_suggestion_items(SourceTables(spark, data_dir).pages)


def decode_tariff_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode usable tariff batches into one row per fee."""
    return decoding.decode_tariff_items(SourceTables(spark, data_dir).pages)


def collect_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return failed calls, invalid records, empty catalogs and missing credentials."""
    tables = SourceTables(spark, data_dir)
    incomplete_df = select_scheduled_accounts(tables, tables.runs).filter(
        ~col("complete")
    )
    rejects_df = rejects.collect_rejects(decode_pages(tables.pages), incomplete_df)
    return write_table(
        rejects_df, f"{resolve_output_dir(spark, output_dir)}/all_rejects"
    )


def empty_catalog_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts scheduled for a daily run that returned no products, with the reason."""
    tables = SourceTables(spark, data_dir)
    expected_df = select_scheduled_accounts(tables, tables.runs).filter("complete")
    decoded_df = decode_pages(tables.pages, [CATALOG])
    return rejects.find_empty_catalogs(
        decoded_df, expected_df.select(*FETCH_KEY, "campaign_id")
    )


def resume_unfinished_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete paginated scans and the cursor to resume each one from."""
    return fetching.unfinished_scans(
        assess_pages(SourceTables(spark, data_dir).pages, PAGED_FEEDS)
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API calls and failures by day and feed, with totals."""
    return fetching.feed_health(assess_pages(SourceTables(spark, data_dir).pages))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's fetched data, number of accounts with failures and final status."""
    tables = SourceTables(spark, data_dir)
    return fetching.run_summary(assess_pages(tables.pages), tables.runs)


def overlapping_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that fetched the same account concurrently and so competed for its quota."""
    tables = SourceTables(spark, data_dir)
    return fetching.overlapping_fetches(tables.read("api_pages"), tables.records())


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile response fields and types, flagging those that are new, missing or unusual."""
    return drift.schema_drift(SourceTables(spark, data_dir).pages)
