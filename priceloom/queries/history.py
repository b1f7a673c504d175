"""Queries for price history maintenance and for listing and campaign trends."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.analytics import campaigns, listings
from priceloom.operators.history import compact
from priceloom.plans.archive import archive_inactive
from priceloom.plans.maintenance import CurrentPrices
from priceloom.schemas import TABLE_SCHEMAS
from priceloom.sinks.json_lines import read_json_lines, write_json_lines
from priceloom.sinks.tables import write_table
from priceloom.sources.tables import SourceTables
from priceloom.workspace import resolve_output_dir


def compact_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a date-partitioned copy of the history without superseded rows."""
    path = f"{resolve_output_dir(spark, output_dir)}/compacted_history"
    return write_table(compact(SourceTables(spark, data_dir).history), path, ["date"])


def merge_current_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the history into a table of each listing's current values."""
    current_prices = CurrentPrices(
        spark, f"{resolve_output_dir(spark, output_dir)}/current_prices"
    )
    current_prices.backfill(SourceTables(spark, data_dir).history)
    return current_prices.listings()


def sparse_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the history as sparse JSON Lines and read the export back."""
    export_dir = f"{resolve_output_dir(spark, output_dir)}/history_json"
    write_json_lines(SourceTables(spark, data_dir).history, export_dir)
    return read_json_lines(spark, export_dir, TABLE_SCHEMAS["price_history"])


def archive_inactive_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive inactive sellers' responses and prices; count rows by location, owner and day."""
    return archive_inactive(
        SourceTables(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each snapshot's completeness and flag those affected by a silent feed failure."""
    return campaigns.completeness(SourceTables(spark, data_dir).history)


def missing_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a campaign has no snapshot."""
    return campaigns.missing_days(SourceTables(spark, data_dir).history)


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products added to, removed from or re-added to each campaign's catalog."""
    return campaigns.assortment_changes(SourceTables(spark, data_dir).history)


def campaign_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per campaign that controls for assortment changes."""
    return campaigns.price_index(SourceTables(spark, data_dir).history)


def buybox_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily gap between each campaign's prices and the recommended prices."""
    return campaigns.recommendation_gap(SourceTables(spark, data_dir).history)


def top_overpriced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's ten products currently furthest above the recommended price."""
    return campaigns.top_overpriced(SourceTables(spark, data_dir).history)


def tenant_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each tenant's weekly assortment, discounts, overpricing and mean sales fee."""
    tables = SourceTables(spark, data_dir)
    return campaigns.tenant_report(tables.history, tables.accounts, tables.attributes)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price changes between consecutive snapshots."""
    return listings.price_changes(SourceTables(spark, data_dir).history)


def price_validity_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the validity periods of each listing's price, old price and VAT."""
    periods_df = listings.validity_periods(SourceTables(spark, data_dir).history)
    return write_table(
        periods_df, f"{resolve_output_dir(spark, output_dir)}/price_periods"
    )


def daily_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily price series per listing, forward-filling missing days for up to a week."""
    return listings.forward_fill_daily(SourceTables(spark, data_dir).history)


def weekly_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's weekly open, close, low, high and mean price."""
    return listings.weekly_summary(SourceTables(spark, data_dir).history)


def fee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect marketplace fee changes and count the affected listings and campaigns."""
    return listings.fee_changes(SourceTables(spark, data_dir).history)


def discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare advertised discounts with the prices charged in the preceding two weeks."""
    return listings.discount_audit(SourceTables(spark, data_dir).history)


def net_proceeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seller proceeds net of VAT and fees at the current and recommended prices."""
    return listings.net_proceeds(SourceTables(spark, data_dir).history)


def backtest_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest following the recommended price: wins, proceeds and next price per listing."""
    return listings.backtest_repricing(SourceTables(spark, data_dir).history)
