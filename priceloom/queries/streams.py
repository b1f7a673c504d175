"""Streaming jobs that process all available data and stop. Reuse ``output_dir`` to resume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from priceloom.operators.snapshot import select_published_columns
from priceloom.schemas import PAGE_KEY
from priceloom.sources.tables import SourceTables
from priceloom.streaming import (
    alerts,
    pages,
    prices,
    recommendations,
    refresh_requests,
    snapshots,
)
from priceloom.workspace import resolve_output_dir


def stream_incremental_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the price table from run manifests, which may arrive out of order."""
    stored_df = snapshots.stream_snapshots_from_manifests(
        SourceTables(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return select_published_columns(stored_df)


def stream_land_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each response exactly once, by feed or into quarantine, and return a row for each."""
    stored_df = pages.land_pages(
        SourceTables(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    body_bytes = octet_length("body").cast("bigint").alias("body_bytes")
    return stored_df.select(
        *PAGE_KEY, "fetched_at", "outcome", "destination", body_bytes
    )


def stream_feed_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each feed's failure rate over a one-hour sliding window."""
    return pages.monitor_failures(
        SourceTables(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def stream_refresh_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enqueue the accounts from on-demand requests, deduplicated by account and day."""
    base_dir = resolve_output_dir(spark, output_dir)
    return refresh_requests.enqueue_accounts(SourceTables(spark, data_dir), base_dir)


def stream_request_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each tenant's closely spaced refresh requests into bursts that one run could serve."""
    return refresh_requests.track_bursts(
        SourceTables(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def stream_latest_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the latest price and VAT rate per account and product."""
    return prices.track_latest_prices(
        SourceTables(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def stream_price_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each fetched price that rises or falls by at least 10%."""
    return alerts.raise_alerts(
        SourceTables(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def stream_above_buybox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the price and suggestion streams to find prices above the recommended price."""
    base_dir = resolve_output_dir(spark, output_dir)
    return recommendations.match_recommendations(
        SourceTables(spark, data_dir), base_dir
    )
