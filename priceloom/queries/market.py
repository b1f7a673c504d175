"""Market-wide queries: cross-campaign products, competitors, approximate aggregates and models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from priceloom.analytics import catalogs, competitors, identity, products, sketches
from priceloom.marketplace import SUGGESTIONS
from priceloom.models.price_change import predict_price_changes
from priceloom.models.pricing_styles import cluster_campaigns
from priceloom.models.recommended_price import estimate_recommended_prices
from priceloom.models.training import ScoringResult
from priceloom.sinks.tables import write_table
from priceloom.sources.tables import SourceTables
from priceloom.workspace import resolve_output_dir

log = logging.getLogger(__name__)


def _save_report(
    result: ScoringResult, output_dir: str | None, report_name: str
) -> DataFrame:
    """Write and log a model's report (one row, or one per cluster) and return the scored rows."""
    base_dir = resolve_output_dir(result.rows.sparkSession, output_dir)
    for row in write_table(result.report, f"{base_dir}/{report_name}").collect():
        log.info("%s: %s", report_name, row.asDict())
    return result.rows


def product_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price spread across the campaigns that sell it on the same day."""
    return products.price_spread(SourceTables(spark, data_dir).history)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely erroneous stored prices: zero, or far from the product's typical price."""
    return products.price_outliers(SourceTables(spark, data_dir).history)


def vat_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products for which campaigns declare different VAT rates."""
    return products.vat_conflicts(SourceTables(spark, data_dir).history)


def campaign_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's price level relative to other campaigns on the same products."""
    return products.campaign_price_levels(SourceTables(spark, data_dir).history)


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product ids between which offers have moved, so their histories can be joined."""
    return identity.product_identities(SourceTables(spark, data_dir).history)


def top_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's top five competitors by shared products, with undercut frequency."""
    return competitors.top_competitors(SourceTables(spark, data_dir).history)


def approx_similar_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign pairs with near-duplicate catalogs, such as resellers or duplicate shops."""
    return catalogs.similar_catalogs(SourceTables(spark, data_dir).history)


def approx_distinct_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate distinct products and listings by day, week and overall."""
    sketches_df = sketches.daily_sketches(SourceTables(spark, data_dir).history)
    stored_df = write_table(
        sketches_df, f"{resolve_output_dir(spark, output_dir)}/daily_sketches"
    )
    return sketches.distinct_counts(stored_df)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of price and of price relative to the recommended price."""
    return sketches.price_quantiles(SourceTables(spark, data_dir).history)


def approx_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products with the most suggestion lookups across all accounts."""
    return sketches.popular_products(SourceTables(spark, data_dir).feed(SUGGESTIONS))


def estimate_recommended_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the recommended price for every priced row in the last week."""
    result = estimate_recommended_prices(SourceTables(spark, data_dir).history)
    return _save_report(result, output_dir, "recommended_price_report")


def predict_price_change(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability of a next-day price change for every priced row in the last week."""
    result = predict_price_changes(SourceTables(spark, data_dir).history)
    return _save_report(result, output_dir, "price_change_report")


def cluster_pricing_styles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each campaign's pricing features and assign it to one of four style clusters."""
    result = cluster_campaigns(SourceTables(spark, data_dir).history)
    return _save_report(result, output_dir, "pricing_style_report")
