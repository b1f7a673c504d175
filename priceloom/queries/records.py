"""Queries on typed feed records: per-feed reduction, lookup batching and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from priceloom.analytics import fetching, reconciliation
from priceloom.marketplace import (
    CATALOG,
    PRICES,
    SUGGESTION_QUOTA,
    SUGGESTIONS,
    TARIFFS,
    Quota,
)
from priceloom.operators import batching, reductions
from priceloom.schemas import FETCH_KEY, OFFER_KEY
from priceloom.sources.tables import SourceTables


def _load_catalog_products(tables: SourceTables) -> DataFrame:
    return reductions.get_catalog_products(tables.feed(CATALOG))


def dedup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each catalog by product, keeping the first offer received."""
    return reductions.dedup_products(SourceTables(spark, data_dir).feed(CATALOG))


def last_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest price, old price and VAT rate from the price feed."""
    return reductions.get_latest_prices(SourceTables(spark, data_dir).feed(PRICES))


def last_buybox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest recommended price from the suggestion feed."""
    return reductions.get_latest_buybox(SourceTables(spark, data_dir).feed(SUGGESTIONS))


def pivot_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the tariff feed's fee arrays into three fee columns per offer."""
    return reductions.pivot_tariffs(SourceTables(spark, data_dir).feed(TARIFFS))


def enrich_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each catalog with prices and VAT, which are available before the slow lookups run."""
    tables = SourceTables(spark, data_dir)
    return reductions.enrich_prices(
        _load_catalog_products(tables).select(*OFFER_KEY), tables.feed(PRICES)
    )


def enrich_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each catalog with recommended prices, null where the lookups returned none."""
    tables = SourceTables(spark, data_dir)
    return reductions.enrich_suggestions(
        _load_catalog_products(tables).select(*OFFER_KEY), tables.feed(SUGGESTIONS)
    )


def enrich_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each catalog with the fees of the offers retained after deduplication."""
    tables = SourceTables(spark, data_dir)
    return reductions.enrich_tariffs(
        _load_catalog_products(tables).select(*OFFER_KEY), tables.feed(TARIFFS)
    )


def suggestion_requests(
    spark: SparkSession, data_dir: str, batch_size: int = SUGGESTIONS.size
) -> DataFrame:
    """Batch each account's products into request bodies for the suggestion lookup."""
    products_df = batching.numbered_products(
        SourceTables(spark, data_dir).feed(CATALOG)
    )
    requests_df = batching.suggestion_requests(products_df, batch_size)
    return requests_df.select(
        *FETCH_KEY, "batch_no", col("asked").alias("products"), "body"
    )


def tariff_requests(
    spark: SparkSession, data_dir: str, batch_size: int = TARIFFS.size
) -> DataFrame:
    """Batch each account's deduplicated offers into request bodies for the tariff lookup."""
    products_df = batching.numbered_products(
        SourceTables(spark, data_dir).feed(CATALOG)
    )
    requests_df = batching.tariff_requests(products_df, batch_size)
    renamed_df = requests_df.withColumnsRenamed(
        {"asked": "offers", "keys": "offer_ids"}
    )
    return renamed_df.select(*FETCH_KEY, "batch_no", "offers", "offer_ids", "body")


def suggestion_quota_schedule(
    spark: SparkSession, data_dir: str, quota: Quota = SUGGESTION_QUOTA
) -> DataFrame:
    """Schedule each product's suggestion lookup so that its account stays within the quota."""
    tables = SourceTables(spark, data_dir)
    products_df = batching.numbered_products(tables.feed(CATALOG))
    return batching.quota_schedule(products_df, tables.runs, quota)


def retry_unanswered_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build retry batches for products missing a suggestion or tariff record."""
    tables = SourceTables(spark, data_dir)
    return batching.unanswered_lookups(
        _load_catalog_products(tables), tables.feed(SUGGESTIONS), tables.feed(TARIFFS)
    )


def suggestion_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's peak hourly suggestion lookups per day with the quota."""
    return fetching.quota_usage(SourceTables(spark, data_dir).feed(SUGGESTIONS))


def dropped_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers dropped from a snapshot in favor of an earlier offer for the same product."""
    return reconciliation.dropped_offers(
        SourceTables(spark, data_dir).records(CATALOG, TARIFFS)
    )


def orphan_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, unmatched and matched price, suggestion and tariff records."""
    tables = SourceTables(spark, data_dir)
    records_df = tables.records(PRICES, SUGGESTIONS, TARIFFS)
    return reconciliation.orphan_records(records_df, _load_catalog_products(tables))


def buybox_as_of_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each fetched price to the latest recommended price known at fetch time."""
    tables = SourceTables(spark, data_dir)
    return reconciliation.recommendation_as_of(
        tables.feed(PRICES), tables.feed(SUGGESTIONS)
    )
