"""Aggregate each feed to one row per product or offer, and enrich a catalog with the result.

"First" and "last" are ordered by ``seq``, the arrival order within a run and account. Each
reduction is an aggregation, so hot product keys are partially aggregated before the shuffle.
Duplicate rows only affect counts, so the input is deduplicated only when a count is returned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, max_by, min_by

from priceloom.functions import records as record
from priceloom.marketplace import (
    CATALOG,
    DEFAULT_RULES,
    PRICES,
    SUGGESTIONS,
    Feed,
    SnapshotRules,
)
from priceloom.schemas import KEY_COLUMN_RENAMES, OFFER_KEY, PRODUCT_KEY, RECORD_KEY


def _filter_listed_entries(catalog: DataFrame) -> DataFrame:
    valid_entries = catalog.filter(record.is_valid_catalog_entry()).withColumnsRenamed(
        KEY_COLUMN_RENAMES
    )
    return valid_entries.select(*OFFER_KEY, "seq")


def _get_first_offers(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*PRODUCT_KEY).agg(
        min_by("offer_id", "seq").alias("offer_id"),
        F.min("seq").alias("first_seq"),
        count("*").alias("entries"),
    )


def get_catalog_products(catalog: DataFrame) -> DataFrame:
    """Return each listed product with its first offer and catalog position (``first_seq``)."""
    return _get_first_offers(_filter_listed_entries(catalog)).drop("entries")


def dedup_products(catalog: DataFrame) -> DataFrame:
    """Return the ``get_catalog_products`` rows with a count of distinct ``entries`` per product."""
    return _get_first_offers(_filter_listed_entries(catalog).distinct())


def get_price_events(prices: DataFrame) -> DataFrame:
    """Return timestamped events for price records with a product ID and a non-null ``price``."""
    event_cols = [
        *RECORD_KEY,
        record.product_id(),
        "fetched_at",
        col("price.value").alias("price"),
    ]
    return (
        prices.filter(record.has_product_id())
        .select(*event_cols)
        .filter(col("price").isNotNull())
    )


def get_recommendation_events(
    suggestions: DataFrame, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Return timestamped events for suggestions with a product ID and a ``recommended_price``."""
    event_cols = [
        *RECORD_KEY,
        record.product_id(),
        "fetched_at",
        record.recommended_price(rules),
    ]
    events = suggestions.filter(record.has_product_id()).select(*event_cols)
    return events.filter(col("recommended_price").isNotNull())


def _extract_price_values(prices: DataFrame, rules: SnapshotRules) -> DataFrame:
    valid_prices = prices.filter(record.is_valid_price()).withColumnsRenamed(
        KEY_COLUMN_RENAMES
    )
    return valid_prices.select(*PRODUCT_KEY, "seq", *record.price_columns(rules))


def _aggregate_latest_prices(price_values: DataFrame) -> DataFrame:
    seq = col("seq")
    return price_values.groupBy(*PRODUCT_KEY).agg(
        record.last_non_null("price", seq),
        record.last_non_null("old_price", seq),
        max_by("vat", seq).alias("vat"),
        count("*").alias("records"),
    )


def get_latest_prices(
    prices: DataFrame, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Return each product's last non-null price and old price, and the VAT of its last record.

    The two prices are resolved independently. VAT is the only value that a later record can reset
    by omitting it.
    """
    return _aggregate_latest_prices(_extract_price_values(prices, rules).distinct())


def _extract_recommendations(suggestions: DataFrame, rules: SnapshotRules) -> DataFrame:
    candidate_count = array_size(record.recommended_prices(rules)).alias("candidates")
    return (
        suggestions.filter(record.has_product_id())
        .withColumnsRenamed(KEY_COLUMN_RENAMES)
        .select(*PRODUCT_KEY, "seq", record.recommended_price(rules), candidate_count)
        .filter(col("candidates") > 0)
    )


def _aggregate_latest_recommendations(recommendations: DataFrame) -> DataFrame:
    return recommendations.groupBy(*PRODUCT_KEY).agg(
        max_by("recommended_price", "seq").alias("recommended_price"),
        F.sum("candidates").alias("candidates"),
    )


def get_latest_buybox(
    suggestions: DataFrame, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Return each product's latest recommended price and total number of ``candidates``."""
    return _aggregate_latest_recommendations(
        _extract_recommendations(suggestions, rules).distinct()
    )


def pivot_tariffs(
    tariffs: DataFrame, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Pivot each offer's fee lists into columns, keeping the last non-null value of each fee."""
    return (
        tariffs.filter(record.is_valid_tariff())
        .withColumnsRenamed(KEY_COLUMN_RENAMES)
        .select(*OFFER_KEY, "seq", *record.fee_columns(rules))
        .groupBy(*OFFER_KEY)
        .agg(*(record.last_non_null(fee, col("seq")) for fee in rules.fees))
    )


def reduce_feed(
    feed: Feed, records: DataFrame, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate a feed to its snapshot values: one row per product, or per offer for tariffs."""
    if feed == CATALOG:
        return get_catalog_products(records)
    if feed == PRICES:
        return _aggregate_latest_prices(_extract_price_values(records, rules)).drop(
            "records"
        )
    if feed == SUGGESTIONS:
        return _aggregate_latest_recommendations(
            _extract_recommendations(records, rules)
        ).drop("candidates")
    return pivot_tariffs(records, rules)


def enrich_prices(
    products: DataFrame, prices: DataFrame, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Left join price, old price and VAT onto ``products``; missing values are null."""
    return products.join(reduce_feed(PRICES, prices, rules), list(PRODUCT_KEY), "left")


def enrich_suggestions(
    products: DataFrame, suggestions: DataFrame, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Left join the recommended price onto ``products``; missing values are null."""
    return products.join(
        reduce_feed(SUGGESTIONS, suggestions, rules), list(PRODUCT_KEY), "left"
    )


def enrich_tariffs(
    products: DataFrame, tariffs: DataFrame, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Left join fees onto ``products`` by offer key, with no fallback to another offer's fees."""
    return products.join(pivot_tariffs(tariffs, rules), list(OFFER_KEY), "left")
