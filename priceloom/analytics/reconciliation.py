"""Feed reconciliation: records excluded from a snapshot, and changes between runs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    when,
)

from priceloom.functions import records as record
from priceloom.functions.dates import time_bucket
from priceloom.operators.joins import join_skewed, union_all
from priceloom.operators.ordering import add_previous_value
from priceloom.operators.reductions import get_price_events, get_recommendation_events
from priceloom.operators.snapshot import aggregate_offers
from priceloom.schemas import (
    FETCH_KEY,
    OFFER_KEY,
    PRODUCT_KEY,
    RECORD_KEY,
    SCAN_KEY,
    VALUE_COLUMNS,
)
from priceloom.workspace import checkpoint, materialize

_MATCH_CATEGORIES = ("invalid", "outside_catalog", "other_offer", "matched")


def dropped_offers(records: DataFrame) -> DataFrame:
    """Return offers dropped in favor of their product's first offer, with both sales fees."""
    catalog_offers = aggregate_offers(records).dropna(subset="first_seq")
    offers = checkpoint(catalog_offers.select(*OFFER_KEY, "first_seq", "sales_percent"))
    first_offers = offers.groupBy(*PRODUCT_KEY).agg(
        min_by("offer_id", "first_seq").alias("kept_offer_id"),
        min_by("sales_percent", "first_seq").alias("kept_sales_percent"),
        count("*").alias("offers"),
    )
    return (
        join_skewed(offers, first_offers.filter(col("offers") > 1), PRODUCT_KEY)
        .filter(col("offer_id") != col("kept_offer_id"))
        .select(*OFFER_KEY, "kept_offer_id", "sales_percent", "kept_sales_percent")
    )


def orphan_records(records: DataFrame, products: DataFrame) -> DataFrame:
    """Count distinct ``records`` per run, account and feed: matched, or unmatched by reason."""
    is_valid = record.is_valid_record().alias("valid")
    record_counts = (
        records.select(*SCAN_KEY, "seq", record.product_id(), "shop_sku", is_valid)
        .groupBy(*SCAN_KEY, "product_id", "shop_sku", "valid")
        .agg(count_distinct("seq").alias("records"))
    )
    category = (
        when(~col("valid"), "invalid")
        .when(col("offer_id").isNull(), "outside_catalog")
        .when(col("shop_sku") != col("offer_id"), "other_offer")
        .otherwise("matched")
    )
    category_counts = (
        F.sum(when(category == name, col("records")).otherwise(0)).alias(name)
        for name in _MATCH_CATEGORIES
    )
    return (
        join_skewed(record_counts, products, PRODUCT_KEY, "left")
        .groupBy(*SCAN_KEY)
        .agg(F.sum("records").alias("records"), *category_counts)
    )


def recommendation_as_of(
    prices: DataFrame, suggestions: DataFrame, max_age: timedelta = timedelta(hours=48)
) -> DataFrame:
    """As-of join each fetched price to the latest recommended price from any run.

    Prices and recommendations are unioned into one timeline, recommendations first on a tie, and
    each price takes the last recommendation before it. No price ever matches more than one.
    """
    price_events = get_price_events(prices).withColumn("is_price", lit(True))
    recommendation_events = get_recommendation_events(suggestions).withColumn(
        "is_price", lit(False)
    )
    timeline = add_previous_value(
        union_all(price_events, recommendation_events).distinct(),
        "quote",
        when(~col("is_price"), struct("recommended_price", "fetched_at")),
        keys=["account_id", "product_id"],
        order=["fetched_at", "is_price", "run_id", "seq"],
    )
    recent_quote = when(
        col("fetched_at") - col("quote.fetched_at") <= max_age, col("quote")
    )
    return timeline.filter("is_price").select(
        *RECORD_KEY,
        "product_id",
        "fetched_at",
        "price",
        recent_quote["recommended_price"].alias("recommended_price"),
        recent_quote["fetched_at"].alias("recommended_at"),
    )


def run_to_run_changes(snapshot: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes between each account's consecutive snapshots."""
    rows = materialize(
        snapshot.select(*PRODUCT_KEY, "run_ts", struct(*VALUE_COLUMNS).alias("row"))
    )
    run_pairs = checkpoint(
        add_previous_value(
            rows.select(*FETCH_KEY, "run_ts").distinct(),
            "previous_run_id",
            col("run_id"),
            keys=["account_id"],
            order=["run_ts", "run_id"],
            block=time_bucket(col("run_ts"), timedelta(hours=1)),
        ).drop("run_ts")
    )
    previous_rows = rows.withColumnsRenamed({"run_id": "previous_run_id", "row": "old"})
    previous_by_run = join_skewed(
        previous_rows, run_pairs, ["account_id", "previous_run_id"]
    )
    old, new = col("old"), col("row")
    changed_columns = array_compact(
        array(*(when(~old[name].eqNullSafe(new[name]), name) for name in VALUE_COLUMNS))
    )
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changes = (
        rows.join(previous_by_run.select(*PRODUCT_KEY, old), list(PRODUCT_KEY), "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *PRODUCT_KEY,
            change_type.alias("change"),
            when(change_type == "update", changed_columns)
            .otherwise(array())
            .alias("changed_columns"),
        )
    )
    return join_skewed(changes, run_pairs, FETCH_KEY).select(
        *PRODUCT_KEY, "previous_run_id", "change", "changed_columns"
    )
