"""Combine the records of all four feeds into one dated price row per run, account and product.

Instead of joining the feeds, their records are aggregated together in two stages, first by offer
and then by product. This scans the input once and prevents hot keys from skewing a task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, when

from priceloom.functions import records as record
from priceloom.functions.dates import to_local_date
from priceloom.marketplace import CATALOG, DEFAULT_RULES, PRICES, SnapshotRules
from priceloom.operators.joins import join_skewed
from priceloom.operators.pages import filter_by_runs, usable_records
from priceloom.schemas import (
    FETCH_KEY,
    OFFER_KEY,
    PRICE_COLUMNS,
    PRODUCT_KEY,
    SNAPSHOT_COLUMNS,
)


def aggregate_offers(
    records: DataFrame, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per offer with its fees and, if it is in the catalog, its ``first_seq``.

    Price and suggestion records have no offer ID, so they are grouped under a null ``offer_id``.
    """
    feed, seq = col("feed"), col("seq")
    record_values = records.filter(record.is_valid_record()).select(
        *FETCH_KEY,
        record.product_id(),
        record.offer_id(),
        feed,
        seq,
        *record.price_columns(rules),
        record.recommended_price(rules),
        *record.fee_columns(rules),
    )
    last_non_null_cols = ("price", "old_price", "recommended_price", *rules.fees)
    return record_values.groupBy(*OFFER_KEY).agg(
        F.min(when(feed == CATALOG.name, seq)).alias("first_seq"),
        max_by("vat", when(feed == PRICES.name, seq)).alias("vat"),
        *(record.last_non_null(name, seq) for name in last_non_null_cols),
    )


def aggregate_products(
    records: DataFrame, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per catalog product with its prices, first offer and that offer's fees."""
    return (
        aggregate_offers(records, rules)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.min("first_seq").alias("first_seq"),
            *(
                min_by(name, "first_seq").alias(name)
                for name in ("offer_id", *rules.fees)
            ),
            *(
                F.max(name).alias(name)
                for name in (*PRICE_COLUMNS, "recommended_price")
            ),
        )
        .filter(col("first_seq").isNotNull())
    )


def add_run_dates(runs: DataFrame, rules: SnapshotRules = DEFAULT_RULES) -> DataFrame:
    """Return each run with its snapshot ``date`` in the configured time zone."""
    date = to_local_date("run_ts", rules.time_zone).alias("date")
    return runs.select("run_id", "run_ts", "request_id", date)


def add_snapshot_metadata(
    products: DataFrame,
    runs: DataFrame,
    campaigns: DataFrame,
    rules: SnapshotRules = DEFAULT_RULES,
) -> DataFrame:
    """Add campaign, shop and date columns, dropping rows with no run manifest or campaign.

    The date comes from the run's start time, so a run that spans midnight has a single date. If
    ``campaigns`` has a ``run_id`` column, accounts only match the runs they are listed for.
    """
    join_keys = [name for name in FETCH_KEY if name in campaigns.columns]
    api_ids = campaigns.select(*join_keys, col("campaign_id").alias("api_id"))
    dated_products = join_skewed(products, add_run_dates(runs, rules), ["run_id"])
    return join_skewed(dated_products, api_ids, join_keys).withColumn(
        "shop_id", lit(rules.shop_id)
    )


def build_snapshot_from_records(
    records: DataFrame,
    runs: DataFrame,
    campaigns: DataFrame,
    rules: SnapshotRules = DEFAULT_RULES,
) -> DataFrame:
    """Build snapshot rows from typed records that have a ``feed`` column.

    In addition to the snapshot columns, the result has lineage columns: ``run_id``, ``run_ts``,
    ``request_id``, ``account_id`` and ``first_seq``.
    """
    return add_snapshot_metadata(
        aggregate_products(records, rules), runs, campaigns, rules
    )


def build_snapshot_from_pages(
    pages: DataFrame,
    runs: DataFrame,
    campaigns: DataFrame,
    rules: SnapshotRules = DEFAULT_RULES,
) -> DataFrame:
    """Build snapshot rows from raw responses, filtering to ``runs`` before parsing."""
    return build_snapshot_from_records(
        usable_records(filter_by_runs(pages, runs)), runs, campaigns, rules
    )


def select_published_columns(snapshot: DataFrame) -> DataFrame:
    """Select the run ID, account ID and the twelve snapshot columns."""
    return snapshot.select(*FETCH_KEY, *SNAPSHOT_COLUMNS)
