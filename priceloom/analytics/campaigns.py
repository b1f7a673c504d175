"""Per-campaign time series reports on snapshot quality, assortment and price level.

The data is skewed: one campaign may account for a third of the history. Rows are therefore
aggregated to daily summaries before any per-campaign sort.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    exp,
    inline,
    lag,
    lead,
    lit,
    log,
    signum,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from priceloom.functions.dates import week_start
from priceloom.functions.prices import (
    is_above_recommended,
    is_comparable,
    is_discounted,
    price_ratio,
)
from priceloom.marketplace import CAMPAIGN_ATTRIBUTE_ID
from priceloom.operators.accounts import get_attribute_values
from priceloom.operators.history import campaign_days_window, current_rows, listing_days
from priceloom.operators.joins import join_skewed
from priceloom.operators.ordering import top_n_per_group
from priceloom.operators.quantiles import exact_median
from priceloom.schemas import CAMPAIGN_DAY_KEY, LISTING_KEY, LISTING_DAY_KEY
from priceloom.workspace import materialize

_COMPLETENESS_COLUMNS = {
    "products": "product_id",
    "with_price": "price",
    "with_old_price": "old_price",
    "with_vat": "vat",
    "with_recommended": "recommended_price",
    "with_sales_percent": "sales_percent",
    "with_fulfillment": "fbo_fulfillment_amount",
    "with_equering": "equering_cost",
}
# One metric for each of the four feeds.
_FEED_HEALTH_METRICS = (
    "products",
    "with_price",
    "with_recommended",
    "with_sales_percent",
)


def completeness(history: DataFrame) -> DataFrame:
    """Count the non-null values in each snapshot.

    A snapshot is ``degraded`` if any feed's count is less than half that of the previous snapshot.
    """
    counts = (
        F.count(column).alias(name) for name, column in _COMPLETENESS_COLUMNS.items()
    )
    degraded_flags = (
        2 * col(name) < lag(name, 1, 0).over(campaign_days_window())
        for name in _FEED_HEALTH_METRICS
    )
    return (
        current_rows(history)
        .groupBy(*CAMPAIGN_DAY_KEY)
        .agg(*counts)
        .withColumns(
            {
                "previous_date": lag("date").over(campaign_days_window()),
                "degraded": reduce(or_, degraded_flags),
            }
        )
    )


def missing_days(history: DataFrame) -> DataFrame:
    """Find snapshot gaps between each campaign's first date and the last date in the history."""
    last_date = history.agg(F.max("date")).scalar()
    next_date = lead("date").over(campaign_days_window())
    return (
        history.groupBy(*CAMPAIGN_DAY_KEY)
        .agg(count_distinct("product_id").alias("products_before"))
        .withColumn("following", next_date)
        .withColumns(
            {
                "gap_start": date_add("date", 1),
                "gap_end": coalesce(date_sub("following", 1), last_date),
            }
        )
        .filter(col("gap_start") <= col("gap_end"))
        .select(
            "api_id",
            "gap_start",
            "gap_end",
            (datediff("gap_end", "gap_start") + 1).alias("days"),
            col("following").isNull().alias("ongoing"),
            "products_before",
        )
    )


def assortment_changes(history: DataFrame) -> DataFrame:
    """Return the products listed, delisted or relisted since each campaign's previous snapshot.

    A product present on both adjacent days cannot produce an event, so most rows are filtered out
    before the join with the campaign's snapshot dates.
    """
    date = col("date")
    seen_before = col("seen_before")
    seen_after = col("seen_after")
    previous_date = col("previous")
    next_date = col("following")
    snapshot_dates = (
        history.select(*CAMPAIGN_DAY_KEY)
        .distinct()
        .withColumn("previous", lag(date).over(campaign_days_window()))
        .withColumn("following", lead(date).over(campaign_days_window()))
    )
    boundary_rows = (
        history.select(*LISTING_DAY_KEY)
        .distinct()
        .withColumn("seen_before", lag(date).over(listing_days()))
        .withColumn("seen_after", lead(date).over(listing_days()))
        .filter(~datediff(seen_after, seen_before).eqNullSafe(2))
    )
    listed_event = struct(
        date,
        when(seen_before.isNull(), "listed").otherwise("relisted").alias("event"),
        previous_date.alias("previous_date"),
        seen_before.alias("last_seen"),
    )
    delisted_event = struct(
        next_date.alias("date"),
        lit("delisted").alias("event"),
        date.alias("previous_date"),
        date.alias("last_seen"),
    )
    events = array(
        when(~previous_date.eqNullSafe(seen_before), listed_event),
        when(~next_date.eqNullSafe(seen_after), delisted_event),
    )
    return (
        join_skewed(boundary_rows, snapshot_dates, CAMPAIGN_DAY_KEY)
        .select(*LISTING_KEY, inline(events))
        .dropna(subset="event")
        .select(*CAMPAIGN_DAY_KEY, "product_id", "event", "previous_date", "last_seen")
    )


def price_index(history: DataFrame) -> DataFrame:
    """Compute a chained Jevons index (base 100); each link uses products priced on both dates."""
    log_price = log(when(col("price") > 0, col("price")))
    prior_days_window = (
        Window.partitionBy("api_id")
        .orderBy(unix_date("date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    log_changes = (
        current_rows(history)
        .withColumn("since", lag("date").over(listing_days()))
        .withColumn("move", log_price - lag(log_price).over(listing_days()))
        .groupBy(*CAMPAIGN_DAY_KEY, "since")
        .agg(F.count("move").alias("products"), avg("move").alias("move"))
        .withColumn(
            "consecutive", col("since") == F.max("date").over(prior_days_window)
        )
    )
    chain_links = log_changes.groupBy(*CAMPAIGN_DAY_KEY).agg(
        zeroifnull(F.max(when(col("consecutive"), col("products")))).alias("matched"),
        zeroifnull(F.max(when(col("consecutive"), col("move")))).alias("move"),
    )
    return chain_links.select(
        *CAMPAIGN_DAY_KEY,
        "matched",
        exp("move").alias("link"),
        (100 * exp(F.sum("move").over(campaign_days_window()))).alias("price_index"),
    )


def recommendation_gap(history: DataFrame) -> DataFrame:
    """Compare actual and recommended prices per campaign and day."""
    gap_sign = when(is_comparable(), signum(col("price") - col("recommended_price")))
    comparisons = materialize(
        current_rows(history).select(
            *CAMPAIGN_DAY_KEY, price_ratio().alias("ratio"), gap_sign.alias("standing")
        )
    )
    counts = comparisons.groupBy(*CAMPAIGN_DAY_KEY).agg(
        F.count("*").alias("products"),
        F.count("ratio").alias("compared"),
        count_if(col("standing") > 0).alias("above"),
        count_if(col("standing") == 0).alias("equal"),
        count_if(col("standing") < 0).alias("below"),
        avg("ratio").alias("mean_ratio"),
    )
    medians = exact_median(comparisons, CAMPAIGN_DAY_KEY, "ratio", "median_ratio")
    return counts.join(medians.drop("count"), list(CAMPAIGN_DAY_KEY), "left")


def top_overpriced(history: DataFrame, count: int = 10) -> DataFrame:
    """Return the products furthest above recommended price in each campaign's latest snapshot."""
    latest_dates = materialize(
        history.groupBy("api_id").agg(F.max("date").alias("date"))
    )
    overpriced = (
        current_rows(join_skewed(history, latest_dates, CAMPAIGN_DAY_KEY, "left_semi"))
        .filter(is_above_recommended())
        .withColumn("ratio", price_ratio())
    )
    return top_n_per_group(
        overpriced, ["api_id"], [desc("ratio"), "product_id"], count
    ).select(
        "api_id",
        "place",
        "date",
        "product_id",
        "offer_id",
        "price",
        "recommended_price",
        "ratio",
    )


def tenant_report(
    history: DataFrame, accounts: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Aggregate weekly metrics per tenant; a shared campaign counts toward each of its tenants."""
    campaign_tenants = (
        get_attribute_values(attributes, CAMPAIGN_ATTRIBUTE_ID, "api_id")
        .join(accounts.withColumnRenamed("id", "account_id"), "account_id")
        .select("api_id", "client_id")
        .dropna()
        .distinct()
    )
    count_exprs = {
        "listing_days": F.count("*"),
        "discounted": count_if(is_discounted()),
        "above_recommended": count_if(is_above_recommended()),
    }
    weekly_listing_stats = (
        current_rows(history)
        .groupBy(*LISTING_KEY, week_start("date").alias("week_start"))
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.sum("sales_percent").alias("fee_sum"),
            F.count("sales_percent").alias("fee_days"),
        )
    )
    return (
        join_skewed(weekly_listing_stats, campaign_tenants, ["api_id"])
        .groupBy("client_id", "week_start")
        .agg(
            count_distinct("api_id").alias("campaigns"),
            count_distinct("product_id").alias("products"),
            *(F.sum(name).alias(name) for name in count_exprs),
            try_divide(F.sum("fee_sum"), F.sum("fee_days")).alias("mean_sales_percent"),
        )
    )
