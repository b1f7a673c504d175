"""Time-series analytics per listing: price changes, validity periods, discounts, fees and proceeds.

A listing is a product in a campaign. All functions take the appended price history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from priceloom.functions.dates import week_start
from priceloom.functions.prices import is_discounted
from priceloom.operators.history import (
    current_rows,
    preceding_listing_days_window,
    latest_prices,
    listing_days,
    priced_rows,
)
from priceloom.schemas import FEE_COLUMNS, LISTING_KEY, LISTING_DAY_KEY, PRICE_COLUMNS


def price_changes(history: DataFrame) -> DataFrame:
    """Return every price that differs from the listing's previous non-null price."""
    return (
        current_rows(history)
        .dropna(subset="price")
        .select(
            *LISTING_DAY_KEY,
            "price",
            lag("date").over(listing_days()).alias("previous_date"),
            lag("price").over(listing_days()).alias("previous_price"),
        )
        .filter(col("price") != col("previous_price"))
        .withColumn("ratio", try_divide("price", "previous_price"))
    )


def validity_periods(history: DataFrame) -> DataFrame:
    """Return SCD Type 2 periods of unchanged price, old price and VAT; ``valid_to`` is exclusive."""
    tracked_values = struct(*PRICE_COLUMNS)
    period_start = F.max(when(col("starts"), col("date"))).over(listing_days())
    period_window = listing_days("valid_from")
    return (
        current_rows(history)
        .withColumn(
            "starts",
            ~tracked_values.eqNullSafe(lag(tracked_values).over(listing_days())),
        )
        .withColumn("valid_from", period_start)
        .groupBy(*LISTING_KEY, "valid_from", *PRICE_COLUMNS)
        .agg(F.max("date").alias("last_seen"), count("*").alias("snapshots"))
        .withColumn("valid_to", lead("valid_from").over(period_window))
        .select(
            *LISTING_KEY,
            "valid_from",
            "valid_to",
            "last_seen",
            *PRICE_COLUMNS,
            "snapshots",
        )
    )


def forward_fill_daily(history: DataFrame, max_days: int = 7) -> DataFrame:
    """Build a gap-free daily series per listing, forward-filling prices for up to ``max_days``."""
    date = col("date")
    observation = when(col("price").isNotNull(), struct("price", date))
    fill_end_date = coalesce(date_sub(lead(date).over(listing_days()), 1), date)
    recent_observation = when(datediff("day", "known.date") <= max_days, col("known"))
    return (
        current_rows(history)
        .withColumn("known", last(observation, ignorenulls=True).over(listing_days()))
        .withColumn("until", fill_end_date)
        .select(
            *LISTING_DAY_KEY,
            "known",
            explode(sequence(lit(0), datediff("until", date))),
        )
        .withColumn("day", date_add(date, col("col")))
        .select(
            *LISTING_KEY,
            col("day").alias("date"),
            (col("day") == date).alias("observed"),
            recent_observation["price"].alias("price"),
            recent_observation["date"].alias("price_date"),
        )
    )


def weekly_summary(history: DataFrame) -> DataFrame:
    """Compute the open, close, low, high and mean price per listing and week."""
    return (
        priced_rows(history)
        .groupBy(*LISTING_KEY, week_start("date").alias("week_start"))
        .agg(
            count("*").alias("days"),
            min_by("price", "date").alias("open_price"),
            max_by("price", "date").alias("close_price"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            avg("price").alias("mean_price"),
            count_if(is_discounted()).alias("discount_days"),
        )
    )


def fee_changes(history: DataFrame) -> DataFrame:
    """Return fee changes by date, with the number of affected listings and campaigns."""
    fee_transitions = [
        struct(
            lit(fee).alias("fee"),
            last(fee, ignorenulls=True)
            .over(preceding_listing_days_window())
            .alias("old_value"),
            col(fee).alias("new_value"),
        )
        for fee in FEE_COLUMNS
    ]
    return (
        current_rows(history)
        .select("api_id", "date", array(*fee_transitions).alias("steps"))
        .select("api_id", "date", inline("steps"))
        .filter(col("old_value") != col("new_value"))
        .groupBy("date", "fee", "old_value", "new_value")
        .agg(count("*").alias("listings"), count_distinct("api_id").alias("campaigns"))
    )


def discount_audit(history: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Check each strikethrough price against the actual prices of the prior ``lookback_days``."""
    lookback_window = listing_days(unix_date("date")).rangeBetween(-lookback_days, -1)
    price = col("price")
    old_price = col("old_price")
    verdict = (
        when(col("prior_days") == 0, "unknown")
        .when(old_price > col("prior_high"), "inflated")
        .otherwise("supported")
    )
    prior_stats = {
        "prior_days": count(price).over(lookback_window),
        "prior_low": F.min(price).over(lookback_window),
        "prior_high": F.max(price).over(lookback_window),
    }
    return (
        priced_rows(history)
        .withColumns(prior_stats)
        .filter(is_discounted())
        .withColumn("discount", (old_price - price) / old_price)
        .select(
            *LISTING_DAY_KEY,
            price,
            old_price,
            "discount",
            *prior_stats,
            verdict.alias("verdict"),
        )
    )


def _vat_amount(price: Column) -> Column:
    return price * zeroifnull("vat") / (1 + zeroifnull("vat"))


def _total_fees(price: Column) -> Column:
    fee_percent = zeroifnull("sales_percent") + zeroifnull("equering_cost")
    return price * fee_percent / 100 + zeroifnull("fbo_fulfillment_amount")


def _net_revenue(price: Column) -> Column:
    return price - _vat_amount(price) - _total_fees(price)


def net_proceeds(history: DataFrame) -> DataFrame:
    """Compute the seller's net revenue at the current price and at the recommended price.

    A missing rate or fee counts as 0, and a missing percentage marks the result as ``estimated``.
    """
    price = col("price")
    recommended = col("recommended_price")
    percentages = col("vat") + col("sales_percent") + col("equering_cost")
    return latest_prices(history).select(
        *LISTING_DAY_KEY,
        price,
        _vat_amount(price).alias("vat_amount"),
        _total_fees(price).alias("fees"),
        _net_revenue(price).alias("net"),
        when(recommended > 0, _net_revenue(recommended)).alias("net_at_recommended"),
        percentages.isNull().alias("estimated"),
    )


def backtest_repricing(
    history: DataFrame, min_ratio: float = 0.95, max_ratio: float = 1.05
) -> DataFrame:
    """Backtest following the recommended price for each listing, and compute its next price.

    The simulated price starts at the first actual price. After each priced day it moves to that
    day's recommendation, clamped to between ``min_ratio`` and ``max_ratio`` times its last value.
    A win is a price at or below the recommendation. A listing has one row per day, so the
    collected array stays small.
    """

    def append_next_price(prices: Column, day: Column) -> Column:
        last_price = element_at(prices, -1)
        target = day["recommended_price"]
        clamped = least(
            greatest(target, min_ratio * last_price), max_ratio * last_price
        )
        return array_append(prices, when(target > 0, clamped).otherwise(last_price))

    day = struct("date", "price", "recommended_price", "vat", *FEE_COLUMNS)
    price_path, days = col("path"), col("days")
    simulated_days = transform(
        days, lambda row, i: row.withField("simulated", price_path[i])
    )
    price = col("price")
    simulated = col("simulated")
    recommended = col("recommended_price")
    return (
        priced_rows(history)
        .groupBy(*LISTING_KEY)
        .agg(sort_array(collect_list(day)).alias("days"))
        .withColumn("path", aggregate(days, array(days[0]["price"]), append_next_price))
        .select(
            *LISTING_KEY,
            element_at(price_path, -1).alias("next_price"),
            inline(simulated_days),
        )
        .groupBy(*LISTING_KEY)
        .agg(
            count("*").alias("days"),
            count_if(recommended > 0).alias("compared"),
            count_if(price <= recommended).alias("actual_wins"),
            count_if(simulated <= recommended).alias("simulated_wins"),
            avg(_net_revenue(price)).alias("actual_net"),
            avg(_net_revenue(simulated)).alias("simulated_net"),
            F.max("next_price").alias("next_price"),
        )
    )
