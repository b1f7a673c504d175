"""Cross-campaign analytics per product. Product ID 0 is a placeholder for a missing product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    exp,
    lit,
    log,
    max_by,
    sort_array,
    struct,
    when,
)

from priceloom.operators.history import current_rows, latest_prices, priced_rows
from priceloom.operators.joins import join_skewed
from priceloom.operators.quantiles import exact_median
from priceloom.schemas import LISTING_KEY, LISTING_DAY_KEY
from priceloom.workspace import materialize

# Iterations in one plan reuse the listings' shuffles; truncate the lineage after this many.
_ITERATIONS_PER_CHECKPOINT = 5


def filter_valid_products(history: DataFrame) -> DataFrame:
    """Filter out product ID 0, which cannot be compared across campaigns."""
    return history.filter(col("product_id") != 0)


def price_spread(history: DataFrame) -> DataFrame:
    """Compute min, second-lowest, median and max price per product and day with several sellers."""
    product_day_key = ["product_id", "date"]
    prices = materialize(
        priced_rows(filter_valid_products(history)).select(*LISTING_DAY_KEY, "price")
    )
    extremes = prices.groupBy(*product_day_key).agg(
        count("*").alias("sellers"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        F.min(struct("price", "api_id"))["api_id"].alias("cheapest_api_id"),
    )
    medians = exact_median(
        prices, product_day_key, "price", "median_price", second_price=lambda _: lit(2)
    )
    return (
        extremes.filter(col("sellers") > 1)
        .join(medians, product_day_key)
        .select(
            *product_day_key,
            "sellers",
            "low_price",
            "median_price",
            "high_price",
            "cheapest_api_id",
            "second_price",
        )
    )


def price_outliers(
    history: DataFrame, factor: float = 5, min_prices: int = 5
) -> DataFrame:
    """Find prices that are not positive, or more than ``factor`` times off the product's median."""
    price = col("price")
    median_price = col("usual_price")
    prices = materialize(
        current_rows(filter_valid_products(history))
        .select(*LISTING_DAY_KEY, price)
        .dropna()
    )
    medians = exact_median(
        prices.filter(price > 0), ["product_id"], "price", "usual_price"
    )
    outlier_type = (
        when(price <= 0, "not_positive")
        .when(price > factor * median_price, "too_high")
        .when(factor * price < median_price, "too_low")
    )
    return (
        join_skewed(
            prices, medians.filter(col("count") >= min_prices), ["product_id"], "left"
        )
        .select(*LISTING_DAY_KEY, price, median_price, outlier_type.alias("kind"))
        .dropna(subset="kind")
    )


def vat_conflicts(history: DataFrame) -> DataFrame:
    """Find products whose latest VAT rate differs across campaigns.

    Campaigns are counted per rate first, so the collected array holds only distinct rates.
    """
    majority = F.max(struct("count", "vat"))
    return (
        current_rows(filter_valid_products(history))
        .dropna(subset="vat")
        .groupBy(*LISTING_KEY)
        .agg(max_by("vat", "date").alias("vat"))
        .groupBy("product_id", "vat")
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("campaigns"),
            sort_array(collect_list("vat")).alias("rates"),
            majority["vat"].alias("majority_rate"),
            (F.sum("count") - majority["count"]).alias("dissenters"),
        )
        .filter(col("dissenters") > 0)
    )


def campaign_price_levels(history: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate a like-for-like price index per campaign; above 1 is more expensive than its peers.

    Log price is modelled as a product effect plus a campaign effect (two-way fixed effects). Each
    iteration fits each set of effects with the other held fixed, so campaigns with no products in
    common are still compared indirectly through other campaigns.
    """
    log_price = log("price").alias("y")
    latest = materialize(
        latest_prices(filter_valid_products(history)).select(*LISTING_KEY, log_price)
    )
    shared_products = latest.groupBy("product_id").count().filter(col("count") > 1)
    listings = materialize(
        join_skewed(latest, shared_products, ["product_id"], "left_semi")
    )

    def aggregate_effects(df: DataFrame, key: str, effect: Column) -> DataFrame:
        return df.groupBy(key).agg(effect.alias("effect"), count("*").alias("products"))

    def fit_effects(key: str, fixed_key: str, fixed_effects: DataFrame) -> DataFrame:
        mean_residual = avg(col("y") - col("effect"))
        return aggregate_effects(
            join_skewed(listings, fixed_effects, [fixed_key]), key, mean_residual
        )

    campaign_effects = aggregate_effects(listings, "api_id", lit(0.0))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            campaign_effects = materialize(campaign_effects)
        campaign_effects = fit_effects(
            "api_id",
            "product_id",
            fit_effects("product_id", "api_id", campaign_effects),
        )
    return campaign_effects.select(
        "api_id", "products", exp("effect").alias("price_level")
    )
