"""Approximate aggregates over the full history, using small fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from priceloom.functions import records as record
from priceloom.functions.dates import week_start
from priceloom.functions.numbers import hash_bucket
from priceloom.functions.prices import price_ratio
from priceloom.operators.history import priced_rows

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2**14 HyperLogLog registers: a standard error of 0.8%, in 16 KB.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# Per-task sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def daily_sketches(history: DataFrame) -> DataFrame:
    """Compute each date's row count and mergeable HLL sketches of its products and listings."""
    listing_hash = xxhash64("api_id", "product_id")
    return history.groupBy("date").agg(
        count("*").alias("stored_rows"),
        hll_sketch_agg("product_id", _REGISTER_BITS).alias("products"),
        hll_sketch_agg(listing_hash, _REGISTER_BITS).alias("listings"),
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products and listings per day, per week and overall from daily sketches."""
    periods = map_from_arrays(
        lit(["day", "week", "all"]), array("date", week_start("date"), lit(None))
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("products", "listings")
    )
    return (
        sketches.select("*", explode(periods).alias("period", "start"))
        .groupBy("period", "start")
        .agg(
            coalesce("start", F.min("date")).alias("period_start"),
            F.sum("stored_rows").alias("stored_rows"),
            *estimates,
        )
        .drop("start")
    )


def price_quantiles(
    history: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate daily percentiles of the price and of its ratio to the recommended price."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        priced_rows(history)
        .withColumn("buybox_ratio", price_ratio())
        .unpivot("date", ["price", "buybox_ratio"], "measure", "value")
        .dropna()
        .groupBy("date", "measure")
        .agg(
            count("*").alias("n"),
            percentile_approx("value", probabilities, _RANK_ACCURACY).alias("estimate"),
        )
        .withColumn("percentile", lit(list(percentiles)))
        .select("date", "measure", "n", inline(arrays_zip("percentile", "estimate")))
        .select("date", "measure", "percentile", "n", "estimate")
    )


def popular_products(suggestions: DataFrame, inverse_support: int = 2000) -> DataFrame:
    """Find heavy hitters: products with at least ``1 / inverse_support`` of all suggestion lookups.

    A Misra-Gries sketch is built in one pass. It never undercounts, and overcounts by less than
    half the threshold, so no heavy hitter is missed and no rare product is reported.
    """
    max_items_tracked = lit(8 * inverse_support)
    accumulate = call_function(
        "approx_top_k_accumulate", col("market_sku"), max_items_tracked
    )
    combine = call_function("approx_top_k_combine", col("summary"), max_items_tracked)
    estimate = call_function(
        "approx_top_k_estimate", col("summary"), lit(2 * inverse_support)
    )
    return (
        suggestions.filter(record.has_product_id())
        .withColumn("merge_group", hash_bucket(_MERGE_GROUPS, spark_partition_id()))
        .groupBy("merge_group")
        .agg(accumulate.alias("summary"), count("*").alias("total"))
        # Group by a constant: unlike a global aggregate, it is not evaluated on empty input.
        .groupBy(lit(True))
        .agg(combine.alias("summary"), F.sum("total").alias("total"))
        .select(inline(estimate), "total")
        .select(col("item").alias("product_id"), col("count").alias("lookups"), "total")
        .filter(col("lookups") * inverse_support >= col("total"))
    )
