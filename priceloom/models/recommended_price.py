"""Estimate the recommended price for days on which its lookup failed or the quota ran out.

All prices are log-transformed. The baseline is the first available of: the listing's last
recommendation, the product's last recommendation in any campaign, or the price adjusted by the
campaign's typical gap. A ridge regression predicts the residual from that baseline.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lag,
    last,
    lit,
    log,
    when,
    zeroifnull,
)

from priceloom.functions.numbers import clamp
from priceloom.functions.prices import is_discounted
from priceloom.models.training import (
    SCORING_DAYS,
    ScoringResult,
    build_feature_vector,
    in_scoring_window,
)
from priceloom.operators.history import (
    preceding_listing_days_window,
    listing_days,
    priced_rows,
)
from priceloom.operators.joins import join_skewed
from priceloom.operators.ordering import preceding_rows_window
from priceloom.schemas import LISTING_DAY_KEY
from priceloom.workspace import checkpoint, materialize

# Larger log differences are treated as data entry errors and clamped so they cannot skew the fit.
_MAX_CORRECTION = 0.5
# Prevents the estimate from overflowing a double.
_MAX_LOG_PRICE = 700


def estimate_recommended_prices(
    history: DataFrame, scoring_days: int = SCORING_DAYS
) -> ScoringResult:
    """Return an ``estimate`` per priced row in the scoring window, and an error report.

    The report compares the model's error with that of using the price as the estimate.
    """
    examples = checkpoint(_build_examples(history))
    is_scoring_row = in_scoring_window(history, scoring_days)
    training_df = examples.filter(~is_scoring_row & col("label").isNotNull())
    scoring_df = examples.filter(is_scoring_row)
    if training_df.filter(col("label") != 0).isEmpty():
        predictions = scoring_df.withColumn("prediction", lit(0.0))
    else:
        predictions = (
            LinearRegression(regParam=1e-4, solver="normal")
            .fit(training_df)
            .transform(scoring_df)
        )

    estimate = exp(clamp(col("start") + col("prediction"), _MAX_LOG_PRICE))
    estimates_df = predictions.select(
        *LISTING_DAY_KEY, "price", "recommended_price", estimate.alias("estimate")
    )
    report = estimates_df.agg(
        count("recommended_price").alias("checked_rows"),
        _mean_abs_log_error("estimate").alias("model_error"),
        _mean_abs_log_error("price").alias("plain_price_error"),
    )
    return ScoringResult(estimates_df, report)


def _mean_abs_log_error(prediction_col: str) -> Column:
    return avg(F.abs(log(prediction_col) - log("recommended_price")))


def _compute_previous_daily_mean(
    df: DataFrame, key: str, value: Column, output_col: str
) -> DataFrame:
    """Return, per key and date, the most recent non-null daily mean of ``value`` before that date."""
    daily_means = df.groupBy(key, "date").agg(avg(value).alias(output_col))
    return daily_means.withColumn(
        output_col,
        last(output_col, ignorenulls=True).over(preceding_rows_window([key], ["date"])),
    )


def _build_examples(history: DataFrame) -> DataFrame:
    """Build the features and the label, which is the clamped residual from the baseline.

    Features only use recommendations from earlier dates, to avoid target leakage.
    """
    valid_recommendation = when(col("recommended_price") > 0, col("recommended_price"))
    log_price = log("price")
    target = log("recommended_price")
    df = materialize(
        priced_rows(history)
        .withColumn("recommended_price", valid_recommendation)
        .select(
            *LISTING_DAY_KEY,
            "price",
            "recommended_price",
            is_discounted().alias("discounted"),
            last(target, ignorenulls=True)
            .over(preceding_listing_days_window())
            .alias("own"),
            (log_price - lag(log_price).over(listing_days())).alias("price_move"),
        )
    )
    market_means = _compute_previous_daily_mean(
        df.filter(col("product_id") != 0), "product_id", target, "market"
    )
    campaign_gaps = _compute_previous_daily_mean(
        df, "api_id", clamp(target - log_price, _MAX_CORRECTION), "usual_gap"
    )
    df = join_skewed(df, market_means, ["product_id", "date"], "left")
    df = join_skewed(df, materialize(campaign_gaps), ["api_id", "date"], "left")

    gap_adjusted_price = log_price + zeroifnull("usual_gap")
    baseline = coalesce("own", "market", gap_adjusted_price)
    deltas = [
        clamp(delta, _MAX_CORRECTION)
        for delta in (
            col("market") - baseline,
            gap_adjusted_price - baseline,
            col("price_move"),
        )
    ]
    is_new = col("own").isNull()
    return df.select(
        *LISTING_DAY_KEY,
        "price",
        "recommended_price",
        baseline.alias("start"),
        clamp(target - baseline, _MAX_CORRECTION).alias("label"),
        build_feature_vector(
            [*deltas, when(is_new, deltas[1]), is_new & col("discounted")]
        ),
    )
