"""Predict which listings will change price by the next day, to prioritize the limited lookup quota.

The model is a logistic regression on historical listing and campaign repricing rates, campaign
weekday seasonality, active discounts and same-day price changes. No feature uses data from after
its own date.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    lag,
    lead,
    lit,
    log,
    log1p,
    try_divide,
    weekday,
    when,
    zeroifnull,
    zip_with,
)

from priceloom.functions.prices import is_discounted, price_ratio
from priceloom.models.training import (
    SCORING_DAYS,
    ScoringResult,
    build_feature_vector,
    in_scoring_window,
)
from priceloom.operators.history import current_rows, listing_days
from priceloom.operators.joins import join_skewed
from priceloom.operators.ordering import preceding_rows_window
from priceloom.schemas import CAMPAIGN_DAY_KEY, LISTING_DAY_KEY
from priceloom.workspace import checkpoint, materialize

# Prior rate and its weight in days, used for additive smoothing to stabilize rates of new listings.
_PRIOR_RATE = 0.1
_PRIOR_DAYS = 5


def predict_price_changes(
    history: DataFrame, scoring_days: int = SCORING_DAYS
) -> ScoringResult:
    """Predict a change ``probability`` for each priced row in the scoring window and report the AUC."""
    examples = checkpoint(_build_examples(history)).withColumn(
        "label", col("changed").cast("double")
    )
    is_scoring_row = in_scoring_window(history, scoring_days)
    training_df = examples.filter(~is_scoring_row).dropna(subset="label")
    scoring_df = examples.filter(is_scoring_row)

    base_rate = training_df.agg(avg("label")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        fallback_probability = _PRIOR_RATE if base_rate is None else base_rate
        scored_df = scoring_df.withColumn("probability", lit(fallback_probability))
    else:
        model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(training_df)
        scored_df = scoring_df.withColumn("probability", _predict_probability(model))
    predictions = checkpoint(
        scored_df.select(*LISTING_DAY_KEY, "changed", "probability")
    )
    return ScoringResult(predictions, _evaluate_ranking(predictions))


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Compute the predicted probability directly from the model's coefficients and intercept.

    ``transform`` would serialize the model along with its training summary. The summary references
    the SparkSession, which cannot be serialized once it has been used with an ``Observation``.
    """
    weights = lit(model.coefficients.toArray().tolist())
    terms = zip_with(
        vector_to_array(col("features")), weights, lambda x, weight: x * weight
    )
    margin = aggregate(terms, lit(0.0), lambda acc, term: acc + term) + model.intercept
    return 1 / (1 + exp(-margin))


def _evaluate_ranking(predictions: DataFrame) -> DataFrame:
    labeled_df = predictions.select(
        col("changed").cast("double").alias("label"), "probability"
    ).dropna()
    labeled_count, positive_count = labeled_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(labeled_df) if 0 < positive_count < labeled_count else None
    return predictions.sparkSession.range(1, numPartitions=1).select(
        lit(labeled_count).cast("bigint").alias("checked_rows"),
        lit(positive_count).cast("bigint").alias("changed_rows"),
        lit(auc).cast("double").alias("auc"),
    )


def _log_odds(change_count: Column, day_count: Column) -> Column:
    rate = (zeroifnull(change_count) + _PRIOR_RATE * _PRIOR_DAYS) / (
        zeroifnull(day_count) + _PRIOR_DAYS
    )
    return log(rate / (1 - rate))


def _compute_campaign_change_rates(listing_features: DataFrame) -> DataFrame:
    """Compute repricing log-odds per campaign and date from prior days, overall and for the same weekday."""

    def historical_log_odds(*partition_keys: str) -> Column:
        prior_days_window = preceding_rows_window(partition_keys, ["date"])
        return _log_odds(
            F.sum("changes").over(prior_days_window),
            F.sum("days").over(prior_days_window),
        )

    return (
        listing_features.groupBy(*CAMPAIGN_DAY_KEY, weekday("date").alias("weekday"))
        .agg(count_if("changed").alias("changes"), count("changed").alias("days"))
        .select(
            *CAMPAIGN_DAY_KEY,
            historical_log_odds("api_id").alias("campaign_rate"),
            historical_log_odds("api_id", "weekday").alias("weekday_rate"),
        )
    )


def _build_listing_features(history: DataFrame) -> DataFrame:
    """Build point-in-time features for each listing and day, labeled with the next day's price change."""
    window = listing_days()
    date = col("date")
    price = col("price")
    recommended_price = col("recommended_price")
    moved = col("moved")
    has_next_day = lead(date).over(window) == date_add(date, 1)
    return (
        current_rows(history)
        .dropna(subset="price")
        .select(
            *LISTING_DAY_KEY,
            when(has_next_day, lead(price).over(window) != price).alias("changed"),
            (lag(price).over(window) != price).alias("moved"),
            try_divide(price, lag(price).over(window)).alias("step"),
            (lag(price, 2).over(window) == price).alias("back_to_earlier"),
            (lag(recommended_price).over(window) != recommended_price).alias(
                "recommendation_moved"
            ),
            is_discounted().alias("discounted"),
            price_ratio().alias("ratio"),
        )
        .withColumns(
            {
                "listing_rate": _log_odds(
                    count_if(moved).over(window), count(moved).over(window)
                ),
                "age": datediff(
                    date, F.max(when(~moved.eqNullSafe(False), date)).over(window)
                ),
                "follows": avg((col("ratio") == 1).cast("int")).over(window),
            }
        )
    )


def _build_examples(history: DataFrame) -> DataFrame:
    listing_features = materialize(_build_listing_features(history))
    moved = col("moved")
    discounted = col("discounted")
    log_age = log1p("age")
    differs_from_recommended = (col("ratio") != 1).cast("int")
    is_likely_typo = ~col("step").between(0.2, 5) & ~col("back_to_earlier").eqNullSafe(
        True
    )
    features = [
        *map(
            col,
            ("listing_rate", "campaign_rate", "weekday_rate", "recommendation_moved"),
        ),
        moved,
        log_age,
        discounted,
        when(discounted, log_age),
        is_likely_typo,
        col("follows"),
        col("follows") * differs_from_recommended,
    ]
    return join_skewed(
        listing_features,
        materialize(_compute_campaign_change_rates(listing_features)),
        CAMPAIGN_DAY_KEY,
    ).select(*LISTING_DAY_KEY, "changed", build_feature_vector(features))
