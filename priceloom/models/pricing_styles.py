"""Cluster campaigns into pricing styles by how they reprice, discount and follow recommendations."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lag, lit

from priceloom.functions.prices import is_above_recommended, is_discounted
from priceloom.models.training import ScoringResult, build_feature_vector
from priceloom.operators.history import listing_days, priced_rows
from priceloom.workspace import checkpoint

_SHARE_COLUMNS = ("change_share", "discount_share", "above_share")


def compute_pricing_shares(history: DataFrame) -> DataFrame:
    """Compute each campaign's share of priced rows that changed, were discounted or exceeded the recommendation."""
    price_changed = col("price") != lag("price").over(listing_days())
    conditions = (col("changed"), is_discounted(), is_above_recommended())
    shares = (
        (count_if(condition) / count("*")).alias(name)
        for name, condition in zip(_SHARE_COLUMNS, conditions)
    )
    return (
        priced_rows(history)
        .withColumn("changed", price_changed)
        .groupBy("api_id")
        .agg(*shares)
    )


def cluster_campaigns(
    history: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> ScoringResult:
    """Assign each campaign a ``cluster`` using the lowest-cost k-means run, and profile each cluster."""
    campaigns = checkpoint(
        compute_pricing_shares(history).select(
            "*", build_feature_vector(map(col, _SHARE_COLUMNS))
        )
    )
    if len(campaigns.select(*_SHARE_COLUMNS).distinct().take(2)) < 2:
        clustered_df = campaigns.withColumn("cluster", lit(0))
    else:
        models = (
            KMeans(k=num_clusters, seed=seed, tol=1e-3, predictionCol="cluster").fit(
                campaigns
            )
            for seed in range(num_runs)
        )
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(campaigns)
    assignments = clustered_df.drop("features")
    profiles = assignments.groupBy("cluster").agg(
        count("*").alias("campaigns"),
        *(avg(name).alias(name) for name in _SHARE_COLUMNS)
    )
    return ScoringResult(assignments, profiles)
