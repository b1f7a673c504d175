"""Validate sketches against exact counts and models against held-out days."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from priceloom.analytics import sketches
from priceloom.models.price_change import predict_price_changes
from priceloom.models.pricing_styles import cluster_campaigns
from priceloom.models.recommended_price import estimate_recommended_prices
from priceloom.queries import load_sql
from priceloom.schemas import LISTING_DAY_KEY
from priceloom.sources.tables import SourceTables
from priceloom.workspace import write_with_metrics
from tests.support import frame, run_sql, stored_rows, values

KEY_COLUMNS = list(LISTING_DAY_KEY)


@pytest.fixture(scope="module")
def history(spark, sample_dir):
    return SourceTables(spark, sample_dir).history


@pytest.fixture(scope="module")
def current(sample_dir):
    return (
        run_sql(load_sql("current_rows"), sample_dir)
        .to_pandas()
        .sort_values(KEY_COLUMNS)
    )


def index_by_listing_day(df):
    return df.toArrow().to_pandas().set_index(KEY_COLUMNS).sort_index()


def filter_last_week(current, mask):
    return current[mask & (current.date > current.date.max() - timedelta(7))].set_index(
        KEY_COLUMNS
    )


@pytest.mark.together
def test_distinct_counts_are_within_three_percent(history):
    rows = values(history, *LISTING_DAY_KEY)
    first_date = min(date for _, _, date in rows)
    listings_by_period = defaultdict(list)
    for api_id, product, date in rows:
        for period in (
            ("day", date),
            ("week", date - timedelta(date.weekday())),
            ("all", first_date),
        ):
            listings_by_period[period].append((api_id, product))
    assert values(sketches.distinct_counts(sketches.daily_sketches(history))) == [
        (
            *period,
            len(listings),
            pytest.approx(len({product for _, product in listings}), rel=0.03),
            pytest.approx(len(set(listings)), rel=0.03),
        )
        for period, listings in sorted(listings_by_period.items())
    ]


@pytest.mark.together
def test_quantiles_are_observed_values_within_rank_tolerance(history, current):
    measures = defaultdict(list)
    for row in current[current.price > 0].itertuples():
        measures[row.date, "price"].append(row.price)
        if row.recommended_price > 0:
            measures[row.date, "buybox_ratio"].append(row.price / row.recommended_price)
    actual = values(sketches.price_quantiles(history))
    assert [row[:3] for row in actual] == [
        (*measure, percentile)
        for measure in sorted(measures)
        for percentile in sketches.PERCENTILES
    ]
    for date, measure, percentile, count, estimate in actual:
        sorted_values = sorted(measures[date, measure])
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = count / 1000 + 1
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


@pytest.mark.together
def test_finds_popular_products_when_cardinality_exceeds_sketch_capacity(spark):
    total = 1_000_000
    lookups = spark.range(total, numPartitions=16).selectExpr(
        "IF(hash(id) > 0, id + 10000, floor(exp(pmod(xxhash64(id), 9000) / 1000))) AS market_sku"
    )
    exact_counts = dict(
        lookups.groupBy("market_sku")
        .count()
        .where(f"count >= {total / 4000}")
        .collect()
    )
    actual = {
        row.product_id: row for row in sketches.popular_products(lookups).collect()
    }
    heavy_hitters = {
        product for product, count in exact_counts.items() if count >= total / 2000
    }
    assert (
        len(heavy_hitters) > 50
        and heavy_hitters <= actual.keys() <= exact_counts.keys()
    )
    for product, row in actual.items():
        assert (
            0 <= row.lookups - exact_counts[product] <= total / 4000
            and row.total == total
        )


@pytest.mark.together
def test_recommended_price_model_beats_baseline_without_target_leakage(
    history, current
):
    result = estimate_recommended_prices(history)
    predictions = index_by_listing_day(result.rows)
    model_error, baseline_error = (
        np.log(predictions[column] / predictions.recommended_price).abs().mean()
        for column in ("estimate", "price")
    )
    assert predictions.index.equals(filter_last_week(current, current.price > 0).index)
    assert (
        np.isfinite(np.log(predictions.estimate)).all()
        and model_error < 0.2 * baseline_error
    )
    assert result.report.first()[1:] == pytest.approx((model_error, baseline_error))

    cutoff_date = current.date.max() - timedelta(3)
    perturbed_target = col("recommended_price") * when(
        col("date") >= cutoff_date, 3
    ).otherwise(1)
    perturbed_df = estimate_recommended_prices(
        history.withColumn("recommended_price", perturbed_target)
    ).rows
    through_cutoff = index_by_listing_day(
        perturbed_df.where(col("date") <= cutoff_date)
    )
    assert np.allclose(
        through_cutoff.estimate, predictions.estimate[through_cutoff.index]
    )


@pytest.mark.together
def test_price_change_model_meets_auc_threshold_without_lookahead(history, current):
    result = predict_price_changes(history)
    predictions = index_by_listing_day(result.rows)
    prices = filter_last_week(current, current.price.notna()).price.to_dict()
    next_day_prices = {
        (*listing, date - timedelta(1)): price
        for (*listing, date), price in prices.items()
    }
    labels = {
        key: next_day_prices[key] != prices[key] if key in next_day_prices else None
        for key in prices
    }
    assert (
        predictions.changed.to_dict() == labels
        and predictions.probability.between(0, 1).all()
    )

    labelled = predictions.dropna()
    positive_ranks = labelled.probability.rank()[labelled.changed.astype(bool)]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labelled) - len(positive_ranks)
    )
    assert auc > 0.8 and result.report.first().auc == pytest.approx(auc, abs=0.005)

    cutoff_date = current.date.max() - timedelta(3)
    perturbed_price = col("price") + when(
        col("date") > cutoff_date, col("row_id")
    ).otherwise(0)
    perturbed_df = predict_price_changes(
        history.withColumn("price", perturbed_price)
    ).rows
    through_cutoff = index_by_listing_day(
        perturbed_df.where(col("date") <= cutoff_date)
    )
    assert np.allclose(
        through_cutoff.probability,
        predictions.probability[through_cutoff.index],
        atol=1e-6,
    )


@pytest.mark.together
def test_four_clusters_explain_most_of_the_variance(history, current):
    priced = current[current.price > 0]
    previous_price = priced.groupby(["api_id", "product_id"]).price.shift()
    indicators = priced[["api_id"]].assign(
        change_share=previous_price.notna() & (previous_price != priced.price),
        discount_share=priced.old_price > priced.price,
        above_share=(priced.recommended_price > 0)
        & (priced.price > priced.recommended_price),
    )
    shares = indicators.groupby("api_id").mean()
    result = cluster_campaigns(history)
    actual = result.rows.toArrow().to_pandas().set_index("api_id").sort_index()
    within_cluster_sse = (
        ((shares - shares.groupby(actual.cluster).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert np.allclose(actual[shares.columns], shares)
    assert within_cluster_sse <= 0.3 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    cluster_sizes = actual.cluster.value_counts().to_dict()
    assert dict(values(result.report, "cluster", "campaigns")) == cluster_sizes


@pytest.mark.together
def test_models_handle_insufficient_training_data(spark):
    history = frame(spark, "price_history", stored_rows([("a", 1, 0, 5.0)]))
    assert values(estimate_recommended_prices(history).rows, "estimate") == [
        pytest.approx(5.0)
    ]
    assert values(predict_price_changes(history).rows, "changed", "probability") == [
        (None, 0.1)
    ]
    assert values(cluster_campaigns(history).rows, "cluster") == [0]


@pytest.mark.together
def test_handles_fewer_distinct_campaigns_than_clusters(spark):
    rows = stored_rows(
        [("a", 1, 0, 5.0), ("b", 1, 0, 5.0), ("c", 1, 0, 5.0), ("c", 1, 1, 6.0)]
    )
    result = cluster_campaigns(frame(spark, "price_history", rows))
    cluster_by_campaign = dict(values(result.rows, "api_id", "cluster"))
    assert (
        cluster_by_campaign["a"] == cluster_by_campaign["b"] != cluster_by_campaign["c"]
    )


@pytest.mark.together
def test_price_change_scoring_works_in_session_with_observed_metrics(spark):
    write_with_metrics(spark.range(1), rows=F.count("*"))
    constant_prices = [("a", 1, day, 5.0) for day in range(10)]
    changing_prices = [("b", 1, day, 5.0 + day) for day in range(10)]
    history = frame(
        spark, "price_history", stored_rows(constant_prices + changing_prices)
    )
    predictions_df = predict_price_changes(history, scoring_days=1).rows
    probabilities = dict(values(predictions_df, "api_id", "probability"))
    assert 0 < probabilities["a"] < 0.5 < probabilities["b"] < 1
