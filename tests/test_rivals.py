"""Tests for competitor and catalog similarity search against an all-pairs baseline."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import explode, expr, format_string, lit, sequence

from priceloom.analytics.catalogs import similar_catalogs
from priceloom.analytics.competitors import top_competitors
from priceloom.queries import load_sql
from priceloom.sources.tables import SourceTables
from tests.support import (
    assert_same_rows,
    frame,
    run_sql,
    shuffle_sizes,
    stored_rows,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """Write catalogs with popular and long-tail products, exact duplicates and near-duplicates."""
    rng = Random(11)
    popularity = [1 / rank for rank in range(1, 201)]
    catalogs = [
        set(rng.choices(range(200), popularity, k=rng.randint(1, 20)))
        for _ in range(150)
    ]
    catalogs += [set(range(1, 9))] * 9 + rng.sample(catalogs, 20)
    catalogs += [
        {n for n in catalog if rng.random() < 0.7} for catalog in catalogs[:120]
    ]
    rng.shuffle(catalogs)
    rows = [
        (str(campaign), product, 0, float(rng.randint(1, 3)))
        for campaign, catalog in enumerate(catalogs)
        for product in catalog
    ]
    return write_tables(
        tmp_path_factory.mktemp("market"), price_history=stored_rows(rows)
    )


@pytest.mark.together
@pytest.mark.parametrize(
    ("niche_sellers", "max_staples"), [(32, 8), (0, 3), (5, 1), (1000, 8)]
)
def test_top_competitors_are_exact_regardless_of_search_thresholds(
    spark, market, niche_sellers, max_staples
):
    result_df = top_competitors(
        SourceTables(spark, market).history, 5, niche_sellers, max_staples
    )
    assert_same_rows(result_df.toArrow(), run_sql(load_sql("top_competitors"), market))


@pytest.mark.parametrize("tables", ["market", "sample_dir", "awkward_dir"])
def test_similar_catalogs_has_no_false_positives_and_high_recall(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    actual = values(similar_catalogs(SourceTables(spark, input_dir).history))
    expected = {
        tuple(row.values())
        for row in run_sql(load_sql("similar_catalogs"), input_dir).to_pylist()
    }
    assert {pair for pair in expected if pair[-1] == 1} <= set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.97 * len(expected) > 0


@pytest.mark.together
@pytest.mark.parametrize(("common", "own"), [(1, 4), (12, 8)])
def test_products_sold_by_all_campaigns_do_not_cause_join_explosion(spark, common, own):
    """An all-pairs comparison of these campaigns would produce 2.5 billion pairs."""
    num_campaigns = 50_000
    products_expr = (
        f"concat(sequence(1L, {common}), sequence(100 * n + 1, 100 * n + {own}))"
    )
    history_df = (
        frame(spark, "price_history", stored_rows([("", 1, 0, 1.0)]))
        .withColumn("n", explode(sequence(lit(1), lit(num_campaigns))))
        .repartition(8)
        .withColumn("api_id", format_string("%06d", "n"))
        .withColumn("product_id", explode(expr(products_expr)))
    )
    counts_df = top_competitors(history_df).groupBy("rival_api_id").count()
    assert values(counts_df) == [
        (f"{n:06}", num_campaigns - 1) for n in range(1, 6)
    ] + [("000006", 5)]
    assert similar_catalogs(history_df).isEmpty()


def make_dense_market(spark, num_campaigns, num_products, density):
    """Return price history and a campaign-product matrix sampled from a small product set."""
    incidence = np.random.default_rng(1).random((num_campaigns, num_products)) < density
    rows = [
        (f"{n:05}", int(product) + 1, 0, 1.0) for n, product in np.argwhere(incidence)
    ]
    return frame(spark, "price_history", stored_rows(rows)), incidence.astype(
        np.float32
    )


def test_top_competitors_ranks_distinct_catalogs_without_shuffling_all_pairs(spark):
    """This data has 60 million seller pairs across products and 4 million campaign pairs."""
    history_df, incidence = make_dense_market(spark, 2000, 60, 0.5)
    with shuffle_sizes(spark) as sizes:
        competitors = values(
            top_competitors(history_df, max_staples=3),
            "api_id",
            "place",
            "rival_api_id",
        )
    overlap = incidence @ incidence.T
    np.fill_diagonal(overlap, 0)
    expected = np.argsort(-overlap, kind="stable")[:, :5]
    assert [
        int(competitor_id) for _, _, competitor_id in competitors
    ] == expected.ravel().tolist()
    assert 0 < max(sizes) <= 6 * incidence.sum()


def test_dissimilar_pairs_colliding_in_lsh_band_are_not_shuffled(spark):
    history_df, incidence = make_dense_market(spark, 4000, 100, 0.3)
    with shuffle_sizes(spark) as sizes:
        actual = similar_catalogs(history_df).count()
    overlap = incidence @ incidence.T
    catalog_sizes = incidence.sum(axis=1)
    expected = np.triu(3 * overlap >= catalog_sizes + catalog_sizes[:, None], 1).sum()
    assert 0.9 * expected <= actual <= expected
    assert 0 < max(sizes) <= 8 * incidence.sum()
