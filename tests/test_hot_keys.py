"""Test that skew-aware operators match their standard equivalents while splitting hot keys."""

import statistics
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    last,
    lit,
    spark_partition_id,
    zeroifnull,
)

from priceloom.operators import ordering
from priceloom.operators.components import connected_components, build_shared_key_edges
from priceloom.operators.joins import join_skewed
from priceloom.operators.quantiles import exact_median, order_statistics
from tests.support import get_physical_plan, settings, values

SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed data: key 0 has a third of the rows; amounts are often null, even for whole blocks."""
    return spark.range(-45_000, 45_000, numPartitions=8).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, pmod(hash(id), 500)) AS key",
        "IF(abs(id) % 9000 < 3000 AND hash(id, 1) > 0, hash(id, 2) % 50, NULL) AS amount",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_two_aggregations(spark, lopsided, how):
    lookup_df = lopsided.groupBy("key").agg(F.max("id").alias("last"))
    with settings(spark, SMALL_CLUSTER_CONF):
        standard_join_df, skew_join_df = (
            joined_df.groupBy("key").agg(F.sum("id"), F.max(joined_df.columns[-1]))
            for joined_df in (
                lopsided.join(lookup_df, "key", how),
                join_skewed(lopsided, lookup_df, ["key"], how),
            )
        )
        assert sorted(skew_join_df.collect()) == sorted(standard_join_df.collect())
    assert "skew=true" in get_physical_plan(skew_join_df)
    assert "skew=true" not in get_physical_plan(standard_join_df)


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_skew_join_splits_hot_key_when_lookup_is_empty_at_runtime(spark, lopsided, how):
    empty_lookup_df = lopsided.groupBy("key").count().filter("count < 0")
    with settings(spark, SMALL_CLUSTER_CONF):
        joined_df = join_skewed(lopsided, empty_lookup_df, ["key"], how)
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.sum("id"))
            .collect()
        )
    partition_sizes = [size for _, size, _ in partition_stats]
    assert max(partition_sizes) < sum(partition_sizes) / 4 == lopsided.count() / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_handles_null_keys_like_standard_join(spark, how):
    df = spark.createDataFrame(
        [(None, None), (1, None), (1, 2), (0, 0)], "a INT, b INT"
    )
    lookup_df = spark.createDataFrame(
        [(None, None, 1), (1, None, 2), (1, 2, 3)], "a INT, b INT, c INT"
    )
    join_keys = ["a", "b"]
    assert values(join_skewed(df, lookup_df, join_keys, how)) == values(
        df.join(lookup_df, join_keys, how)
    )


@pytest.mark.parametrize("width", [1, 1000, 10**6])
def test_blockwise_operators_match_standard_window(lopsided, width):
    block_kwargs = {"keys": ["key"], "order": ["id"], "block": floor(col("id") / width)}
    actual_df = ordering.add_prefix_sum(
        lopsided, "total", col("amount"), **block_kwargs
    )
    actual_df = ordering.add_previous_value(
        actual_df, "previous", col("amount"), **block_kwargs
    )
    actual_df = ordering.add_row_position(actual_df, ["key"], "id", width)
    preceding_window = ordering.preceding_rows_window(["key"], ["id"])
    expected_df = lopsided.select(
        "*",
        zeroifnull(F.sum("amount").over(preceding_window)),
        last("amount", ignorenulls=True).over(preceding_window),
        count("*").over(preceding_window),
    )
    assert (
        actual_df.exceptAll(expected_df).isEmpty()
        and actual_df.count() == expected_df.count()
    )


def test_range_blocks_split_hot_key_with_tied_timestamps(spark, lopsided):
    tied_df = lopsided.withColumn("at", lit(0))
    order_columns = ["at", "id"]
    with settings(spark, SMALL_CLUSTER_CONF):
        block_sizes_df = (
            ordering.assign_range_blocks(tied_df, ["key", *order_columns])
            .groupBy("_block")
            .count()
        )
        actual_df = ordering.add_previous_value(
            tied_df, "previous", col("amount"), keys=["key"], order=order_columns
        )
    assert max(values(block_sizes_df, "count")) < tied_df.count() / 5
    previous_amount = last("amount", ignorenulls=True).over(
        ordering.preceding_rows_window(["key"], order_columns)
    )
    assert (
        tied_df.withColumn("previous", previous_amount).exceptAll(actual_df).isEmpty()
    )


@pytest.mark.parametrize("small_group", [0, 10, 1000])
def test_order_statistics_by_sorting_and_by_histogram(spark, small_group):
    rng = Random(3)
    population = [-1e300, -2.5, 0.0, 5e-324, 1.0, 1.0, 1.00001, 1.00002, 7.0, 1e300]
    groups = {
        size: sorted(rng.choices(population, k=size)) for size in (1, 2, 3, 10, 11, 200)
    }
    rows = [(size, value) for size, group in groups.items() for value in [*group, None]]
    df = spark.createDataFrame([*rows, (0, None)], "size INT, value DOUBLE")
    ranks = {
        "second": lambda n: lit(2),
        "middle": lambda n: ceil(n / 2),
        "last": lambda n: n,
    }
    assert values(order_statistics(df, ["size"], "value", ranks, small_group)) == [
        (size, size, group[1] if size > 1 else None, group[(size - 1) // 2], group[-1])
        for size, group in groups.items()
    ]


def test_exact_median_of_group_above_sort_threshold(spark):
    df = spark.range(100_003).selectExpr("id < 3 AS small", "sqrt(id) AS value")
    assert values(exact_median(df, ["small"], "value", "median")) == [
        (
            False,
            100_000,
            statistics.median(number**0.5 for number in range(3, 100_003)),
        ),
        (True, 3, 1.0),
    ]


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = Random(5).sample(range(1000, 1400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((7, leaf) for leaf in range(-50, 50)),
        (900, 900),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node BIGINT, other BIGINT")
    )
    expected = [(node, -50) for node in range(-50, 50)] + [
        (node, 1000) for node in sorted(chain)
    ]
    assert values(components_df) == expected


def test_shared_key_edge_count_is_linear_in_node_count(spark):
    node_keys_df = spark.createDataFrame(
        [(node, "shared") for node in range(1000)], ["id", "key"]
    )
    assert build_shared_key_edges(node_keys_df, "id", ["key"]).count() == 1000
