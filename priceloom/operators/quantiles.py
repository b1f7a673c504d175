"""Exact medians and other order statistics, without collecting a large group in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    floor,
    log1p,
    shiftright,
    signum,
    sort_array,
    try_element_at,
    when,
    zeroifnull,
)

from priceloom.operators.joins import join_skewed
from priceloom.operators.ordering import preceding_rows_window
from priceloom.workspace import materialize

# Groups with up to this many values are sorted in a single task.
MAX_SMALL_GROUP_SIZE = 65_536

# Histogram bins per factor of e: adjacent bins differ by about 0.1%.
_BINS_PER_LOG_UNIT = 1024

RankFunction = Callable[[Column], Column]


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFunction],
    max_small_group_size: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return each group's ``count`` of non-null values and the values at the given ranks.

    Each function in ``ranks`` maps the count to a one-based rank in ascending order. Groups are
    counted first: small groups are sorted, and large groups are searched using a histogram.
    """
    values = df.select(*keys, value_col).dropna(subset=value_col)
    large_groups = materialize(
        values.groupBy(*keys).count().filter(col("count") > max_small_group_size)
    )
    if large_groups.isEmpty():
        return _order_statistics_by_sort(values, keys, value_col, ranks)
    small_group_stats = _order_statistics_by_sort(
        join_skewed(values, large_groups, keys, "left_anti"), keys, value_col, ranks
    )
    return small_group_stats.unionByName(
        _order_statistics_by_histogram(
            join_skewed(values, large_groups, keys), keys, value_col, ranks
        )
    )


def _order_statistics_by_sort(
    values: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFunction],
) -> DataFrame:
    groups = values.groupBy(*keys).agg(
        F.count("*").alias("count"),
        sort_array(collect_list(value_col)).alias("_sorted"),
    )
    stat_cols = (
        try_element_at("_sorted", rank_fn(col("count")).cast("int")).alias(name)
        for name, rank_fn in ranks.items()
    )
    return groups.select(*keys, "count", *stat_cols)


def _order_statistics_by_histogram(
    values: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFunction],
) -> DataFrame:
    """Find the bins of a log-scale histogram that contain the ranks, then sort only those bins."""

    def contains_rank(rank_fn: RankFunction) -> Column:
        return (rank_fn(col("count")) - col("_before")).between(1, col("_copies"))

    def count_preceding(partition_cols: Sequence[str], order_col: str) -> Column:
        return zeroifnull(
            F.sum("_copies").over(preceding_rows_window(partition_cols, [order_col]))
        )

    bin_keys = [*keys, "_bin"]
    value_counts = (
        values.groupBy(*keys, "count", value_col)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_bin",
            floor(signum(value_col) * log1p(F.abs(value_col)) * _BINS_PER_LOG_UNIT),
        )
    )
    target_bins = (
        value_counts.groupBy(*bin_keys, "count")
        .agg(F.sum("_copies").alias("_copies"))
        .withColumn("_before", count_preceding(keys, "_bin"))
        .filter(array_contains(array(*map(contains_rank, ranks.values())), True))
        .drop("_copies", "count")
    )
    stat_cols = (
        F.max(when(contains_rank(rank_fn), col(value_col))).alias(name)
        for name, rank_fn in ranks.items()
    )
    return (
        value_counts.join(target_bins, bin_keys)
        .withColumn("_before", col("_before") + count_preceding(bin_keys, value_col))
        .groupBy(*keys, "count")
        .agg(*stat_cols)
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    **extra_ranks: RankFunction,
) -> DataFrame:
    """Return each group's ``count`` and median, averaging the two middle values for even counts."""
    median_ranks = {
        "_lower": lambda count: shiftright(count + 1, 1),
        "_upper": lambda count: shiftright(count, 1) + 1,
    }
    stats = order_statistics(df, keys, value_col, median_ranks | extra_ranks)
    return stats.withColumn(output_col, col("_lower") / 2 + col("_upper") / 2).drop(
        *median_ranks
    )
