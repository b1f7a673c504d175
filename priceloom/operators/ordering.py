"""Order-dependent calculations on groups that are too large for one task.

A plain window sends a whole group to one task. Here each group is split into *blocks* of
consecutive rows. Rows are sorted only within their block, and state from preceding blocks is
carried over through an aggregate with one row per block. The block expression must be
non-decreasing in the sort order; beyond that, it only affects load balancing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from priceloom.functions.numbers import integer_divide
from priceloom.workspace import materialize

BLOCK_WIDTH = 8192


def preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def assign_range_blocks(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``_block`` by range partitioning on the full sort key, which also splits timestamp ties.

    The result is materialized because range boundaries are sampled and could change on recomputation.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("_block", spark_partition_id())
    )


def add_prefix_sum(
    rows: DataFrame,
    name: str,
    amount: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add column ``name``: the sum of ``amount`` over the group's preceding rows, 0 for the first."""
    block_keys = [*keys, "_block"]
    with_blocks = rows.withColumn("_block", block)
    block_offsets = (
        with_blocks.groupBy(*block_keys)
        .agg(F.sum(amount).alias("_sum"))
        .select(
            *block_keys,
            F.sum("_sum")
            .over(preceding_rows_window(keys, ["_block"]))
            .alias("_carried"),
        )
        .filter(col("_carried") != 0)
    )
    return (
        with_blocks.withColumn(
            "_within", F.sum(amount).over(preceding_rows_window(block_keys, order))
        )
        .join(block_offsets, block_keys, "left")
        .select(
            *rows.columns, (zeroifnull("_carried") + zeroifnull("_within")).alias(name)
        )
    )


def add_previous_value(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Add column ``name``: the last non-null ``value`` among the group's preceding rows.

    If ``block`` is omitted, blocks are assigned by ``assign_range_blocks``.
    """
    block_keys = [*keys, "_block"]
    if block is None:
        with_blocks = assign_range_blocks(rows, [*keys, *order]).withColumn(
            "_value", value
        )
    else:
        with_blocks = rows.withColumns({"_block": block, "_value": value})
    sort_key = when(col("_value").isNotNull(), struct(*order))
    last_value = last("_value", ignorenulls=True)
    carried_values = (
        with_blocks.groupBy(*block_keys)
        .agg(max_by("_value", sort_key).alias("_value"))
        .select(
            *block_keys,
            last_value.over(preceding_rows_window(keys, ["_block"])).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    return (
        with_blocks.withColumn(
            "_within", last_value.over(preceding_rows_window(block_keys, order))
        )
        .join(carried_values, block_keys, "left")
        .select(*rows.columns, coalesce("_within", "_carried").alias(name))
    )


def add_row_position(
    rows: DataFrame, keys: Sequence[str], seq_col: str, block_width: int = BLOCK_WIDTH
) -> DataFrame:
    """Add ``position``, a zero-based row number per group, ordered by the unique integer ``seq_col``."""
    block = integer_divide(col(seq_col), block_width)
    return add_prefix_sum(
        rows, "position", lit(1), keys=keys, order=[seq_col], block=block
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their one-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so a skewed group stays small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)
