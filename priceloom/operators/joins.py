"""Join helpers that handle data skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

_OUT_OF_RANGE_HASH = 2**32
MAX_BROADCAST_ROWS = 20_000


def join_skewed(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join without sending a hot key of ``df`` to one task.

    Adaptive query execution (AQE) broadcasts ``lookup`` if it is small at runtime, and otherwise
    splits skewed partitions. This function avoids two cases where a plain join loses that handling:

    * AQE does not split partitions if either side is already partitioned by the join key (as after
      a per-key aggregate) or the next step reuses that partitioning. Derived join keys prevent this.
    * If ``lookup`` is empty, AQE eliminates the join but keeps the skewed shuffle before it.
      Left and anti joins therefore add a sentinel lookup row that never matches.
    """
    lookup_key_names = {name: f"_their_{name}" for name in on}
    key_hash = F.hash(*on).cast("bigint")
    lookup = (
        lookup.dropna(subset=list(on))
        .withColumn("_hash", key_hash)
        .withColumnsRenamed(lookup_key_names)
    )
    if how in ("left", "left_anti"):
        sentinel_df = df.sparkSession.range(
            _OUT_OF_RANGE_HASH, _OUT_OF_RANGE_HASH + 1, numPartitions=1
        )
        lookup = union_all(lookup, sentinel_df.toDF("_hash"))
    key_conditions = [
        col(left_key).eqNullSafe(col(right_key))
        for left_key, right_key in lookup_key_names.items()
    ]
    joined = df.join(lookup, [key_hash == col("_hash"), *key_conditions], how)
    return joined.drop("_hash", *lookup_key_names.values())


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``lookup`` if ``row_count`` is within the broadcast limit.

    AQE would only switch to a broadcast join after shuffling the other side.
    """
    return broadcast(lookup) if row_count <= MAX_BROADCAST_ROWS else lookup


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
