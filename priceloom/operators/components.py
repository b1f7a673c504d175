"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass merges every node into its neighbour with the lowest hash and drops the resulting
self-loops. The graph shrinks by a constant factor per pass regardless of its shape, so even long
chains converge in a logarithmic number of passes, each over less data than the last.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from priceloom.operators.joins import join_skewed
from priceloom.workspace import materialize

# With a fixed seed, a star graph of any size collapses in two passes; reseeding would only shrink it.
_PASSES_PER_HASH = 4


def build_shared_key_edges(
    df: DataFrame, node_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Connect nodes that share a key to the lowest such node, avoiding all-pairs edges."""
    node_keys = df.select(col(node_col).alias("node"), *key_cols).distinct()
    hubs = node_keys.groupBy(*key_cols).agg(
        F.min("node").alias("other"), count("*").alias("holders")
    )
    edges = join_skewed(node_keys, hubs.filter(col("holders") > 1), key_cols)
    return edges.select("node", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with ``group_id``, the lowest node in its connected component.

    ``edges`` has the columns ``node`` and ``other``. Self-loops are ignored.
    """
    merge_history: list[DataFrame] = []
    remaining_edges = _materialize_edges(edges)
    while not remaining_edges.isEmpty():
        targets = _find_merge_targets(
            remaining_edges, seed=len(merge_history) // _PASSES_PER_HASH
        )
        remaining_edges = _materialize_edges(
            _relabel_nodes(
                _relabel_nodes(remaining_edges, "node", targets), "other", targets
            )
        )
        merge_history.append(targets)
    if not merge_history:
        return remaining_edges.withColumnRenamed("other", "group_id")

    labels = merge_history.pop()
    while merge_history:
        labels = _relabel_nodes(merge_history.pop(), "target", labels)
    labels = materialize(labels)
    group_ids = labels.groupBy("target").agg(F.min("node").alias("group_id"))
    return join_skewed(labels, group_ids, ["target"]).select("node", "group_id")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = ("node", "other")
    normalized = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("other")
    )
    return materialize(normalized.filter(col("node") != col("other")).distinct())


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``target``: the lowest-hash node among itself and its neighbours."""
    node_hash, other_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("node", "other")
    )
    candidates = edges.select(
        explode(array("node", "other")).alias("node"),
        when(node_hash < other_hash, col("node"))
        .otherwise(col("other"))
        .alias("target"),
        least(node_hash, other_hash).alias("hash"),
    )
    return candidates.groupBy("node").agg(min_by("target", "hash").alias("target"))


def _relabel_nodes(df: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    mapping = targets.select(col("node").alias(column), col("target").alias("_moved"))
    joined = join_skewed(df, mapping, [column], "left")
    return joined.withColumn(column, coalesce("_moved", column)).drop("_moved")
