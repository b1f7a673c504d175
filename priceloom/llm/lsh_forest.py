"""An LSH forest over sets of 64-bit hashes (Bawa, Condie and Ganesan, WWW 2005).

Each tree labels a set with a string of MinHash digits and is represented by the sort order of those
labels. Sets with similarity ``s`` share a prefix of ``d`` digits with probability ``s ** d``, so
the neighbours with the longest common prefix are the most likely matches. Depth is adaptive: a leaf
is the shortest prefix shared by at most ``leaf_size`` sets.

A label is stored as two integers: ``root``, a hash of its first ``min_depth`` digits, and ``path``,
the next seven digits at one byte each.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from priceloom.functions.numbers import integer_divide
from priceloom.llm.words import mix_hashes
from priceloom.operators.joins import join_skewed, union_all
from priceloom.operators.ordering import top_n_per_group

_PATH_DIGITS = 7
_SORT_BUCKET_SIZE = 4096
_NEAREST_NEIGHBOURS = 2


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters and index construction.

    ``miss_rate`` is the probability that a pair exactly at the threshold shares no root in any tree.
    """

    min_depth: int = 5
    leaf_size: int = 4
    miss_rate: float = 1e-6
    seed: int = 0

    def trees(self, threshold: float) -> int:
        """Return the number of trees needed to achieve ``miss_rate``."""
        tree_miss_rate = 1 - threshold**self.min_depth
        return (
            math.ceil(math.log(self.miss_rate, tree_miss_rate)) if tree_miss_rate else 1
        )

    def labels(
        self, hashes: np.ndarray, offsets: np.ndarray, trees: int
    ) -> tuple[np.ndarray, ...]:
        """Return roots and paths, one row per set, for non-empty sets concatenated in ``hashes``."""
        depth = self.min_depth + _PATH_DIGITS
        salts = mix_hashes(
            np.arange(1, depth * trees + 1, dtype=np.uint64) + (self.seed << 32)
        )
        hashes32 = (hashes >> 32).astype(np.uint32) | 1
        permuted = np.empty_like(hashes32)
        minhashes = np.empty((len(salts), len(offsets)), np.uint32)
        for row, multiplier in zip(minhashes, salts.astype(np.uint32) | 1):
            np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted), offsets, out=row
            )
        digits = mix_hashes(minhashes + salts[:, None]).reshape(
            depth, trees, len(offsets)
        )
        roots = np.bitwise_xor.reduce(digits[: self.min_depth])
        paths = np.zeros_like(roots)
        for digit in digits[self.min_depth :]:
            paths = (paths << 8) | (digit >> 56)
        return roots.view(np.int64).T, paths.view(np.int64).T

    def grow(self, node_labels: DataFrame) -> DataFrame:
        """Index each ``node`` by its ``roots`` and ``paths``, dropping roots with a single node.

        Returns ``node``, ``root``, ``crowded`` (whether the root has more than one leaf), ``depth``
        (of the node's leaf below the root) and ``neighbours`` (the rest of that leaf and the next
        node in sort order). Very large roots are sorted in hash buckets to avoid task skew.
        """
        entries = node_labels.select("node", inline(arrays_zip("roots", "paths")))
        entries = entries.toDF("node", "root", "path")
        root_sizes = (
            node_labels.select(explode("roots").alias("root")).groupBy("root").count()
        )
        collisions = join_skewed(entries, root_sizes.filter(col("count") > 1), ["root"])

        n_buckets = ceil(col("count") / _SORT_BUCKET_SIZE)
        window = Window.partitionBy("root", "slice").orderBy("path", "node")
        following = collect_list(struct("node", "path"))
        ordered = collisions.withColumn(
            "slice", pmod(xxhash64("node"), n_buckets)
        ).withColumn(
            "following",
            transform(
                following.over(window.rowsBetween(1, self.leaf_size)),
                lambda entry: struct(
                    entry.node.alias("other"),
                    _common_prefix_length(col("path"), entry.path).alias("digits"),
                ),
            ),
        )
        # A prefix shared by ``leaf_size + 1`` nodes is too short to be a leaf.
        overflow_depth = get("following", self.leaf_size - 1).digits
        depth = F.max(overflow_depth + 1).over(window.rowsBetween(-self.leaf_size, 0))
        neighbours = F.filter(
            "following",
            lambda entry, index: (index == 0) | (entry.digits >= col("depth")),
        )
        return ordered.withColumn("depth", zeroifnull(depth)).select(
            "node",
            "root",
            (col("count") > self.leaf_size).alias("crowded"),
            "depth",
            neighbours.alias("neighbours"),
        )


def find_candidate_pairs(forest_index: DataFrame) -> DataFrame:
    """Return distinct candidate pairs of ``node`` and ``other``, a bounded number per node.

    Under a single-leaf root, a node is paired with every other node. Under ``crowded`` roots, it is
    paired with the neighbours that share the most digits with it and with the most central node,
    the one whose leaves are deepest. The caller must resolve any ``crowded`` roots that these pairs
    leave split across several components.
    """
    pairs = forest_index.select("node", "crowded", inline("neighbours"))
    pair_scores = (
        pairs.filter("crowded")
        .groupBy("node", "other")
        .agg(F.sum(col("digits") + 1).alias("closeness"))
    )
    nearest = top_n_per_group(
        pair_scores, ["node"], [desc("closeness"), "other"], _NEAREST_NEIGHBOURS
    )
    endpoints = (
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    )
    neighbours = union_all(
        pairs.filter("NOT crowded").select(*endpoints), nearest.select(*endpoints)
    )

    crowded_entries = forest_index.filter("crowded").select("node", "root", "depth")
    centrality = (
        F.sum(col("depth") + 1).over(Window.partitionBy("node")).alias("centrality")
    )
    hubs = (
        crowded_entries.select("root", struct(centrality, "node").alias("hub"))
        .groupBy("root")
        .agg(F.max("hub").alias("hub"))
    )
    most_central = F.max("hub")["node"].alias("other")
    hub_pairs = (
        join_skewed(crowded_entries, hubs, ["root"]).groupBy("node").agg(most_central)
    )
    return union_all(neighbours, hub_pairs.filter("node != other")).distinct()


def _common_prefix_length(path: Column, other_path: Column) -> Column:
    suffix_length = integer_divide(length(F.hex(path.bitwiseXOR(other_path))) + 1, 2)
    return _PATH_DIGITS - when(path == other_path, 0).otherwise(suffix_length)
