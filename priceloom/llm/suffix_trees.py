"""A corpus-wide suffix tree, built as independent subtrees (Mansour et al., VLDB 2011).

Suffixes that share a prefix form a subtree that can be processed independently. Prefixes with too
many suffixes are lengthened, and small subtrees are batched together, so every task works on groups
that fit in memory. Within a subtree, a deep internal node is a right-maximal repeat: a repeated
passage that cannot be extended to the right. Extending it to the left while at least two of its
leaves still match yields a maximal repeat.

A leaf is a row with these columns:

``suffix``, ``context``
    The words from a position onward and those before it, truncated to what can affect a repeat.
``reach``
    The number of leading words guaranteed to match every leaf it must be partitioned with.
``places``
    The occurrences of these exact words: a document ``key`` and the word offset ``place``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, inline, least, lit

from priceloom.llm.corpus import KEY_TYPE
from priceloom.llm.words import TokenizedTexts
from priceloom.operators.joins import join_skewed, union_all
from priceloom.workspace import materialize

LEAF_SCHEMA = (
    "context string, suffix string, reach bigint,"
    f" places array<struct<key: {KEY_TYPE}, place: bigint>>"
)

_SPAN_SCHEMA = f"key {KEY_TYPE}, start bigint, end bigint"


def find_repeated_spans(
    leaves: DataFrame, min_words: int, subtree_leaves: int
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` of repeats of ``min_words`` or more; spans may overlap."""
    subtrees, unsplittable = partition_by_prefix(leaves, min_words, subtree_leaves)
    subtree_spans = (
        subtrees.repartition("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(
            partial(_find_repeats_in_subtrees, min_words=min_words), _SPAN_SCHEMA
        )
    )
    # Leaves that the longest prefix cannot split share a deep node, so they are known repeats.
    start = col("place")
    unsplittable_spans = unsplittable.select(inline("places")).select(
        "key", start.alias("start"), (start + min_words).alias("end")
    )
    return union_all(subtree_spans, unsplittable_spans)


def partition_by_prefix(
    leaves: DataFrame, max_length: int, subtree_leaves: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each leaf the shortest ``prefix`` of 2, 4, 8, ... words whose subtree fits the limit.

    Also returns the leaves whose subtree still exceeds ``subtree_leaves`` at ``max_length`` words.
    """
    subtrees, length = [], 0
    while length < max_length:
        length = min(max(2, 2 * length), max_length)
        prefix_length = least(lit(length), "reach").cast("int")
        prefix = call_function(
            "substring_index", col("suffix"), lit(" "), prefix_length
        )
        leaves = leaves.withColumn("prefix", prefix)
        sizes = leaves.groupBy("prefix").count()
        oversized = materialize(
            sizes.filter(col("count") > subtree_leaves).select("prefix")
        )
        if oversized.isEmpty():
            return union_all(*subtrees, leaves), leaves.limit(0)
        subtrees.append(join_skewed(leaves, oversized, ["prefix"], "left_anti"))
        leaves = materialize(join_skewed(leaves, oversized, ["prefix"], "left_semi"))
    return union_all(*subtrees), leaves


class CompactTrie:
    """An array-backed compacted trie of word sequences.

    ``order`` lists the leaves from left to right, and ``forks`` is the longest common prefix (LCP)
    array: the depth at which each leaf diverges from the previous one. Compares words, not hashes.
    """

    def __init__(self, phrases: pa.Array, backwards: bool = False) -> None:
        words = TokenizedTexts(phrases)
        self.lengths = words.counts
        codes = np.full((len(phrases), self.lengths.max() + 1), -1, np.int32)
        columns = words.remaining - 1 if backwards else words.places
        codes[words.owners, columns] = (
            words.values.dictionary_encode().indices.to_numpy()
        )
        self.order = np.argsort(codes.view(f"V{codes.strides[0]}").ravel())
        codes = codes[self.order]
        self.forks = ((codes[1:] != codes[:-1]) | (codes[1:] < 0)).argmax(axis=1)

    def nodes(self, depth: int) -> np.ndarray:
        """Return the ID of each leaf's highest ancestor that is at least ``depth`` words deep."""
        node_ids = np.zeros(len(self.order), np.int64)
        node_ids[self.order[1:]] = np.cumsum(self.forks < depth)
        return node_ids


def _find_repeats_in_subtrees(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Find repeats in leaves sorted by prefix, buffering so that no subtree spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        leaves = pa.concat_batches([*pending, batch])
        last_subtree_start = pc.index(leaves["prefix"], leaves["prefix"][-1]).as_py()
        if last_subtree_start:
            yield _find_maximal_repeats(leaves.slice(0, last_subtree_start), min_words)
        pending = [leaves.slice(last_subtree_start)]
    for leaves in pending:
        yield _find_maximal_repeats(leaves, min_words)


def _find_maximal_repeats(leaves: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    suffix_trie = CompactTrie(leaves["suffix"])
    context_trie = CompactTrie(leaves["context"], backwards=True)
    counts = pc.list_value_length(leaves["places"]).to_numpy()
    left_extent, right_extent = np.zeros((2, len(leaves)), np.int64)
    for left_depth in range(context_trie.lengths.max() + 1):
        right_depth = min_words - left_depth
        node_pairs = suffix_trie.nodes(right_depth) * len(leaves) + context_trie.nodes(
            left_depth
        )
        _, passage_ids = np.unique(node_pairs, return_inverse=True)
        is_repeat = np.bincount(passage_ids, counts)[passage_ids] > 1
        is_repeat &= (context_trie.lengths >= left_depth) & (
            suffix_trie.lengths >= right_depth
        )
        left_extent[is_repeat] = left_depth
        right_extent[is_repeat & (right_extent == 0)] = right_depth

    has_repeat = right_extent > 0
    occurrences = leaves["places"].filter(has_repeat).flatten()
    positions = occurrences.field("place").to_numpy()
    return pa.record_batch(
        {
            "key": occurrences.field("key"),
            "start": positions - np.repeat(left_extent[has_repeat], counts[has_repeat]),
            "end": positions + np.repeat(right_extent[has_repeat], counts[has_repeat]),
        }
    )
