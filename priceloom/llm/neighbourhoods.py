"""Exact blocking: any two sets with high Jaccard similarity share at least one neighbourhood.

Shingles are hash-partitioned into classes, and each set has one digest per class. Two similar sets
differ in few shingles, and therefore in few digests (Arasu, Ganti and Kaushik, VLDB 2006). They
still share a digest after each drops its most frequent ones, which typically come from boilerplate.
A neighbourhood consists of the sets that share such a digest. There are no false negatives.

The number of classes scales with set size, in powers of two. Two sets are compared in the size
*band* of the smaller, so a set near the bottom of its band also has digests for the band below.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, inline, row_number

from priceloom.llm.words import lengths_to_offsets, build_list_array, mix_hashes
from priceloom.operators.joins import join_skewed
from priceloom.workspace import materialize

BANDS_TYPE = "array<struct<band: int, agreeing: int, digests: array<bigint>>>"

_CLASSES_PER_DIFFERENCE = 1.5


def compute_class_digests(
    hashes: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> pa.ListArray:
    """Compute ``digests`` per set and band, and how many any similar set must share (``agreeing``)."""
    numerator, denominator = threshold.as_integer_ratio()
    max_band = np.frexp(sizes)[1]
    min_band = np.frexp(-(-sizes * numerator // denominator))[1]
    n_bands = np.where(sizes > 0, max_band - min_band + 1, 0)
    set_indices = np.repeat(np.arange(len(sizes)), n_bands)
    bands = min_band[set_indices] + _segment_positions(n_bands)
    lengths = sizes[set_indices]

    max_size = 2**bands - 1
    max_differences = (
        np.minimum(lengths, max_size) * (denominator - numerator) // numerator
    )
    n_classes = np.ceil(
        (max_size * (denominator - numerator) // numerator + 1)
        * _CLASSES_PER_DIFFERENCE
    ).astype(int)
    band_hashes = hashes[
        np.repeat(lengths_to_offsets(sizes)[set_indices], lengths)
        + _segment_positions(lengths)
    ]
    class_ids = (band_hashes % np.repeat(n_classes.astype(np.uint64), lengths)).astype(
        np.int64
    )
    digests = mix_hashes(
        (np.repeat(bands << 32, n_classes) + _segment_positions(n_classes)).astype(
            np.uint64
        )
    )
    np.add.at(
        digests,
        np.repeat(lengths_to_offsets(n_classes)[:-1], lengths) + class_ids,
        band_hashes,
    )

    fields = {
        "band": bands.astype(np.int32),
        "agreeing": (n_classes - max_differences).astype(np.int32),
        "digests": build_list_array(n_classes, digests.view(np.int64)),
    }
    return build_list_array(n_bands, pa.record_batch(fields).to_struct_array())


def assign_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and neighbourhood (``region``). Most nodes have no neighbourhood.

    Digests with the same minimum node id are merged into one neighbourhood, so a cluster of near
    duplicates produces about one neighbourhood rather than one per digest.
    """
    node_digests = nodes.select("node", inline("bands")).select(
        "node", "band", "agreeing", explode("digests").alias("digest")
    )
    shared_digests = materialize(
        node_digests.groupBy("digest").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("count"), "digest"
    )
    rare_digests = materialize(
        join_skewed(node_digests, shared_digests, ["digest"])
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") >= col("agreeing"))
        .select("node", "digest")
    )
    digest_regions = (
        rare_digests.groupBy("digest")
        .agg(F.min("node").cast("string").alias("region"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    return (
        join_skewed(rare_digests, digest_regions, ["digest"])
        .select("node", "region")
        .distinct()
    )


def _segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within consecutive segments of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
