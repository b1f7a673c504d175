"""Exact Jaccard similarity edges between sets, each a ``node`` with its distinct ``shingles``."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from priceloom.llm.expressions import min_count_for_ratio
from priceloom.operators.joins import join_skewed
from priceloom.workspace import materialize

TILE_SHINGLES = 2**18

_MIN_SET_WEIGHT = 256
_COLUMNS_PER_BATCH = 4096


def verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose full sets meet the Jaccard threshold."""
    other_sets = sets.select(
        col("node").alias("other"), col("shingles").alias("theirs")
    )
    joined = join_skewed(join_skewed(pairs, sets, ["node"]), other_sets, ["other"])
    overlap = F.size(array_intersect("shingles", "theirs")).cast("bigint")
    sizes = F.size("shingles").cast("bigint") + F.size("theirs")
    return joined.filter(meets_jaccard_threshold(overlap, sizes, threshold)).select(
        "node", "other"
    )


def find_cross_group_edges(
    sets: DataFrame, threshold: Fraction, tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return (``node``, ``other``) edges connecting all ``group`` values that have similar members.

    The search is exact. Similar sets share one of their rarest shingles, so sets are blocked into
    pools on those shingles only. In each pool, sets outside the largest group are compared with all
    others, in bounded-size tiles that each return only a spanning forest of their matches.
    """
    prefixes = materialize(_select_prefix_shingles(sets, threshold))
    shingle_pools = (
        prefixes.filter("hosts").groupBy("shingle").agg(F.min("node").alias("pool"))
    )
    node_pools = materialize(
        join_skewed(prefixes, shingle_pools, ["shingle"])
        .select("node", "pool")
        .distinct()
    )
    members = join_skewed(node_pools, sets, ["node"])
    weight = F.sum(greatest(F.size("shingles"), lit(_MIN_SET_WEIGHT))).alias("weight")
    grids = (
        members.groupBy("pool", "group")
        .agg(weight)
        .groupBy("pool")
        .agg(
            F.max(struct("weight", "group"))["group"].alias("largest"),
            ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("height"),
            ceil(F.sum("weight") / tile_shingles).alias("width"),
        )
    )
    height, width = col("height"), col("width")
    row, column = (pmod(xxhash64("node"), length) for length in (height, width))
    is_probe = col("group") != col("largest")
    column_tiles = transform(_index_range(height), lambda index: index * width + column)
    row_tiles = transform(_index_range(width), lambda index: row * width + index)
    tile_ids = when(is_probe, array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    tiles = (
        join_skewed(members, grids, ["pool"])
        .withColumn("tile", explode(tile_ids))
        .withColumn("seeks", is_probe & (floor(col("tile") / width) == row))
        .select("pool", "tile", "group", "seeks", "shingles")
    )
    return tiles.groupBy("pool", "tile").applyInArrow(
        lambda tile: _find_edges_in_tile(tile, threshold), "node bigint, other bigint"
    )


def meets_jaccard_threshold(overlap, sizes, threshold: Fraction):
    """Check the threshold for two sets with combined size ``sizes``. Accepts Columns or arrays."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= sizes * threshold.numerator
    )


def _index_range(length: Column) -> Column:
    return sequence(lit(0).cast("bigint"), length - 1)


def _select_prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Apply the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006).

    A set's ``threshold * size - 1`` most frequent shingles cannot produce a match alone, so they are
    dropped, as are shingles found in only one group. The smaller set of a pair needs a still higher
    overlap (Xiao et al., WWW 2008), and ``hosts`` flags the shingles in that shorter index prefix.
    """
    size, rank = col("size"), col("rank")
    in_index_prefix = rank >= min_count_for_ratio(size, 2 * threshold / (1 + threshold))
    exploded = sets.withColumn("size", F.size("shingles")).select(
        "node", "group", size, explode("shingles").alias("shingle")
    )
    cross_group_shingles = (
        exploded.groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            (F.min("group") < F.max("group")).alias("crosses"),
        )
        .filter("crosses")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    return (
        join_skewed(exploded.drop("group"), cross_group_shingles, ["shingle"])
        .withColumn("rank", row_number().over(frequency_window))
        .filter(rank >= min_count_for_ratio(size, threshold))
        .select("node", "shingle", in_index_prefix.alias("hosts"))
    )


def _find_edges_in_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    probes = np.flatnonzero(tile["seeks"].to_numpy())
    overlap_counts = overlaps(
        pc.list_flatten(tile["shingles"]).to_numpy(), sizes, probes
    )
    is_similar = meets_jaccard_threshold(
        overlap_counts, sizes[probes, None] + sizes, threshold
    )

    groups = tile["group"].to_numpy().copy()
    sources, targets = [], []
    for probe, match_mask in zip(probes, is_similar):
        matched_groups = np.unique(groups[match_mask & (groups != groups[probe])])
        sources.extend([groups[probe]] * len(matched_groups))
        targets.extend(matched_groups)
        groups[np.isin(groups, matched_groups)] = groups[probe]
    return pa.table(
        {"node": pa.array(sources, pa.int64()), "other": pa.array(targets, pa.int64())}
    )


def overlaps(
    shingles: np.ndarray, sizes: np.ndarray, seekers: np.ndarray
) -> np.ndarray:
    """Count the shingles each probe set in ``seekers`` shares with each other set, using matmul."""
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    _, codes, frequencies = np.unique(shingles, return_inverse=True, return_counts=True)
    can_match = np.zeros(len(frequencies), bool)
    can_match[codes[np.isin(set_ids, seekers)]] = True
    can_match &= frequencies > 1
    set_ids = set_ids[can_match[codes]]
    columns = (np.cumsum(can_match) - 1)[codes[can_match[codes]]]

    overlap_counts = np.zeros((len(seekers), len(sizes)), np.int64)
    for offset in range(0, can_match.sum(), _COLUMNS_PER_BATCH):
        width = min(_COLUMNS_PER_BATCH, can_match.sum() - offset)
        in_batch = (columns >= offset) & (columns < offset + width)
        incidence = np.zeros((len(sizes), width), np.float32)
        incidence[set_ids[in_batch], columns[in_batch] - offset] = 1
        overlap_counts += (incidence[seekers] @ incidence.T).astype(np.int64)
    return overlap_counts
