"""Word shingle set utilities shared by the document similarity searches.

A document's set contains the 64-bit hashes of its distinct ``width``-word shingles, after ASCII
lowercasing. A shorter text is a single shingle. A null text, or one without words, has an empty set.
Documents with identical sets are deduplicated into one *node*, so copies add no search cost.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
)

from priceloom.llm.corpus import KEY_TYPE
from priceloom.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    build_list_array,
    iter_text_chunks,
)
from priceloom.operators.joins import join_skewed
from priceloom.workspace import materialize

# Leading columns shared by the document sketch schemas of all similarity searches.
SET_SKETCH_SCHEMA = f"key {KEY_TYPE}, n_shingles bigint, fingerprint binary"


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    is_shingle_start = (words.remaining >= width) | (words.places == 0)
    hashes = words.window_hashes(width)[is_shingle_start]
    text_ids = words.owners[is_shingle_start]
    for start, end in pairwise(lengths_to_offsets(np.bincount(text_ids)).tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
    return hashes[is_first], np.bincount(text_ids[is_first], minlength=len(texts))


def compute_fingerprints(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each set produced by ``compute_shingle_sets``."""
    sets = (
        hashes[start:end] for start, end in pairwise(lengths_to_offsets(sizes).tolist())
    )
    return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())


def deduplicate_sets(sketches: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize one row per distinct non-empty set, with a ``node`` ID and its lowest ``key``."""
    return materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(
            _min_document_key("key"),
            *(first(name).alias(name) for name in extra_columns),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def load_shingle_sets(
    texts: DataFrame, nodes: DataFrame, wanted: DataFrame, width: int
) -> DataFrame:
    """Return ``node`` and ``shingles`` for the ``wanted`` nodes, re-shingling only their texts."""
    keys = nodes.select("node", "key").join(wanted.select("node").distinct(), "node")
    node_texts = (
        join_skewed(texts, keys, ["key"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            hashes, sizes = compute_shingle_sets(chunk["text"], width)
            shingles = build_list_array(sizes, hashes.view(np.int64))
            yield pa.record_batch({"node": chunk["node"], "shingles": shingles})

    return node_texts.mapInArrow(shingle_batches, "node bigint, shingles array<bigint>")


def relabel_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``group`` with the ID of its connected component, if it has one."""
    group_mapping = components.withColumnRenamed("node", "group")
    joined = join_skewed(df, group_mapping, ["group"], "left")
    return joined.withColumn("group", coalesce("group_id", "group")).drop("group_id")


def with_representatives(
    sketches: DataFrame, nodes: DataFrame, *components: DataFrame
) -> DataFrame:
    """Return each sketch's ``key``, ``n_shingles``, and the lowest keys in its set and its group.

    These are ``original`` and ``leader``. The ``components`` mappings merge groups successively.
    """
    grouped = nodes.select("fingerprint", "key", col("node").alias("group"))
    for mapping in components:
        grouped = relabel_groups(grouped, mapping)
    grouped = materialize(grouped)
    group_representatives = grouped.groupBy("group").agg(_min_document_key("leader"))
    set_representatives = join_skewed(
        grouped, group_representatives, ["group"]
    ).withColumnRenamed("key", "original")
    representative_keys = (
        coalesce(name, "key").alias(name) for name in ("original", "leader")
    )
    joined = join_skewed(sketches, set_representatives, ["fingerprint"], "left")
    return joined.select("key", "n_shingles", *representative_keys)


def _min_document_key(name: str) -> Column:
    return F.min(struct(isnull("key.doc_id"), "key"))["key"].alias(name)
