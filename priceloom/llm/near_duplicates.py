"""Near-duplicate detection using an LSH forest, with verification on the full shingle sets.

Each document is represented by its distinct ``width``-word shingles, with A to Z lowercased. A
shorter text is a single shingle. A null text, or one without words, has an empty set and matches
nothing. Two documents share an edge if the Jaccard similarity of their sets is at least
``threshold``, and each group is a connected component of that graph.

1. Deduplicate identical sets into one node, so any number of copies costs no more than one.
2. Generate a few candidates per node with the forest. Only their texts are shingled again.
3. Compute connected components over the verified pairs.
4. Where a crowded forest region still contains several groups, run an exact search for edges
   between them. Crowded regions therefore lose no edges, and single-group ones add no extra cost.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from priceloom.llm.corpus import (
    pack_keyed_rows,
    select_keyed_texts,
    stored_steps,
    exclude_documents,
)
from priceloom.llm.expressions import to_exact_fraction
from priceloom.llm.lsh_forest import LshForest, find_candidate_pairs
from priceloom.llm.set_links import verify_candidate_pairs, find_cross_group_edges
from priceloom.llm.shingle_sets import (
    SET_SKETCH_SCHEMA,
    deduplicate_sets,
    compute_fingerprints,
    load_shingle_sets,
    relabel_groups,
    compute_shingle_sets,
    with_representatives,
)
from priceloom.llm.words import lengths_to_offsets, build_list_array, iter_text_chunks
from priceloom.operators.components import connected_components
from priceloom.operators.joins import join_skewed
from priceloom.workspace import materialize

# Small enough for a chunk's shingles to stay in the CPU cache across all permutations.
_CHUNK_BYTES = 2**19

_SKETCH_SCHEMA = f"{SET_SKETCH_SCHEMA}, roots array<bigint>, paths array<bigint>"


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the group's smallest ``doc_id``, and ``kept`` is true if it equals the row's
    id. A null id is chosen only if the group has no other. Duplicate rows produce duplicate
    results, rows that share an id are each evaluated on their own text, and empty input produces
    empty output. Texts are never truncated, and other columns are ignored.
    """
    doc_id = col("key.doc_id")
    component_id = col("leader.doc_id")
    return _assign_representatives(
        docs, to_exact_fraction(threshold), width, forest
    ).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, with all its columns.

    Rows with the same id and text count as one document, and an arbitrary one is kept. Only those
    rows are shuffled for that deduplication.
    """
    is_near_duplicate = col("key") != col("leader")
    assignments = _assign_representatives(
        docs, to_exact_fraction(threshold), width, forest
    )
    key_counts = assignments.groupBy("key", "leader").count()
    duplicates = materialize(key_counts.filter(is_near_duplicate | (col("count") > 1)))
    repeated_keys = duplicates.filter(~is_near_duplicate).select("key")
    if repeated_keys.isEmpty():
        return exclude_documents(docs, duplicates)
    deduplicated = join_skewed(
        pack_keyed_rows(docs), repeated_keys, ["key"], "left_semi"
    ).dropDuplicates(["key"])
    return exclude_documents(docs, duplicates).union(deduplicated.select("row.*"))


def _assign_representatives(
    docs: DataFrame, threshold: Fraction, width: int, forest: LshForest
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``leader`` (its group's first document key)."""
    texts = select_keyed_texts(docs)
    sketch_fn = partial(
        _compute_sketches,
        width=width,
        forest=forest,
        trees=forest.trees(float(threshold)),
    )
    with stored_steps(docs.sparkSession) as steps:
        sketches = materialize(texts.mapInArrow(sketch_fn, _SKETCH_SCHEMA))
        nodes = deduplicate_sets(sketches, "roots", "paths")
        placements = materialize(forest.grow(nodes))
        sets = materialize(load_shingle_sets(texts, nodes, placements, width))

        groups = materialize(
            connected_components(
                verify_candidate_pairs(
                    find_candidate_pairs(placements), sets, threshold
                )
            )
        )
        unresolved = materialize(
            sets.join(_find_unresolved_nodes(placements, groups), "node")
        )
        merges = connected_components(find_cross_group_edges(unresolved, threshold))
        return steps.keep(
            with_representatives(sketches, nodes, groups, merges).drop("original")
        )


def _find_unresolved_nodes(placements: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``node`` and ``group`` for all nodes under a crowded root with more than one group."""
    singletons = placements.filter("crowded").select(
        "node", "root", col("node").alias("group")
    )
    crowded_nodes = relabel_groups(singletons, groups)
    root_flags = crowded_nodes.groupBy("root").agg(
        (F.min("group") < F.max("group")).alias("divided")
    )
    members = join_skewed(
        crowded_nodes, root_flags.filter("divided"), ["root"], "left_semi"
    )
    return members.select("node", "group").distinct()


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int, forest: LshForest, trees: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        hashes, sizes = compute_shingle_sets(chunk["text"], width)
        roots, paths = forest.labels(
            hashes, lengths_to_offsets(sizes)[:-1][sizes > 0], trees
        )
        label_counts = np.where(sizes > 0, trees, 0)
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "n_shingles": sizes,
                "fingerprint": compute_fingerprints(hashes, sizes),
                "roots": build_list_array(label_counts, roots.ravel()),
                "paths": build_list_array(label_counts, paths.ravel()),
            }
        )
