"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Two documents match if the similarity of their shingle sets is at least ``threshold``. An empty set
matches nothing. Unlike a MinHash search, this join has no false negatives.

Matches are found by the metric-space join in ``metric_join``. Unrelated texts are all at distance 1
from each other, so pivots cannot separate them. The corpus is therefore first partitioned by
``assign_neighbourhoods`` into neighbourhoods with no matches between them. Higher thresholds give
smaller neighbourhoods; below about 0.7 the join is still exact but becomes slow.

Texts are never truncated. Rows with the same id are each compared by their own text, other columns
are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, sort_array

from priceloom.llm.corpus import select_keyed_texts, stored_steps
from priceloom.llm.expressions import to_exact_fraction
from priceloom.llm.metric_join import metric_similarity_join
from priceloom.llm.neighbourhoods import (
    BANDS_TYPE,
    compute_class_digests,
    assign_neighbourhoods,
)
from priceloom.llm.shingle_sets import (
    SET_SKETCH_SCHEMA,
    deduplicate_sets,
    compute_fingerprints,
    load_shingle_sets,
    compute_shingle_sets,
    with_representatives,
)
from priceloom.llm.voronoi import LinkSearch, RegionConfig
from priceloom.llm.words import iter_text_chunks
from priceloom.operators.components import connected_components
from priceloom.operators.joins import join_skewed
from priceloom.workspace import materialize


def similarity_groups(
    docs: DataFrame,
    threshold: float = 0.9,
    width: int = 3,
    regions: RegionConfig = RegionConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``original_id`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own,
    and ``original_id`` is the smallest with an identical shingle set. Null ids sort last. A null
    text has no shingles, and duplicate input rows produce duplicate output rows.
    """
    search = LinkSearch(to_exact_fraction(threshold), regions=regions)
    with stored_steps(docs.sparkSession) as steps:
        sketches, nodes, edges = _build_similarity_graph(docs, width, search)
        return steps.keep(
            with_representatives(sketches, nodes, connected_components(edges)).select(
                "key.doc_id",
                "n_shingles",
                col("leader.doc_id").alias("component_id"),
                col("original.doc_id").alias("original_id"),
            )
        )


def similar_pairs(
    docs: DataFrame,
    threshold: float = 0.9,
    width: int = 3,
    regions: RegionConfig = RegionConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``similarity`` once per matching pair of distinct sets.

    Each shingle set is identified by its ``original_id`` from ``similarity_groups``, so exact
    duplicates add no pairs. Near-duplicates produce one row per matching pair, smaller id first.
    """
    search = LinkSearch(to_exact_fraction(threshold), every_link=True, regions=regions)
    with stored_steps(docs.sparkSession) as steps:
        _, nodes, edges = _build_similarity_graph(docs, width, search)
        for endpoint in ("node", "other"):
            keys = nodes.select(
                col("node").alias(endpoint), col("key").alias(f"{endpoint}_key")
            )
            edges = join_skewed(edges, keys, [endpoint])
        sorted_keys = sort_array(array("node_key", "other_key")).alias("ends")
        doc_ids = col("ends.doc_id")
        pairs = edges.select(sorted_keys, "similarity").distinct()
        return steps.keep(
            pairs.select(
                doc_ids[0].alias("doc_id"), doc_ids[1].alias("other_id"), "similarity"
            )
        )


def _build_similarity_graph(
    docs: DataFrame, width: int, search: LinkSearch
) -> tuple[DataFrame, ...]:
    """Return one sketch per row, one node per distinct shingle set, and the edges between nodes."""
    texts = select_keyed_texts(docs)
    sketch_fn = partial(_compute_sketches, width=width, threshold=search.threshold)
    sketches = materialize(
        texts.mapInArrow(sketch_fn, f"{SET_SKETCH_SCHEMA}, bands {BANDS_TYPE}")
    )
    nodes = deduplicate_sets(sketches, "bands")
    assignments = materialize(assign_neighbourhoods(nodes))
    members = materialize(
        assignments.join(load_shingle_sets(texts, nodes, assignments, width), "node")
    )
    return sketches, nodes, metric_similarity_join(members, search)


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        hashes, sizes = compute_shingle_sets(chunk["text"], width)
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "n_shingles": sizes,
                "fingerprint": compute_fingerprints(hashes, sizes),
                "bands": compute_class_digests(hashes, sizes, threshold),
            }
        )
