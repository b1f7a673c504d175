"""Exact substring deduplication across a corpus, using prefix-partitioned suffix trees.

A full suffix tree would shuffle each word dozens of times, so the tree is sparse. In every window
of ``min_words`` words, the n-gram with the lowest hash (the minimizer) is the window's *seed*, and
only suffixes that start with a seed become leaves. Identical windows select the same seed, so no
repeat is missed. A seed that occurs once cannot be under a deep node, so its suffix is never
shuffled. A seed too frequent for one subtree is not used: each of its windows becomes a separate
leaf, which can be partitioned by a longer prefix.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, sort_array, struct, when

from priceloom.llm.corpus import KEY_TYPE, select_keyed_texts, stored_steps
from priceloom.llm.expressions import WHITESPACE_PATTERN, WORD_PATTERN
from priceloom.llm.suffix_trees import LEAF_SCHEMA, find_repeated_spans
from priceloom.llm.words import (
    TokenizedTexts,
    build_list_array,
    find_run_starts,
    iter_text_chunks,
)
from priceloom.operators.joins import join_skewed
from priceloom.workspace import materialize

_WORD_AND_SPACE = re.compile(f"{WORD_PATTERN}(?:{WHITESPACE_PATTERN})?")
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint,"
    " removed array<struct<start: bigint, end: bigint>>"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, subtree_leaves: int = 20_000
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first. Words are compared exactly, ignoring the
    whitespace between them. ``subtree_leaves`` bounds task memory and never affects the result.

    Returns, per row: ``doc_id``, the remaining ``text`` with its original spacing, ``n_words``,
    ``n_removed``, and the ``removed`` word ranges (zero-based, end-exclusive). Null text is treated
    as empty. Each row is a separate document regardless of its ID, so duplicate rows count as
    repeats. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    texts = select_keyed_texts(docs)
    with stored_steps(docs.sparkSession) as steps:
        extract_seeds = partial(_extract_seeds, min_words=min_words)
        seeds = materialize(
            texts.mapInArrow(extract_seeds, f"key {KEY_TYPE}, seeds array<bigint>")
        )
        recurring = materialize(_find_recurring_seeds(seeds, subtree_leaves))
        build_leaves = partial(_build_leaves, min_words=min_words)
        leaves = materialize(
            join_skewed(texts, recurring, ["key"]).mapInArrow(build_leaves, LEAF_SCHEMA)
        )
        spans = steps.keep(
            find_repeated_spans(leaves, min_words, subtree_leaves)
            .groupBy("key")
            .agg(sort_array(collect_set(struct("start", "end"))).alias("spans"))
        )
    return join_skewed(texts, spans, ["key"], "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_recurring_seeds(seeds: DataFrame, subtree_leaves: int) -> DataFrame:
    """Return each ``key``'s ``recurring`` seeds and the subset too ``frequent`` for one subtree."""
    exploded = seeds.select("key", explode("seeds").alias("seed"))
    counts = exploded.groupBy("seed").count().filter(col("count") > 1)
    frequent_seed = when(col("count") > subtree_leaves, col("seed"))
    return (
        join_skewed(exploded, counts, ["seed"])
        .groupBy("key")
        .agg(
            collect_set("seed").alias("recurring"),
            collect_set(frequent_seed).alias("frequent"),
        )
    )


def _seed_length(min_words: int) -> int:
    return min_words // 3 + 1


def _select_window_seeds(
    words: TokenizedTexts, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start position, seed position and seed hash of every window."""
    ngram_hashes = words.window_hashes(_seed_length(min_words))
    minimizers = (ngram_hashes >> 32 << 32) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    n_candidates = min_words - _seed_length(min_words) + 1
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    starts = np.flatnonzero(words.remaining >= min_words)
    anchors = (minimizers[starts] & 0xFFFFFFFF).astype(np.int64)
    return starts, anchors, ngram_hashes[anchors].view(np.int64)


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        _, anchors, seeds = _select_window_seeds(words, min_words)
        run_starts = find_run_starts(anchors)
        counts = np.bincount(words.owners[anchors[run_starts]], minlength=len(chunk))
        yield pa.record_batch(
            {"key": chunk["key"], "seeds": build_list_array(counts, seeds[run_starts])}
        )


def _build_leaves(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Build one leaf per occurrence of a recurring seed, spanning the windows that selected it."""
    leaves_per_batch = 2**19 // min_words + 1
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        starts, anchors, seeds = _select_window_seeds(words, min_words)
        is_frequent = np.isin(seeds, chunk["frequent"].flatten().to_numpy())
        run_starts = find_run_starts(np.where(is_frequent, ~starts, anchors))
        run_ends = np.append(run_starts[1:], len(starts)) - 1
        anchors = np.where(is_frequent, starts, anchors)
        max_prefix_lengths = np.where(is_frequent, min_words, _seed_length(min_words))
        recurring_runs = np.flatnonzero(
            np.isin(seeds[run_starts], chunk["recurring"].flatten().to_numpy())
        )
        for offset in range(0, len(recurring_runs), leaves_per_batch):
            batch_runs = recurring_runs[offset : offset + leaves_per_batch]
            first_windows = run_starts[batch_runs]
            batch_anchors = anchors[run_starts[batch_runs]]
            leaves = {
                "context": words.phrases(starts[first_windows], batch_anchors),
                "suffix": words.phrases(
                    batch_anchors, starts[run_ends[batch_runs]] + min_words
                ),
                "reach": max_prefix_lengths[first_windows],
                "anchor": batch_anchors,
            }
            yield _merge_duplicate_leaves(pa.table(leaves), words, chunk["key"])


def _merge_duplicate_leaves(
    leaves: pa.Table, words: TokenizedTexts, keys: pa.Array
) -> pa.RecordBatch:
    group_columns = ["context", "suffix", "reach"]
    merged = leaves.group_by(group_columns, use_threads=False).aggregate(
        [("anchor", "list")]
    )
    (merged,) = merged.combine_chunks().to_batches()
    anchors = merged["anchor_list"].flatten().to_numpy()
    occurrences = pa.StructArray.from_arrays(
        [keys.take(words.owners[anchors]), words.places[anchors]], ["key", "place"]
    )
    counts = merged["anchor_list"].value_lengths().to_numpy()
    return merged.select(group_columns).append_column(
        "places", build_list_array(counts, occurrences)
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        removed = [
            _merged(spans.values) if spans.is_valid else [] for spans in chunk["spans"]
        ]
        texts = map(_remove_spans_from_text, chunk["text"].to_pylist(), removed)
        yield pa.record_batch(
            {
                "doc_id": chunk["key"].field("doc_id"),
                "text": pa.array(texts, chunk["text"].type),
                "n_words": TokenizedTexts(chunk["text"]).counts,
                "n_removed": [
                    sum(end - start for start, end in spans) for spans in removed
                ],
                "removed": pa.array(removed, _SPANS_TYPE),
            }
        )


def _merged(spans: pa.StructArray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    starts = spans.field("start").to_numpy()
    ends = np.maximum.accumulate(spans.field("end").to_numpy())
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )


def _remove_spans_from_text(text: str, spans: list[tuple[int, int]]) -> str:
    if not spans:
        return text
    tokens = _WORD_AND_SPACE.findall(text)
    leading_whitespace = text[: text.index(tokens[0])]
    for start, end in spans:
        tokens[start:end] = [""] * (end - start)
    return leading_whitespace + "".join(tokens)
