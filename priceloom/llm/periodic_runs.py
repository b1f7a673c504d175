"""Detection of periodic word runs (tandem repeats) using seed-and-extend.

A *run* is a maximal span in which words ``period`` apart are equal. It contains its smallest period
at least twice and has at least ``min_words`` words. Looping generators, spam and broken templates
produce such runs.

A run shifted by its period matches itself in at least half of ``min_words`` words. N-grams of that
length are therefore indexed, and two occurrences of one in the same text form a *seed* on the
diagonal of their lag. Each seed is extended word by word in both directions. A table tracks the
furthest position covered on each diagonal, so later seeds do not extend the same span again.

A run with a long period also has a long self-match, and only one of its many seeds is needed. So
only every second position is paired at a slightly larger lag, every fourth at twice that, and so
on. This misses no run and yields O(n log n) seeds even for a text of n identical words.
"""

import re
from collections.abc import Iterator
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, struct
from pyspark.sql.pandas.types import from_arrow_type

from priceloom.llm.corpus import sanitized_text
from priceloom.llm.expressions import WORD_PATTERN
from priceloom.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    find_run_starts,
    mix_hashes,
    iter_text_chunks,
)

_SEEDS_PER_BATCH = 2**16
_WORD_REGEX = re.compile(WORD_PATTERN)
_RUNS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
)
_RESULT_TYPE = pa.struct({"runs": _RUNS_TYPE, "collapsed": pa.string()})


class Run(NamedTuple):
    """A periodic run. ``start`` is a zero-based word index into the text."""

    start: int
    length: int
    period: int


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add a ``runs`` column and collapse each run in ``text`` to its first period.

    ``runs`` lists ``start``, ``length`` and ``period``, sorted by start and then period. Runs may
    overlap or nest, and a word is removed if it falls after the first period of any run. Words are
    compared exactly, ignoring the whitespace between them; retained words keep their leading
    whitespace.

    Rows are processed without a shuffle, so duplicate rows produce duplicate results and empty
    input produces empty output. Null text is treated as empty. Texts are never truncated, and
    memory use is proportional to text length. Other columns are passed through; an existing
    ``runs`` column is replaced.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def collapse_udf(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        results = [
            _find_and_collapse_runs(chunk["text"], min_words) for chunk in chunks
        ]
        return pa.concat_arrays([pa.array([], _RESULT_TYPE), *results])

    sanitized = docs.withColumn("text", sanitized_text())
    with_results = sanitized.select(
        struct("*").alias("row"), collapse_udf("text").alias("found")
    )
    collapsed_row = col("row").withField(
        "text", coalesce("found.collapsed", "row.text")
    )
    output_row = collapsed_row.withField("runs", col("found.runs"))
    return with_results.select(output_row.alias("row")).select("row.*")


def find_runs(texts: pa.Array, min_words: int = 12) -> list[list[Run]]:
    """Return the runs of each text, sorted by start and then period."""
    words = TokenizedTexts(texts)
    codes = words.values.dictionary_encode().indices.to_numpy()
    covered = np.full(words.counts.max(initial=0), -1)
    runs: list[list[Run]] = [[] for _ in range(len(texts))]
    for positions, lags in _seeds(words, codes, (min_words + 1) // 2):
        is_uncovered = positions > covered[lags]
        for position, lag in zip(
            positions[is_uncovered].tolist(), lags[is_uncovered].tolist()
        ):
            if position <= covered[lag]:
                continue
            text_index = words.owners[position]
            match_pos = position + lag
            text_start, text_end = words.bounds[text_index : text_index + 2].tolist()
            start = position - _agreement(
                codes[text_start:position][::-1], codes[text_start:match_pos][::-1]
            )
            end = match_pos + _agreement(
                codes[match_pos:text_end], codes[position:text_end]
            )
            covered[lag] = end - lag
            if end - start >= max(min_words, 2 * lag):
                runs[text_index].append(Run(start - text_start, end - start, lag))
                # The smallest period is seeded first. Skip its multiples, which find the same span.
                multiples = np.arange(2 * lag, end - start, lag)
                covered[multiples] = np.maximum(covered[multiples], end - multiples)
    return [
        sorted(text_runs, key=lambda run: (run.start, run.period)) for text_runs in runs
    ]


def _seeds(
    words: TokenizedTexts, codes: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of positions and lags of repeated ``width``-grams, by position and then lag."""
    starts = np.flatnonzero(words.remaining >= width)
    ngram_hashes = words.window_hashes(width, mix_hashes(codes.astype(np.uint64) + 1))[
        starts
    ]
    order = np.argsort(ngram_hashes, kind="stable")
    occurrences = starts[order]
    is_repeat = np.diff(ngram_hashes[order]) == 0
    # Sorted by n-gram and then position, so an n-gram's later occurrences form a contiguous range.
    sort_keys = lengths_to_offsets(~is_repeat)[: len(starts)] * len(codes) + occurrences

    repeat_indices = np.flatnonzero(is_repeat)
    repeat_indices = repeat_indices[np.argsort(occurrences[repeat_indices])]
    word_number = words.places[occurrences[repeat_indices]] + 1
    stride = word_number & -word_number
    max_lag = np.minimum(
        2 * stride + width - 2, words.remaining[occurrences[repeat_indices]] - width
    )
    n_matches = (
        np.searchsorted(sort_keys, sort_keys[repeat_indices] + max_lag, side="right")
        - repeat_indices
        - 1
    )

    offsets = lengths_to_offsets(n_matches)
    for low, high in pairwise(
        [*find_run_starts(offsets[:-1] // _SEEDS_PER_BATCH), len(repeat_indices)]
    ):
        counts = n_matches[low:high]
        anchors = np.repeat(repeat_indices[low:high], counts)
        match_ranks = (
            np.arange(offsets[low], offsets[high])
            - np.repeat(offsets[low:high], counts)
            + 1
        )
        yield occurrences[anchors], occurrences[anchors + match_ranks] - occurrences[
            anchors
        ]


def _agreement(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Return the common prefix length, comparing in growing blocks so short prefixes are cheap."""
    offset, block_size = 0, 64
    while offset < len(shorter):
        block = shorter[offset : offset + block_size]
        mismatches = block != longer[offset : offset + len(block)]
        if mismatches.any():
            return offset + int(mismatches.argmax())
        offset = offset + block_size
        block_size = 4 * block_size
    return len(shorter)


def _find_and_collapse_runs(texts: pa.Array, min_words: int) -> pa.StructArray:
    """Return ``runs`` and ``collapsed`` per text; unchanged text is null to avoid sending it back."""
    results = [
        {
            "runs": runs,
            "collapsed": _collapse_text(text.as_py(), runs) if runs else None,
        }
        for text, runs in zip(texts, find_runs(texts, min_words))
    ]
    return pa.array(results, _RESULT_TYPE)


def _collapse_text(text: str, runs: list[Run]) -> str:
    boundaries = [0, *(word.end() for word in _WORD_REGEX.finditer(text)), len(text)]
    coverage_deltas = np.zeros(len(boundaries), np.int64)
    for start, length, period in runs:
        coverage_deltas[start + period] += 1
        coverage_deltas[start + length] -= 1
    retained_spans = compress(
        pairwise(boundaries), (np.cumsum(coverage_deltas) == 0).tolist()
    )
    return "".join(text[start:end] for start, end in retained_spans)
