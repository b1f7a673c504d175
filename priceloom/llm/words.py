"""Vectorized word tokenization and flat-array helpers for operators that process Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ROW_BYTES = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 2**20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of about ``chunk_bytes`` of text, without splitting any text."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        chunk_starts = find_run_starts(
            lengths_to_offsets(row_sizes)[:-1] // chunk_bytes
        )
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def build_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix to unsigned 64-bit values."""
    hashes = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER
    hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER
    return hashes ^ (hashes >> 32)


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace and stored as flat arrays.

    Per text: the word count (``counts``) and offset into the word arrays (``bounds``).
    Per word: the string (``values``), the index of its text (``owners``), its position in that text
    (``places``) and the number of words left in the text, including itself (``remaining``).
    """

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        self.values = tokens.filter(is_word)
        self.owners = pc.list_parent_indices(token_lists).to_numpy()[is_word]
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.bounds = lengths_to_offsets(self.counts)
        self.places = np.arange(len(self.owners)) - self.bounds[self.owners]
        self.remaining = self.counts[self.owners] - self.places

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        dict_encoded = self.values.dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        distinct_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return distinct_hashes[dict_encoded.indices.to_numpy()]

    def window_hashes(self, width: int, hashes: np.ndarray | None = None) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
        hashes = self.hashes() if hashes is None else hashes
        padded_indices = np.arange(len(hashes)) + self.owners * width
        length = len(hashes) + len(self.counts) * width
        padded = np.zeros(length + width, np.uint64)
        padded[padded_indices] = hashes
        windows = np.zeros(length, np.uint64)
        for offset in range(width):
            windows *= _HASH_MULTIPLIER
            windows += padded[offset : offset + length]
        return mix_hashes(windows[padded_indices])

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Join the words in each ``[start, end)`` range with single spaces."""
        lengths = ends - starts
        offsets = lengths_to_offsets(lengths)
        word_indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(
            offsets[-1]
        )
        separator = pa.scalar(" ", self.values.type)
        return pc.binary_join(
            build_list_array(lengths, self.values.take(word_indices)), separator
        )
